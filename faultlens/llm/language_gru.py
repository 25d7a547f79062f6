"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each run of letters byte by byte in both directions and gives every byte position a
probability per language. A text's language is decided by pooling the positions of all its words.
Equal words get equal labels, so each distinct word of a task is labelled once and then looked up.
The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from faultlens.llm.batches import held_out, keep_rows, map_columns, read_table

# Python's \w also holds numerals such as fractions, which are no letters.
NUMERALS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
LETTERS = re.compile(r"[^\W\d_]+")
PIECE_BYTES = 20  # longer words are read in pieces of this many bytes
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteGRU:
    """Two GRUs over bytes, one per direction, with a softmax over languages at each position."""

    def __init__(self, languages: list[str], units: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.weights = {"out": random.normal(0, 0.3, (2 * units, len(languages))), "bias": np.zeros(len(languages))}
        for way in "fb":
            self.weights["in" + way] = random.normal(0, 0.3, (256, 3 * units))
            self.weights["own" + way] = random.normal(0, 0.3, (units, 3 * units))
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _run(self, codes: np.ndarray, mask: np.ndarray, way: str, keep: bool):
        """States at each position, and what the backward pass needs if ``keep``."""
        h, u = np.zeros((len(codes), self.units), np.float32), self.units
        states, kept = np.zeros((codes.shape[1], len(codes), u), np.float32), {}
        order = range(codes.shape[1]) if way == "f" else range(codes.shape[1] - 1, -1, -1)
        for t in order:
            x, own = self.weights["in" + way][codes[:, t]], h @ self.weights["own" + way]
            gates = _sigmoid(x[:, :2 * u] + own[:, :2 * u])
            update, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(x[:, 2 * u:] + reset * own[:, 2 * u:])
            step = (1 - update) * mask[:, t, None]
            if keep:
                kept[t] = (h, gates, new, own[:, 2 * u:], step)
            h = h + step * (new - h)
            states[t] = h
        return states, kept, order

    def positions(self, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-probability of each language at each position: (position, word, language)."""
        states = np.concatenate([self._run(codes, mask, way, False)[0] for way in "fb"], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def _gradients(self, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        runs = {way: self._run(codes, mask, way, True) for way in "fb"}
        states, u = np.concatenate([runs["f"][0], runs["b"][0]], axis=2), self.units
        scores = states @ self.weights["out"] + self.weights["bias"]
        error = np.exp(scores - scores.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(len(codes)), labels] -= 1
        error *= (mask.T / mask.sum())[:, :, None]
        slopes = {"out": np.einsum("tns,tnl->sl", states, error), "bias": error.sum(axis=(0, 1))}
        back = error @ self.weights["out"].T
        for way, part in (("f", back[:, :, :u]), ("b", back[:, :, u:])):
            _, kept, order = runs[way]
            own_weights = self.weights["own" + way]
            slope_in, slope_own = np.zeros_like(self.weights["in" + way]), np.zeros_like(own_weights)
            carried = np.zeros((len(codes), u), np.float32)
            for t in reversed(order):
                h, gates, new, own_new, step = kept[t]
                carried = carried + part[t]
                d_new = carried * step * (1 - new * new)
                d_update = -carried * (new - h) * mask[:, t, None] * gates[:, :u] * (1 - gates[:, :u])
                d_reset = d_new * own_new * gates[:, u:] * (1 - gates[:, u:])
                d_in = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_own = np.concatenate([d_update, d_reset, d_new * gates[:, u:]], axis=1)
                np.add.at(slope_in, codes[:, t], d_in)
                slope_own += h.T @ d_own
                carried = carried * (1 - step) + d_own @ own_weights.T
            slopes["in" + way], slopes["own" + way] = slope_in, slope_own
        return slopes

    def train(self, words: list[str], labels: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over random batches of labelled words."""
        random, codes = np.random.default_rng(11), padded([pieces(word)[0] for word in words])
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(words), batch)
            slopes = self._gradients(*(x[rows] for x in codes), labels[rows])
            pace = rate * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope * slope - square[name])
                self.weights[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)


def letter_words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    if not text.isascii() and not NUMERALS.isdisjoint(text):
        text = "".join(" " if c in NUMERALS else c for c in text)
    return LETTERS.findall(text.lower())


def pieces(word: str) -> list[bytes]:
    data = word.encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def padded(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes and a mask of real positions, both (word, position)."""
    width = max(map(len, rows))
    codes = np.frombuffer(b"".join(row.ljust(width, b"\0") for row in rows), np.uint8).reshape(-1, width)
    return codes, (np.arange(width) < np.array([len(row) for row in rows])[:, None]).astype(np.float32)


class Labeller:
    """Looks up or computes the summed log-probabilities of words, and pools them over texts."""

    def __init__(self, model: ByteGRU, cached_words: int = 400_000):
        self.model, self.cached_words = model, cached_words
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.table = np.zeros((0, len(self.model.languages) + 1), np.float32)  # sums per language, then positions

    def _learn(self, words: list[str]) -> None:
        parts = sorted(((piece, i) for i, word in enumerate(words) for piece in pieces(word)), key=lambda x: len(x[0]))
        fresh = np.zeros((len(words), self.table.shape[1]), np.float32)
        for at in range(0, len(parts), 4096):
            chunk = parts[at:at + 4096]
            codes, mask = padded([piece for piece, _ in chunk])
            sums = (self.model.positions(codes, mask) * mask.T[:, :, None]).sum(axis=0)
            np.add.at(fresh, [i for _, i in chunk], np.column_stack([sums, mask.sum(axis=1)]))
        self.index.update(zip(words, range(len(self.table), len(self.table) + len(words))))
        self.table = np.concatenate([self.table, fresh])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and pooled probability of each text; ``und`` and 0 where it has no letter."""
        if len(self.index) > self.cached_words:
            self._forget()
        found = [letter_words(text) if text else [] for text in texts]
        new = {word for words in found for word in words if word not in self.index}
        if new:
            self._learn(sorted(new))
        names, scores = [], []
        for words in found:
            if not words:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.table[[self.index[word] for word in words]].sum(axis=0, dtype=np.float64)
            mean = np.exp((total[:-1] - total[:-1].max()) / np.sqrt(total[-1]))
            names.append(self.model.languages[int(mean.argmax())])
            scores.append(float(mean.max() / mean.sum()))
        return names, scores


def training_words(labelled: DataFrame, text_col: str, lang_col: str, texts_per_language: int) -> DataFrame:
    """Distinct (lang, word) of so many different texts of each language. Copies of a text count as one."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = rows.withColumn("code", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("code")
    chosen = rows.select("lang", "code").distinct().withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= texts_per_language)
    some = rows.join(F.broadcast(chosen), ["lang", "code"], "left_semi")
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word")
    return some.select("lang", word).distinct()


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 300,
          words: int = 40_000) -> ByteGRU:
    """Fit a network on the words of a bounded, evenly spread sample of labelled texts.

    ``texts_per_language`` texts of each language and ``words`` of their distinct words are used, chosen
    by hash. Without any labelled text the network knows no language and every text is ``und``.
    """
    found = training_words(labelled, text_col, lang_col, texts_per_language)
    sample = found.orderBy(F.xxhash64("word", "lang"), "word", "lang").limit(words).toPandas()
    sample = sample.sort_values(["lang", "word"])
    languages = sorted(sample["lang"].unique())
    model = ByteGRU(languages)
    if len(languages) > 1:
        model.train(list(sample["word"]), sample["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy())
    return model


def identify(docs: DataFrame, model: ByteGRU, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row. Null texts and texts without letters are ``und``, score 0."""
    def make():
        labeller = Labeller(model) if model.languages else None
        return lambda keys, texts: (keys, *(labeller.predict(texts) if labeller else
                                            ([UNDETERMINED] * len(texts), [0.0] * len(texts))))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"{id_col} {kind}, lang_pred string, score double", make)


def drop_undetermined(docs: DataFrame, model: ByteGRU, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows whose language the network tells with a probability of ``least_score`` or more, with all their columns.

    Null texts and texts without letters go. Repeated rows are judged alike, and all stay or go. A network that knows no
    language, because no text had a label, can't judge any text: then all rows stay.
    """
    def make():
        labeller = Labeller(model)

        def test(texts):
            return [name != UNDETERMINED and score >= least_score for name, score in zip(*labeller.predict(texts))]
        return test

    return keep_rows(docs, text_col, make) if model.languages else docs


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Language of every document, from a network trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out("doc_id", 5, 0)))
    return identify(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
