"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

The most frequent tokens form classes. A token's probability is that of its class times that of the
token within the class; both are softmaxes over weights of hashed features of the tokens before it
(single tokens, a pair, and tokens further back). All other tokens share one class, in which they are
as likely as their smoothed counts. Tasks train on their own part of the corpus; their weight changes
are averaged per feature between the rounds.

Counts of all training tokens are exact. The most frequent ones are sent to every task; the rest are
joined to the texts by token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import held_out, map_columns, read_table, saved
from faultlens.llm.words import MIX, chunks, word_codes

CLASSES = CLASS_SIZE = 64  # 4,096 tokens have weights of their own
WIDTH = CLASSES + 1  # the last class holds all other tokens
SENT_COUNTS = 1 << 18  # most frequent tokens whose counts every task gets (4 MB)
SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS  # hashed features of classes, and as many of tokens within classes
ROUNDS = 2  # every position of every text is trained on in one of them
BATCH = 4096
END = np.uint64(0x5851F42D4C957F2D)  # closes every text


def token_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens, and where each text begins: lower-cased words (only A-Z change), then the end."""
    found, sizes = [], []
    for _, chunk in chunks(texts):
        codes, firsts = word_codes([text.lower() for text in chunk])
        found.append(np.insert(codes, np.append(firsts[1:], len(codes)), END))
        sizes.append(np.diff(np.append(firsts, len(codes))) + 1)
    sizes = np.concatenate(sizes)
    return np.concatenate(found), np.cumsum(sizes) - sizes


def count_tokens(texts: DataFrame, text_col: str) -> DataFrame:
    """(code, n) of all tokens. Codes are 64-bit hashes, so distinct tokens practically never meet."""
    def make():
        def work(values):
            distinct, n = np.unique(token_codes(values)[0], return_counts=True)
            return distinct.view(np.int64), n
        return work

    return map_columns(texts, [text_col], "code bigint, n bigint", make).groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Frequent tokens' counts (by code), totals, and the weights of hashed features."""

    codes: np.ndarray
    counts: np.ndarray
    places: np.ndarray  # class * CLASS_SIZE + place of each frequent token, -1 without weights
    total: int
    distinct: int
    class_bias: np.ndarray = field(default=None)
    token_bias: np.ndarray = field(default=None)
    rest: float = 0.5  # smoothed count of all tokens without weights
    weights: np.ndarray = field(default_factory=lambda: np.zeros((2 * SLOTS, WIDTH), np.float32))

    def __post_init__(self):
        mass = np.zeros((CLASSES, CLASS_SIZE))
        own = self.places >= 0
        mass.ravel()[self.places[own]] = self.counts[own] + 0.5
        self.rest = self.total + 0.5 * (self.distinct + 1) - mass.sum()
        with np.errstate(divide="ignore"):
            self.class_bias = np.maximum(np.log(np.append(mass.sum(axis=1), max(self.rest, 1e-9))), -30).astype(np.float32)
            self.token_bias = np.maximum(np.log(mass), -30).astype(np.float32)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not among the frequent ones) and place of each token."""
        if not len(self.codes):
            return np.full(len(codes), -1), np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[at] == codes
        return np.where(hit, self.counts[at], -1), np.where(hit, self.places[at], -1)

    def log_probabilities(self, features: np.ndarray, places: np.ndarray, slopes: bool = False):
        """Natural log-probability of each token's class and place; with ``slopes``, also the gradients."""
        label, rows = np.where(places >= 0, places // CLASS_SIZE, CLASSES), np.arange(len(places))
        scores = self.class_bias + sum(self.weights[slot] for slot in class_slots(features))
        raw = scores[rows, label]
        top, total = _softmax(scores)
        out = raw - top - np.log(total)
        own = np.flatnonzero(places >= 0)
        slots = token_slots(features[:, own], label[own])
        inner = self.token_bias[label[own]] + sum(self.weights[slot, :CLASS_SIZE] for slot in slots)
        raw = inner[np.arange(len(own)), places[own] % CLASS_SIZE]
        inner_top, inner_total = _softmax(inner)
        out[own] += raw - inner_top - np.log(inner_total)
        if not slopes:
            return out
        scores /= -total[:, None]
        scores[rows, label] += 1
        inner /= -inner_total[:, None]
        inner[np.arange(len(own)), places[own] % CLASS_SIZE] += 1
        return [(slot, scores) for slot in class_slots(features)] + [
            (slot, np.pad(inner, ((0, 0), (0, WIDTH - CLASS_SIZE)))) for slot in slots]


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces scores by their exponentials; returns the maximum that was taken off, and the sums."""
    top = scores.max(axis=1)
    scores -= top[:, None]
    np.exp(scores, out=scores)
    return top, scores.sum(axis=1)


def context(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token the codes one, two and three places before it, and the pair before; 0 before the text."""
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    before = [np.where(place >= n, np.roll(codes, n), np.uint64(0)) for n in (1, 2, 3)]
    return np.stack([*before, (before[0] * MIX) ^ before[1]])


def class_slots(features: np.ndarray) -> list[np.ndarray]:
    return [((features[i] + np.uint64(i)) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for i in range(4)]


def token_slots(features: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    own = (label.astype(np.uint64) + np.uint64(1)) * MIX
    return [SLOTS + (((features[i] ^ own) + np.uint64(i)) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for i in (0, 1)]


def train_round(texts: DataFrame, text_col: str, model: Model, turn: int, rate: float = 0.3) -> np.ndarray:
    """Trains on the positions dealt to this round: each task updates weights of its own, then changes are averaged per feature."""
    def make():
        def work(values):
            codes, starts = token_codes(values)
            features, (_, places) = context(codes, starts), model.look_up(codes)
            chosen = np.flatnonzero(((codes * MIX + np.arange(len(codes), dtype=np.uint64)) * MIX >> np.uint64(32))
                                    % np.uint64(ROUNDS) == np.uint64(turn))
            first, past, uses = model.weights.copy(), np.ones(2 * SLOTS, np.float32), np.zeros(2 * SLOTS)
            for at in range(0, len(chosen), 512):
                own = chosen[at:at + 512]
                for slot, slope in model.log_probabilities(features[:, own], places[own], slopes=True):
                    order = np.argsort(slot, kind="stable")
                    distinct, begins, n = np.unique(slot[order], return_index=True, return_counts=True)
                    total = np.add.reduceat(slope[order], begins, axis=0)
                    past[distinct] += (total ** 2).sum(axis=1)
                    model.weights[distinct] += rate * total / np.sqrt(past[distinct])[:, None]
                    uses[distinct] += n
            used = np.flatnonzero(uses)
            change, model.weights = (model.weights - first)[used], first
            return used, uses[used], list(change)
        return work

    changes = map_columns(texts, [text_col], "slot int, uses double, change array<float>", make)
    columns = [(F.sum(F.col("change")[i] * F.col("uses")) / F.sum("uses")).cast("float").alias(f"c{i}") for i in range(WIDTH)]
    mean = changes.groupBy("slot").agg(*columns).toArrow().to_pandas()
    weights = model.weights.copy()
    weights[mean["slot"].to_numpy(np.int64)] += mean.drop(columns="slot").to_numpy(np.float32)
    return weights


def fit(texts: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """A trained model and the exact token counts (code, n) of the texts."""
    counts = saved(count_tokens(texts, text_col), "token-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "code").limit(SENT_COUNTS).toArrow().to_pandas()
    top["place"] = np.where(np.arange(len(top)) < CLASSES * CLASS_SIZE, np.arange(len(top)), -1)
    top["unsigned"] = top["code"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("unsigned")
    model = Model(top["unsigned"].to_numpy(), top["n"].to_numpy(np.int64), top["place"].to_numpy(np.int64),
                  totals["total"], totals["distinct"])
    for turn in range(ROUNDS if len(top) else 0):
        model.weights = train_round(texts, text_col, model, turn)
    return model, counts


def score(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row; scores are base-10 log-probabilities.

    ``base_score`` comes from smoothed token counts alone. A null or empty text is its end token.
    Repeated rows each get a row.
    """
    def make():
        def work(keys, rows, texts):
            codes, starts = token_codes(texts)
            features, (known, places) = context(codes, starts), model.look_up(codes)
            logs = np.concatenate([model.log_probabilities(features[:, at:at + BATCH], places[at:at + BATCH])
                                   for at in range(0, len(codes), BATCH)]).astype(np.float64) / math.log(10)
            smoothed = np.log10(np.maximum(known, 0) + 0.5)  # tokens to be joined count as unseen until then
            base = smoothed - math.log10(model.total + 0.5 * (model.distinct + 1))
            logs += np.where(places < 0, smoothed - math.log10(max(model.rest, 0.5)), 0)
            ends = np.append(starts[1:], len(codes))
            rare = [codes[a:b][known[a:b] < 0].view(np.int64) for a, b in zip(starts, ends)]
            return (keys, rows, ends - starts, np.add.reduceat((known > 0).astype(np.int64), starts),
                    np.add.reduceat(base, starts), np.add.reduceat(logs, starts), rare)
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    parts = saved(map_columns(numbered, ["id", "row", "text"], f"id {kind}, row bigint, n_tokens bigint, n_known bigint, "
                              "base_score double, score double, rare array<bigint>", make), "token-scores")
    more = parts.select("row", F.explode("rare").alias("code")).join(counts, "code").groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return parts.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs, fold = read_table(spark, tables_dir, "documents"), held_out("doc_id", 5, 1)
    model, counts = fit(docs.filter(~fold))
    return score(docs, model, counts).select("doc_id", fold.alias("held_out"), "n_tokens", "n_known",
                                             F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")
