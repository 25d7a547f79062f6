"""Toxic passages by maximum-scoring segments over word log-odds.

Words and word beginnings get log-odds of occurring in toxic rather than other texts, smoothed by a
Dirichlet prior that follows their overall frequencies. A linear-time scan finds every maximal segment of a text whose
words add up to a high score. How likely a clean text of the same length has such a segment by chance
follows an extreme-value distribution; these chances are combined into the text's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import held_out, map_columns, read_table

LETTERS = re.compile(r"[^\W\d_]+")


BEGINNINGS = (7, 5, 3)  # letters; inflected and compound words share them


def units(word: str) -> list[str]:
    """The word and its beginnings, the most specific first."""
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) > n]


@dataclass
class ToxicWords:
    """Scores of telling units; every other word costs ``drift``. ``decay`` is the extreme-value rate."""

    scores: dict[str, float]
    drift: float = 0.1
    decay: float = 1.0

    def __post_init__(self):
        self.seen: dict[str, float] = {}

    def score(self, word: str) -> float:
        """The score of the word's most specific telling unit, or 0."""
        if len(self.seen) > 500_000:
            self.seen.clear()
        found = self.seen[word] = next((self.scores[u] for u in units(word) if u in self.scores), 0.0)
        return found


def maximal_segments(items: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence, in one linear scan.

    ``items`` are the positions with a positive score; each position between two of them costs ``drift``.
    Every segment notes the nearest earlier one that begins at a lower sum, so that a search skips those between.
    """
    open_: list[tuple[int, int, float, float, int]] = []  # first, last, sum before it, sum at its end, the noted one
    total, last = 0.0, None
    for at, score in items:
        total -= drift * (at - last - 1 if last is not None else 0)
        first, before, total, last = at, total, total + score, at
        k = len(open_) - 1
        while k >= 0 and open_[k][2] >= before:
            k = open_[k][4]
        while k >= 0 and open_[k][3] < total:
            first, _, before, _, lower = open_[k]
            del open_[k:]
            k = lower
        open_.append((first, at, before, total, k))
    return [(first, last, end - before) for first, last, before, end, _ in open_]


def segments(text: str | None, words: ToxicWords) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the maximal segments as word positions with their scores."""
    found = LETTERS.findall(text.lower()) if text else []
    known = words.seen
    scores = [known[word] if word in known else words.score(word) for word in found]
    items = [(i, score) for i, score in enumerate(scores) if score]
    return len(found), maximal_segments(items, words.drift)


def chance(score: float, n_words: int, words: ToxicWords) -> float:
    """Probability that a clean text of ``n_words`` words holds a segment of this score."""
    return -math.expm1(-n_words * math.exp(-words.decay * score))


def toxicity(text: str | None, words: ToxicWords) -> float:
    """One minus the joint chance of all segments; 0 for a text without telling words."""
    n_words, found = segments(text, words)
    return 1 - math.prod(chance(score, n_words, words) for _, _, score in found)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        labelled_rows: int = 60_000, prior: float = 500.0, least_z: float = 3.0, least_odds: float = 2.0) -> ToxicWords:
    """Word scores from labelled texts.

    At most ``labelled_rows`` labels, chosen by hash, are used, so the table that is sent to the
    executors is bounded by the words of these texts. A word is telling if its log-odds reach ``least_odds`` and ``least_z``
    standard errors. Rows with a null id, text or label teach nothing.
    """
    some = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    some = some.orderBy(F.xxhash64("id", "label"), "id", "label").limit(labelled_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), "id")

    def make():
        def work(texts, labels):
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(texts, labels):
                if text and label in counts:
                    # once per text, so that one text that repeats a word doesn't decide about it
                    counts[label].update({unit for word in set(LETTERS.findall(text.lower())) for unit in units(word)})
            both = list(counts[0] | counts[1])
            return both, [counts[0][w] for w in both], [counts[1][w] for w in both]
        return work

    counts = map_columns(rows, ["text", "label"], "word string, clean bigint, toxic bigint", make).groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.filter("word NOT LIKE '%-'").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    clean, toxic = totals["clean"] or 0, totals["toxic"] or 0
    if not clean or not toxic:
        return ToxicWords({})
    share = 0.5 + (F.col("clean") + F.col("toxic")) * (prior / (clean + toxic))

    def log_odds(count, total):
        return F.log((count + share) / (total + prior - count - share))

    odds = log_odds(F.col("toxic"), toxic) - log_odds(F.col("clean"), clean)
    error = F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share))
    telling = counts.filter("toxic > 1").withColumn("odds", odds).withColumn("z", odds / error).filter(
        (F.col("odds") >= least_odds) & (F.col("z") >= least_z)).toPandas()
    words = ToxicWords(dict(zip(telling["word"], telling["odds"].astype(float))))
    words.decay = _decay([(float(o), (c + 0.5) / clean) for o, c in zip(telling["odds"], telling["clean"])], words.drift)
    return words


def _decay(telling: list[tuple[float, float]], drift: float) -> float:
    """The rate at which chance segments get rarer: the root of sum(frequency * exp(rate * score)) = 1."""
    rest = 1 - sum(frequency for _, frequency in telling)
    low, high = 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        total = rest * math.exp(-rate * drift) + sum(f * math.exp(min(rate * s, 700)) for s, f in telling)
        low, high = (rate, high) if total < 1 else (low, rate)
    return max(low, 1e-3)


def score_texts(docs: DataFrame, words: ToxicWords, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, passages) of every row; passages are word ranges that clean texts rarely have.

    Null and empty texts score 0. Repeated rows each get a row.
    """
    def make():
        def work(keys, texts):
            scores, passages = [], []
            for text in texts:
                n_words, found = segments(text, words)
                chances = [chance(score, n_words, words) for _, _, score in found]
                scores.append(1 - math.prod(chances))
                passages.append([{"first": a, "last": b, "score": s} for (a, b, s), p in zip(found, chances) if p < 0.5])
            return keys, scores, passages
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"{id_col} {kind}, score double, "
                       "passages array<struct<first:int,last:int,score:double>>", make)


def toxic_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, fold = read_table(spark, tables_dir, "documents"), held_out("doc_id", 5, 0)
    words = fit(docs, read_table(spark, tables_dir, "labels").filter(~fold))
    return score_texts(docs, words).select("doc_id", fold.alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
