"""Hard negatives: for an anchor and a row like it, the closest rows of other labels that are clearly less like it.

Rows are dealt into parts of bounded size, and anchors into blocks; each part meets each block in one
task. There the rows of a part are ordered by length and cut into buckets. A bucket keeps, for every
coordinate of its rows scaled to length one, the rows in the order of that coordinate.

A search for scores above a threshold stops at the first bucket too short to reach it. In the other buckets the
threshold bounds the angle between anchor and row, and so the range of values each coordinate can
have. The anchor's largest coordinates are its focus: their ranges are looked up in the ordered lists, and only
rows within all of them are scored exactly. The threshold rises as better rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from faultlens.llm.batches import saved, share_package

PART_ROWS = 32_768  # rows of one part, and below anchors of one block: both bound a task's memory
BLOCK_ANCHORS = 8_192
BUCKET_ROWS = 2_048
FOCUS = 4  # coordinates of an anchor that are looked up
ROUNDING = 1e-7  # angles are widened by this, so that rounding loses no row
EXACT = 2.0 ** 52  # inner products below this are exact in floating point
ANCHOR_COLUMNS = ["id", "label", "vector", "lows", "highs"]
LEAST, MOST = -(1 << 62), 1 << 62


class Bucket:
    """Rows of similar length, with one sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.floats = ids, labels, vectors, vectors.astype(np.float64)
        self.shortest, self.longest = float(lengths.min()), float(lengths.max())
        scaled = vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.order = np.argsort(scaled, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(scaled, self.order, axis=0)
        self.place = np.argsort(self.order, axis=0, kind="stable").astype(np.int32)

    def candidates(self, anchor: np.ndarray, length: float, least: float, focus: np.ndarray) -> np.ndarray | None:
        """Rows that can score ``least`` or more with an anchor, or None if the bucket has none."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if least > reach * (1 + ROUNDING) or not length:
            return None if least > 0 else np.arange(len(self.ids))
        cosine = least / reach if reach else -1.0
        if cosine <= 0 and self.shortest == 0:
            return np.arange(len(self.ids))  # a row of length zero has no direction
        widest = np.arccos(np.clip(cosine, -1, 1)) + ROUNDING
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(own + widest, np.pi)) - ROUNDING
        high = np.cos(np.maximum(own - widest, 0)) + ROUNDING
        ranges = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, side="right"))
                  for f, a, b in zip(focus, low, high)]
        narrow = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = self.order[slice(*ranges[narrow]), focus[narrow]]
        for i, (first, end) in enumerate(ranges):
            if i != narrow and end - first < len(self.ids):
                place = self.place[rows, focus[i]]
                rows = rows[(place >= first) & (place < end)]
        return rows

    def scores(self, anchor: np.ndarray, length: float, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of an anchor with some rows."""
        vectors = self.floats if self.longest * length < EXACT else self.vectors
        if len(rows) > len(self.ids) // 4:
            return (vectors @ anchor.astype(vectors.dtype))[rows].astype(np.int64)
        return (vectors[rows] @ anchor.astype(vectors.dtype)).astype(np.int64)


def buckets_of(rows: pd.DataFrame) -> list[Bucket]:
    """All rows, longest first."""
    vectors = np.stack(rows["vector"]).astype(np.int64)
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    return [Bucket(ids[own], labels[own], vectors[own], lengths[own])
            for own in (order[at:at + BUCKET_ROWS] for at in range(0, len(order), BUCKET_ROWS))]


def search_part(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> Iterator[pd.DataFrame]:
    """The first k rows of a part in each of an anchor's score ranges: (anchor_id, band, id, score)."""
    found = []
    buckets = buckets_of(rows) if len(rows) and len(anchors) else []
    for anchor_id, label, anchor, lows, highs in zip(*(anchors[c] for c in ANCHOR_COLUMNS)) if buckets else ():
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in lows]
        wanted = list(lows)
        for bucket in buckets:
            some = bucket.candidates(anchor, length, min(wanted), focus)
            if some is None:
                break  # the buckets that follow are shorter still
            some = some[((bucket.labels[some] == label) == same_label) & (bucket.ids[some] != anchor_id)]
            scores, ids = bucket.scores(anchor, length, some), bucket.ids[some]
            for i, high in enumerate(highs):
                fit = (scores >= wanted[i]) & (scores <= high)
                if fit.any():
                    all_ids, all_scores = np.append(best[i][0], ids[fit]), np.append(best[i][1], scores[fit])
                    first = np.lexsort((all_ids, -all_scores))[:k]
                    best[i] = all_ids[first], all_scores[first]
                    if len(first) == k:
                        wanted[i] = int(all_scores[first[-1]])  # equal scores can still win by their id
        found += [pd.DataFrame({"anchor_id": anchor_id, "band": i, "id": ids, "score": scores})
                  for i, (ids, scores) in enumerate(best) if len(ids)]
    if found:
        yield pd.concat(found)


def first_in_bands(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, band, rank, id, score): the k highest scores in each of an anchor's score ranges.

    ``anchors`` has id, label, vector, and the ranges' ends in the arrays ``lows`` and ``highs``; ``rows`` has id,
    label and vector.
    Only rows of the anchor's label count, or only those of other labels.
    """
    share_package(rows.sparkSession)
    counts = anchors.agg(F.count("*").alias("a")).crossJoin(rows.agg(F.count("*").alias("r"))).first()
    down, across = max(1, -(-counts["r"] // PART_ROWS)), max(1, -(-counts["a"] // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, cells: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("down", "across")

    def search(groups):
        return pd.concat([pd.DataFrame({"anchor_id": [], "band": [], "id": [], "score": []}, dtype="int64"), *groups])

    met = dealt(anchors, "across", across, "down", down).cogroup(dealt(rows, "down", down, "across", across))
    best = met.applyInPandas(lambda a, r: search(search_part(a, r, same_label, k)),
                             "anchor_id bigint, band int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_numbers(vector: str, levels: int = 256):
    """floor(levels * x) of each component, or null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * levels)))


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both inputs have ``id`` and ``label`` bigint and ``vector`` array<bigint>, all of one size; other columns are not
    read. Scores are inner products, exact up to 2 ** 56. An anchor's positives are the ``positives``
    highest scoring other rows of its label. For each of them the first ``negatives`` rows of other labels follow whose
    score is between the two percentages of the positive's. Higher scores come first and ties go to the smaller id;
    fewer rows give fewer results. A positive with a score below zero has no negatives.

    Rows with a null id, label, vector or component take no part. Repeated rows count once; of different
    rows with one id, that with the smallest label and then vector counts. An anchor need not be among the rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        usable = df.select("id", "label", "vector").dropna().filter(F.forall("vector", F.isnotnull))
        return saved(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"),
                     "labelled-vectors")

    anchors, rows = clean(anchors), clean(rows)
    everything = {"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))}
    likes = first_in_bands(anchors.withColumns(everything), rows, True, positives).filter("score >= 0")
    likes = likes.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("likes"))
    asked = saved(anchors.join(likes.withColumnRenamed("anchor_id", "id"), "id").withColumns({
        "lows": F.expr(f"transform(likes, x -> (x.score * {low_percent} + 99) div 100)"),
        "highs": F.expr(f"transform(likes, x -> x.score * {high_percent} div 100)")}), "asked-anchors")
    unlike = first_in_bands(asked.select(*ANCHOR_COLUMNS), rows, False, negatives)
    named = asked.select(F.col("id").alias("anchor_id"), F.posexplode("likes").alias("band", "like"))
    return unlike.join(named, ["anchor_id", "band"]).select(
        "anchor_id", F.col("like.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("like.score").alias("positive_score"), F.col("score").alias("negative_score"))
