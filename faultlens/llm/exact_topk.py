"""Exact top-k search by integer inner product over sparse rows.

Candidates and queries are dealt into cells of bounded size. A cell holds its candidates as postings,
one list of (row, weight) per term. Query rows add their weighted postings term by term into a dense
score array; partition selection keeps the best k of each cell, and the cells' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import read_table, share_package

CELL_ROWS = 4096  # candidates, and queries, of one cell: bounds a task's memory whatever the input
QUERIES_AT_ONCE = 64


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of all entries, ordered by term."""
    lengths = [len(terms) for terms in rows["terms"]]
    if not sum(lengths):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    row = np.repeat(np.arange(len(rows)), lengths)
    term, weight = (np.concatenate(list(rows[c])).astype(np.int64) for c in ("terms", "weights"))
    order = np.argsort(term, kind="stable")
    return row[order], term[order], weight[order]


def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query within one cell, without the query's own id."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
    candidates = candidates.sort_values("id", kind="stable").reset_index(drop=True)
    ids = candidates["id"].to_numpy()
    firsts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    row, term, weight = _flat(candidates)
    terms, starts = np.unique(term, return_index=True)
    ends = np.append(starts[1:], len(term))
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries.iloc[at:at + QUERIES_AT_ONCE]
        q_row, q_term, q_weight = _flat(block)
        scores = np.zeros((len(ids), len(block)), np.int64)
        for t, start, end in zip(terms, starts, ends):
            low, high = np.searchsorted(q_term, [t, t + 1])
            if low < high:
                dense = np.zeros(len(block), np.int64)
                dense[q_row[low:high]] = q_weight[low:high]
                scores[row[start:end]] += weight[start:end, None] * dense
        if len(firsts) < len(ids):
            scores = np.maximum.reduceat(scores, firsts, axis=0)
        for column, query in enumerate(block["id"]):
            own, names = scores[:, column], ids[firsts]
            other = names != query
            own, names = own[other], names[other]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                keep = np.flatnonzero(own >= least)  # with all ties, in the order of their ids
            else:
                keep = np.arange(len(own))
            keep = keep[np.lexsort((names[keep], -own[keep]))][:k]
            found.append(pd.DataFrame({"query_id": query, "id": names[keep], "score": own[keep]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of each query with all candidates.

    Both inputs have ``id`` bigint, ``terms`` array<bigint> and ``weights`` array<bigint>. A candidate
    with a query's own id never counts, ties go to the smaller id, and fewer candidates give fewer rows.
    An id that occurs with several vectors counts with its best score. Rows with a null id or array take
    no part. Scores are exact while they fit in 64 bits.
    """
    share_package(queries.sparkSession)
    clean = lambda df: df.select("id", "terms", "weights").dropna().distinct()
    queries, candidates = clean(queries), clean(candidates)
    counts = queries.agg(F.count("*").alias("q")).crossJoin(candidates.agg(F.count("*").alias("c"))).first()
    down, across = (max(1, -(-n // CELL_ROWS)) for n in (counts["c"], counts["q"]))
    spread = F.xxhash64("id", "terms", "weights")

    def dealt(df: DataFrame, own: str, cells: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(spread, F.lit(cells)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(queries, "across", across, "down", down).groupBy("down", "across")
    right = dealt(candidates, "down", down, "across", across).groupBy("down", "across")
    best = left.cogroup(right).applyInPandas(
        lambda q, c: search_cell(q, c, k), "query_id bigint, id bigint, score bigint")
    merged = best.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = merged.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "b.id", (-F.col("b.minus")).alias("score"))


def quantised(vectors: DataFrame, id_col: str, vector_col: str, levels: int = 256) -> DataFrame:
    """Vectors as sparse integer rows: each component becomes floor(levels * x), and zeros are left out.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    entries = F.filter(F.transform(x, lambda v, i: F.struct(
        i.cast("bigint").alias("term"), F.floor(v.cast("double") * levels).alias("weight"))), lambda e: e["weight"] != 0)
    return vectors.filter(x.isNotNull() & finite).select(F.col(id_col).alias("id"), entries.alias("e")).select(
        "id", F.col("e.term").alias("terms"), F.col("e.weight").alias("weights"))


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    rows = quantised(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_k(rows.filter("id % 50 = 0"), rows, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
