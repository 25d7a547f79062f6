"""Near-duplicate detection by SimHash fingerprints, with Golay codes to find close ones.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The binary Golay code maps every
23-bit word to the one codeword within three bits of it. Decoding a segment, and the segment with
each of its bits flipped, gives a few codeword numbers; two segments that differ in at most one bit
always share the number of the first among those of the second. Three differing bits leave either
one segment equal and another with at most one error, or all three segments with one error each, so
joins on the segment numbers of those cases find every pair within three bits. The true distance is
checked inside the join.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faultlens.llm.batches import map_columns, parts, read_table, saved, share_package

SEED = 42
MAX_DISTANCE = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b110001110101  # generator of the (23, 12) code


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the shingles' XXH64 values; zero for a text without words.

    Words are what ASCII white space separates; only A-Z are lower-cased. A text shorter than a
    shingle is hashed whole.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - span] + 1))
    hashed = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(starts)
    for at in range(0, total, 65536):
        pairs = zip(starts[at:at + 65536].tolist(), ends[span - 1:][at:at + 65536].tolist())
        values = np.array([hashed(joined[a:b], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.astype(np.int32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


def _error_table() -> np.ndarray:
    """For each syndrome, the one pattern of at most three wrong bits that causes it."""
    patterns = [0] + [sum(1 << b for b in bits) for n in (1, 2, 3) for bits in itertools.combinations(range(23), n)]
    table = np.zeros(2048, np.int32)
    table[_syndromes(np.array(patterns))] = patterns
    return table


ERRORS = _error_table()


def codeword_numbers(segments: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit word."""
    return (segments ^ ERRORS[_syndromes(segments)]) >> 11


def _around(segments: np.ndarray, width: int) -> np.ndarray:
    """Numbers of all codewords nearest to a segment or to it with one bit flipped; -1 fills up the rows."""
    probes = np.concatenate([segments[:, None], segments[:, None] ^ (1 << np.arange(width))], axis=1)
    numbers = np.sort(codeword_numbers(probes), axis=1).astype(np.int64)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
    numbers = np.sort(numbers, axis=1)[:, ::-1]
    return numbers[:, :max(1, int((numbers >= 0).sum(axis=1).max(initial=0)))]


def _combined(kind: int, columns: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for each combination of the columns' values, given with their widths in bits."""
    n = len(columns[0][0])
    keys, valid = np.full((n, 1), kind, np.int64), np.ones((n, 1), bool)
    for values, bits in columns:
        keys = (keys[:, :, None] << bits | np.maximum(values, 0)[:, None, :]).reshape(n, -1)
        valid = (valid[:, :, None] & (values >= 0)[:, None, :]).reshape(n, -1)
    return np.nonzero(valid)[0], keys[valid]


def join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, side): fingerprints within three bits of each other share a key on opposite sides."""
    segments = [(fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
                for first, width in SEGMENTS]
    exact = [(part[:, None], 22) for part in segments]
    near = [(codeword_numbers(part).astype(np.int64)[:, None], 12) for part in segments]
    around = [(_around(part, width), 12) for part, (_, width) in zip(segments, SEGMENTS)]
    found = []
    for kind, (same, other) in enumerate(itertools.permutations(range(3), 2)):
        found += [(0, _combined(kind, [exact[same], near[other]])), (1, _combined(kind, [exact[same], around[other]]))]
    found += [(0, _combined(6, [near[0], near[1], around[2]])), (1, _combined(6, [around[0], around[1], near[2]]))]
    return (np.concatenate([row for _, (row, _) in found]), np.concatenate([key for _, (_, key) in found]),
            np.concatenate([np.full(len(key), side, np.int8) for side, (_, key) in found]))


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different values of the column ``fingerprint`` (long) within three bits."""
    def make():
        def work(values):
            values = np.array(values, np.int64)
            rows, keys, sides = join_keys(values.view(np.uint64))
            return keys, sides, values[rows]
        return work

    keyed = map_columns(fingerprints, ["fingerprint"], "key bigint, side tinyint, fingerprint bigint", make)
    left = keyed.filter("side = 0").select("key", F.col("fingerprint").alias("a"))
    right = keyed.filter("side = 1").select("key", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_DISTANCE)
    # A fingerprint has nearly seventy keys. Size estimates leave that out, and a broadcast would gather all keys in the driver.
    pairs = left.join(right.hint("merge"), "key").filter(close)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a``-``b``: one root per connected component.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node it knows. Both keep the components, and end in stars. The links grow
    with the corpus, so they are joined by sort-merge and never held whole by one process.
    """
    pairs = saved(pairs.select("a", "b"), "links")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest.hint("merge"), "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        after = saved(small.select("p.*").filter("a <> b").distinct(), "links")
        changed = after.exceptAll(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        if after.count() == pairs.count() and changed.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", "b").distinct())
        pairs = after


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Groups of near-duplicate texts: (id, fingerprint as 16 hex digits, component_id, group).

    Texts whose fingerprints differ in at most three bits are linked; ``component_id`` is the smallest
    id that links reach, the row's own included; ``group`` is a fingerprint that names the group even if
    its ids are null. Null and empty texts have fingerprint zero and are
    linked like others. Repeated rows stay; rows with a null id keep it and do not name a component.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def work(keys, texts):
            values = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            return keys, values.view(np.int64)
        return work

    prints = saved(map_columns(docs, [id_col, text_col], f"{id_col} {kind}, fingerprint bigint", make), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = firsts.join(components(links(firsts)).hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")).hint("merge"), "root")
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return prints.join(named.select("fingerprint", "component_id", "root").hint("merge"), "fingerprint").select(
        id_col, digits("fingerprint").alias("fingerprint"), "component_id", digits("root").alias("group"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Ids may repeat: a row is found by its id and fingerprint, and of equal ones any one stays. Rows with
    a null id stay only if no other row of their group has an id. Other columns may have any names.
    """
    share_package(docs.sparkSession)
    groups = near_duplicates(docs, id_col, text_col, shingle_words)
    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so names that begin with it are free
    seen, kept_id, kept_print = f"{own}seen", f"{own}id", f"{own}print"
    kept = groups.groupBy("group").agg(F.min(F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("fingerprint").alias("print"))).alias("kept"))
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for part in parts(batch):
                prints = [f"{fingerprint(text, shingle_words):016x}" for text in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(prints, pa.string())],
                                                 names=[*part.schema.names, seen])

    marked = docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(seen, StringType())]))
    chosen = kept.select(F.col("kept.id").alias(kept_id), F.col("kept.print").alias(kept_print))
    same_row = (F.col(seen) == F.col(kept_print)) & F.col(id_col).eqNullSafe(F.col(kept_id))
    return marked.join(chosen.hint("merge"), same_row).dropDuplicates([seen, id_col]).select(*docs.columns)


def grouped_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
