"""Removal of passages that an earlier document already has.

A window is a fixed number of consecutive words. Every word under a window that also occurs in a
document with a smaller id is removed. Three steps keep the data that moves small:

1. Each window is represented by the smallest hash of the shorter word groups inside it, its anchor.
   Neighbouring windows mostly share one, so there are few. Equal windows have equal anchors, hence
   only windows whose anchor occurs in two documents can repeat.
2. Such anchors set bits in a bitmap of fixed size, which every task gets. Tasks emit the hashes of
   windows whose anchor's bit is set. A full bitmap lets more windows through, and never drops one.
3. The smallest document id of each emitted window decides, per document, which windows are repeats.

Texts are compressed before they are shuffled to their repeats.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import map_columns, read_table
from faultlens.llm.words import chunks, group_codes, sliding_min, word_codes

WINDOW = 13
ANCHOR = 6  # words
BITMAP_BITS = 27  # 16 MB


class Windows:
    """Window hashes and anchors of the texts of one chunk."""

    def __init__(self, texts: list[bytes], window: int):
        codes, firsts = word_codes(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(firsts, len(codes))))
        count = max(0, len(codes) - window + 1)
        self.inside = owner[:count] == owner[window - 1:]  # the others reach into the next text
        self.owner, self.codes, self.window = owner[:count], codes, window

    def hashes(self) -> np.ndarray:
        return group_codes(self.codes, self.window)

    def anchors(self) -> np.ndarray:
        """The smallest hash of a shorter word group in each window."""
        small = min(ANCHOR, self.window)
        if not len(self.inside):
            return np.empty(0, np.uint64)
        return sliding_min(group_codes(self.codes, small), self.window - small + 1)


def shared_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Bitmap of the anchors that occur under at least two ids."""
    def make():
        def work(keys, texts):
            keys, out = np.array(keys, np.int64), []
            for first, chunk in chunks(texts):
                own = Windows(chunk, window)
                anchors, ids = own.anchors()[own.inside], keys[first + own.owner[own.inside]]
                new = np.ones(len(ids), bool)  # neighbouring windows mostly share their anchor
                new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1])
                out.append((anchors[new].view(np.int64), ids[new]))
            return [np.concatenate(column) for column in zip(*out)]
        return work

    anchors = map_columns(docs, ["id", "text"], "anchor bigint, id bigint", make)
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b")
    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    rows = shared.select(F.shiftright(bit, 6).alias("at"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 AS int))").alias("bit"))
    packed = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return bitmap.view(np.uint64)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, repeats): hashes of each document's windows that a document with a smaller id has too."""
    bitmap = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, window))

    def make():
        bits = bitmap.value

        def work(keys, texts):
            keys, out = np.array(keys, np.int64), []
            for first, chunk in chunks(texts):
                own = Windows(chunk, window)
                place = own.anchors() >> np.uint64(64 - BITMAP_BITS)
                maybe = bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)
                maybe = own.inside & maybe.astype(bool)
                hashes = own.hashes()[maybe] if maybe.any() else np.empty(0, np.uint64)
                out.append((hashes.view(np.int64), keys[first + own.owner[maybe]]))
            return [np.concatenate(column) for column in zip(*out)]
        return work

    windows = map_columns(docs, ["id", "text"], "window bigint, id bigint", make)
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    return windows.join(first, "window").filter("id > first").groupBy("id").agg(
        F.collect_set("window").alias("repeats"))


def compressed(docs: DataFrame) -> DataFrame:
    """(id, data): each text's UTF-8 bytes, compressed; a null text is an empty one."""
    def make():
        compress = zstandard.ZstdCompressor(level=3).compress
        return lambda keys, texts: (keys, [compress((text or "").encode("utf-8", "surrogatepass")) for text in texts])

    return map_columns(docs, ["id", "text"], "id bigint, data binary", make)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, kept): every row's text without passages that smaller ids have.

    Windows are judged on the texts as they came, not on what is left. Kept words are joined by one
    space. A null text has no words. Rows with a null id are kept whole and remove nothing elsewhere;
    rows that share an id do not remove each other's words.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    repeats = repeated_windows(rows.dropna(), window)

    def make():
        decompress = zstandard.ZstdDecompressor().decompress

        def work(keys, texts, repeats):
            n_words, n_removed, kept = [], [], []
            for text, own in zip(map(decompress, texts), repeats):
                words = text.split()
                n_words.append(len(words))
                if own:
                    hit = np.isin(Windows([text], window).hashes(),
                                  np.array(own, np.int64).view(np.uint64))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[:len(hit)] += hit
                    edges[window:window + len(hit)] -= hit
                    words = [word for word, covers in zip(words, np.cumsum(edges[:-1]).tolist()) if not covers]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            return keys, n_words, n_removed, kept
        return work

    return map_columns(compressed(rows).join(repeats, "id", "left"), ["id", "data", "repeats"],
                       f"{id_col} bigint, n_words bigint, n_removed bigint, kept string", make)


def deduplicated_passages(spark, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
