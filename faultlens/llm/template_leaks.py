"""Benchmark decontamination that also catches questions whose numbers, names or units were changed.

Texts become templates: numbers, names within a sentence and units after a number turn into typed
placeholders. Windows of template words are joined by hash. A joined window is a leak if its slots are
consistent: equal values on one side stand opposite equal values on the other.

Short items and items full of numbers have no window with enough plain words. They get one as long as
the whole item, of exact words if even the whole item has too few plain ones.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import map_columns, read_table
from faultlens.llm.words import group_codes, mixed

WINDOW = 10  # template words
LEAST_PLAIN = 6  # words of a window that are not placeholders
FILTER_BITS = 22
FILTER_WINDOWS = 1_000_000  # up to this many benchmark windows, tasks drop other windows before the join
WORD = re.compile(r"\w+(?:[.,]\d+)*|[.!?](?=\s|$)")
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s min h hr hrs day days week weeks month months "
                  "year years minutes hours seconds kmh mph usd eur dollars euros cents percent metres meters "
                  "kilometres kilometers miles litres liters grams kilograms pounds degrees".split())
END, PLAIN, NUMBER, UNIT, CAPITAL = range(5)  # what a word can be, wherever it stands
MIX = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(dict):
    """Numbers words as they come, and keeps the kind and the hash of each in arrays."""

    def __init__(self, size: int = 1 << 19):
        super().__init__()
        self.kinds, self.codes = np.zeros(size, np.int8), np.zeros(size, np.uint64)

    def __missing__(self, word: str) -> int:
        number = len(self)
        if number == len(self.kinds):
            self.kinds, self.codes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.kinds, self.codes))
        self.kinds[number] = (END if word in ".!?" else NUMBER if word[0].isdigit() else UNIT if word.lower() in UNITS
                              else CAPITAL if word[0].isupper() and word[1:].islower() else PLAIN)
        self.codes[number] = xxhash.xxh64_intdigest(word.lower())
        self[word] = number
        return number


class Templates:
    """Hashes the template windows of texts."""

    def __init__(self):
        self.known = Vocabulary()

    def windows(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers and slots of a text; the hash of each window, and whether it has enough plain words.

        Numbers, units after a number, and capitalised words that don't begin a sentence are slots. A
        placeholder's hash is that of its kind.
        """
        if len(self.known) > 500_000:
            self.known = Vocabulary()
        words = WORD.findall(text or "")
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        kinds = self.known.kinds[numbers]
        first = np.ones(len(words), bool)
        first[1:] = kinds[:-1] == END
        inside = kinds != END
        numbers, kinds, first = numbers[inside], kinds[inside], first[inside]
        counted = np.zeros(len(kinds), bool)
        counted[1:] = kinds[:-1] == NUMBER
        slots = (kinds == NUMBER) | (kinds == UNIT) & counted | (kinds == CAPITAL) & ~first
        codes = np.where(slots, kinds.astype(np.uint64), self.known.codes[numbers])
        count = max(0, len(codes) - WINDOW + 1)
        total = np.zeros(count, np.uint64)
        for i in range(WINDOW if count else 0):
            total = total * MIX + codes[i:i + count]
        total = (total ^ total >> np.uint64(29)) * MIX
        filled = np.cumsum(np.concatenate(([0], slots)))
        return numbers, slots, total, WINDOW - (filled[WINDOW:] - filled[:count]) >= LEAST_PLAIN

    def whole_size(self, numbers: np.ndarray, slots: np.ndarray, keep: np.ndarray) -> int:
        """Length of the window that an item needs for itself: 0 if none, negative if of exact words.

        The first window doesn't count, as its first word can be a slot in a text and not in the item.
        """
        if not len(numbers) or keep[1:].any():
            return 0
        filled = slots[1:].sum() + (self.known.kinds[numbers[0]] == NUMBER)
        return len(numbers) if len(numbers) - filled >= LEAST_PLAIN else -len(numbers)

    def whole_windows(self, numbers: np.ndarray, slots: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all windows of a size from ``whole_size``. Their first word is a slot only if it is a number."""
        if len(numbers) < abs(size):
            return np.zeros(0, np.uint64)
        kinds, own = self.known.kinds[numbers].astype(np.uint64), self.known.codes[numbers]
        if size < 0:
            return group_codes(own, -size)
        heads = np.where(kinds == NUMBER, kinds, own)[:len(own) - size + 1]
        return mixed(heads * MIX + group_codes(np.where(slots, kinds, own)[1:], size - 1))


def windows(texts: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None = None,
            sizes: list[int] | None = None) -> DataFrame:
    """(id, at, window, slots, size) of every template window, or of those that ``wanted`` may hold.

    ``sizes`` are those of whole items to look for, with size 0 for ordinary windows. Without them the
    texts are items, and those that need a window for themselves get it.
    """
    kind = texts.schema[id_col].dataType.simpleString()

    def make():
        templates = Templates()

        def work(keys, values):
            out = [[], [], [], [], []]
            for key, text in zip(keys, values):
                numbers, slots, found, enough = templates.windows(text)
                keep = enough
                if wanted is not None:
                    keep = enough & wanted[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                out[2].append(found[keep])
                places = [(at, 0) for at in np.flatnonzero(keep).tolist()]
                for size in [templates.whole_size(numbers, slots, enough)] if sizes is None else sizes:
                    if size:
                        found = templates.whole_windows(numbers, slots, size)
                        if wanted is not None:
                            keep = wanted[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                        else:
                            keep = np.ones(len(found), bool)
                        out[2].append(found[keep])
                        places += [(at, size) for at in np.flatnonzero(keep).tolist()]
                if places:
                    words = [word for word in WORD.findall(text) if word not in ".!?"]
                for at, size in places:
                    filled = slots[at:at + (size or WINDOW)].copy() if size >= 0 else np.zeros(0, bool)
                    if size > 0:
                        filled[0] = words[at][0].isdigit()
                    out[0].append(key)
                    out[1].append(at)
                    out[3].append([words[at + i].lower() for i in np.flatnonzero(filled)])
                    out[4].append(size)
            out[2] = np.concatenate(out[2]).view(np.int64)
            return out
        return work

    return map_columns(texts, [id_col, text_col], f"id {kind}, at int, window bigint, slots array<string>, size int",
                       make)


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs (id, item, n_windows, changed_slots) of texts and the benchmark items they contain.

    Items without words, null texts and rows with a null id give no pair. Items with fewer than
    ``LEAST_PLAIN`` plain words are found by their exact words only, in upper or lower case. Repeated rows
    count once per window position. ``changed_slots`` is true if a number, name or unit was replaced.
    """
    items = windows(benchmark, item_col, item_text_col).dropna(subset=["id"]).distinct()
    some = items.select("window").distinct().limit(FILTER_WINDOWS + 1).toArrow()["window"].to_numpy()
    wanted = None
    if len(some) <= FILTER_WINDOWS:
        wanted = np.zeros(1 << FILTER_BITS, bool)
        wanted[(some.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    sizes = [row["size"] for row in items.filter("size != 0").select("size").distinct().collect()]
    found = windows(docs, id_col, text_col, wanted, sizes).dropna(subset=["id"])
    both = found.join(items.select(F.col("id").alias(item_col), F.col("slots").alias("original"), "window"), "window")
    pairs = F.size(F.array_distinct(F.arrays_zip("slots", "original")))
    consistent = (F.size("slots") == F.size("original")) & (pairs == F.size(F.array_distinct("slots"))) & (
        pairs == F.size(F.array_distinct("original")))
    return both.filter(consistent).groupBy(F.col("id").alias(id_col), item_col).agg(
        F.countDistinct("at").alias("n_windows"), F.bool_or(F.col("slots") != F.col("original")).alias("changed_slots"))


def leaked_documents(spark, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
