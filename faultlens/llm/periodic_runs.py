"""Periodic runs: stretches of words that repeat themselves, such as looping output, menus or filler lines.

A run of period q is a longest possible stretch in which every word equals the one q words before it, with at
least two full periods. Words are read in order. Each earlier occurrence of a word stands for a match at their
distance, the lag. How far the match of a lag reaches is kept, so that it is followed only once, and a
lag whose match ends after enough words gives a run at once.

Lags are taken in bands, each up to twice the one before. A run of period q has q matches in a row at least,
so an occurrence only counts with as many words as its band's smallest lag. In a long stretch of a shorter
period the same words occur again and again. There a match can only begin where this stretch
or the earlier one begins, so only those places are compared. The work thus grows little faster than the text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from faultlens.llm.batches import map_columns

SHORTEST = 12  # words


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal values in a row from the start of both."""
    at, size, end = 0, 32, min(len(a), len(b))
    while at < end:
        differ = a[at:min(at + size, end)] != b[at:min(at + size, end)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, size = at + size, 2 * size
    return end


def _add_band(found: dict[tuple[int, int], int], codes: np.ndarray, names: np.ndarray, size: int, low: int,
              shortest: int) -> None:
    """Add the runs with periods from ``low`` to below its double; ``names`` tells groups of ``size`` words apart."""
    inside = np.full(len(names), -1)  # where the stretch of a much shorter period around a group begins
    upto = np.arange(len(names))  # and where it ends
    for (start, end), period in found.items():
        if 2 * period <= size <= end - start:
            inside[start:end - size + 1], upto[start:end - size + 1] = start, end
    everywhere: dict[int, list[int]] = {}
    heads: dict[int, list[int]] = {}
    reached: dict[int, int] = {}
    order = np.argsort(names, kind="stable")
    close = (names[order[1:]] == names[order[:-1]]) & (np.diff(order) < 2 * low)
    places = np.unique(np.concatenate([order[1:][close], order[:-1][close]]))  # all others are too far apart
    for at, name, around in zip(places.tolist(), names[places].tolist(), inside[places].tolist()):
        head = around in (-1, at)
        for before in reversed((everywhere if head else heads).get(name, ())):
            lag = at - before
            if lag >= 2 * low or 2 * lag > len(codes):
                break
            if lag < low or reached.get(lag, 0) > at or inside[before] == around >= 0:
                continue
            equal = min(upto[at] - at, upto[before] - before)  # words known to be equal by their shorter period
            end = reached[lag] = int(at + equal + agreement(codes[at + equal:], codes[before + equal:]))
            start = before - agreement(codes[:at][::-1], codes[:before][::-1])
            if end - start >= max(shortest, 2 * lag):
                found[start, end] = min(lag, found.get((start, end), lag))
        everywhere.setdefault(name, []).append(at)
        if head:
            heads.setdefault(name, []).append(at)


def periodic_runs(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``shortest`` words or more, by start and then by period."""
    index = defaultdict(count().__next__)
    codes = names = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    found: dict[tuple[int, int], int] = {}
    size = low = 1
    while 2 * low <= len(words) >= shortest:
        wanted = max(low, (shortest + 1) // 2)  # matches in a row that every run of the band has
        while size < wanted:
            step = min(size, wanted - size)
            pairs = names[:-step] * (len(words) + 1) + names[step:]
            names, size = np.unique(pairs, return_inverse=True)[1], size + step
        if len(names) < 2 or names.max() + 1 == len(names):
            break  # no group occurs twice, and so no longer one does
        _add_band(found, codes, names, size, low, shortest)
        low *= 2
    return sorted(((start, end - start, lag) for (start, end), lag in found.items()), key=lambda r: (r[0], r[2]))


def without_repetitions(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words outside all runs, and the first period of each run unless another run repeats it."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [word for word, repeats in zip(words, np.cumsum(edges[:-1]).tolist()) if not repeats] if runs else words


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(id, n_words, runs, collapsed) of every row: its periodic runs, and its text without their repetitions.

    ``runs`` holds (start, length, period) in words, by start and then by period. ASCII white space separates
    words; the words kept are joined by one space. A null or empty text has no words and no runs. Repeated rows
    each give a row, also with a null id; other columns are not read.
    """
    def make():
        def work(keys, texts):
            counts, runs, kept = [], [], []
            for text in texts:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                own = periodic_runs(words, shortest)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                kept.append(b" ".join(without_repetitions(words, own)).decode("utf-8", "replace"))
            return keys, counts, runs, kept
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"`{id_col}` {kind}, n_words bigint, "
                       "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", make)
