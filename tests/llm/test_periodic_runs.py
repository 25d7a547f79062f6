"""Periodic runs against a plain search of every period, and the texts left after taking repetitions out."""

import random
import time

from faultlens.llm.periodic_runs import find_runs, periodic_runs, without_repetitions


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at > first and at - first + period >= max(shortest, 2 * period):
                found.setdefault((first - period, at), period)
            at += at == first
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_words(pick):
    words = []
    while len(words) < pick.randrange(80):
        block = [pick.randrange(3) for _ in range(pick.randrange(1, 9))]
        words += (block * 30)[:pick.randrange(1, 40)]
    return words


def test_equals_a_search_of_every_period():
    pick = random.Random(5)
    runs = 0
    for _ in range(4000):
        words, shortest = looping_words(pick), pick.choice([4, 7, 12])
        expected = plain_runs(words, shortest)
        assert periodic_runs(words, shortest) == expected
        runs += len(expected)
    assert runs > 4000


def test_long_repetitive_texts_take_time_in_proportion():
    separated = sum([["a"] * 50 + [str(i)] for i in range(1000)], [])
    halves = ["a"] * 30_000 + ["x"] + ["a"] * 30_000
    for words in (["a"] * 60_000, ["a", "b", "a"] * 20_000, separated, halves):
        start = time.perf_counter()
        assert periodic_runs(words)
        assert time.perf_counter() - start < 20


def test_repetitions_are_dropped_once_covered_by_a_run():
    words = ["x", *["a", "b", "c"] * 5, "y"]
    assert periodic_runs(words) == [(1, 15, 3)]
    assert without_repetitions(words, [(1, 15, 3)]) == ["x", "a", "b", "c", "y"]


def test_odd_rows(spark):
    loop = "go\tround " * 7
    rows = [(1, None), (2, ""), (3, loop), (3, loop), (None, loop), (4, "a b " * 12), (5, " \n")]
    docs = spark.createDataFrame([(key, text, 0, "x") for key, text in rows], "id long, body string, runs int, n_words string")
    found = sorted((r.id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs, "id", "body").collect())
    twice = (14, [(0, 14, 2)], "go round")
    assert found == [(0, *twice), (1, 0, [], ""), (2, 0, [], ""), (3, *twice), (3, *twice),
                     (4, 12, [(0, 12, 1)], "a b"), (5, 0, [], "")]
    assert find_runs(docs.limit(0), "id", "body").count() == 0
