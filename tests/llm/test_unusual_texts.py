"""Long, damaged, missing and oddly named input of the corpus operators: results, memory and time."""

import gzip
import random
import time
import tracemalloc

from pyspark.sql import functions as F

from faultlens.llm import language_gru, pii_crf
from faultlens.llm.exact_topk import quantised, top_k
from faultlens.llm.simhash_golay import one_of_each_group
from faultlens.llm.toxicity_segments import maximal_segments
from faultlens.llm.warc import payload_digest, record_bytes, register


def test_a_long_text_of_numbers_among_short_ones_takes_little_memory():
    field = pii_crf.train()
    texts = ["call (202) 555-0199 now"] * 2000 + ["1234 56 7 " * 20_000]  # made up
    tracemalloc.start()
    found = pii_crf.added_spans(texts, [[] for _ in texts], field)
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    alone = pii_crf.added_spans(texts[:1], [[]], field)[0]
    assert alone and all(own == alone for own in found[:2000])


def test_long_sequences_are_scored_like_short_ones():
    field = pii_crf.train()
    words = ["tel.", "+49.30.901820", "and", "room", "12"] * 1000
    tags = field.decode([words, words[:10]])
    assert tags[0][:8] == tags[1][:8] and tags[0][4090:4100] == tags[0][0:10]


def test_language_stage_on_texts_without_labels_or_letters(spark):
    rows = [(1, "the house is on the hill and the road is long", "en"), (2, "la casa es muy bonita y grande para los dos", "es"),
            (3, "\u00bd \u00b2 \u2460", None), (4, None, None), (5, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_gru.drop_undetermined(unlabelled, language_gru.train(unlabelled)).count() == 5
    model = language_gru.train(docs)
    assert {r.doc_id for r in language_gru.drop_undetermined(docs, model).collect()} == {1, 2}
    assert {r.doc_id: r.lang_pred for r in language_gru.identify(docs, model).collect()}[3] == language_gru.UNDETERMINED


def all_segments(scores, start=0):
    """The best segment, then those on its left and right, by trying every one."""
    ends = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(ends, default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, a, b = best
    return all_segments(scores[:a], start) + [(start + a, start + b - 1)] + all_segments(scores[b:], start + b)


def test_all_toxic_segments_equal_brute_force():
    pick = random.Random(6)
    for _ in range(300):
        scores = [pick.uniform(0.1, 4) if pick.random() < 0.4 else -1.0 for _ in range(25)]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)
        assert [(a, b) for a, b, _ in found] == all_segments(scores)


def test_segment_search_takes_linear_time():
    def seconds(n):
        items = [(40 * i, 2.0) for i in range(n)]
        start = time.process_time()
        assert len(maximal_segments(items, 0.1)) == n
        return time.process_time() - start
    assert seconds(200_000) < 5  # minutes, if every search went through all segments


def test_search_among_no_vectors(spark):
    some = spark.createDataFrame([(1, [0], [5])], "id bigint, terms array<bigint>, weights array<bigint>")
    assert top_k(some, some.limit(0), 3).collect() == top_k(some.limit(0), some, 3).collect() == []


def test_components_are_rounded_down_and_broken_vectors_left_out(spark):
    vectors = [(1, [0.5, -0.001, 0.0]), (2, [float("nan"), 1.0, 1.0]), (3, [float("inf"), 1.0, 1.0]), (4, [None, 1.0, 1.0]), (5, None)]
    found = quantised(spark.createDataFrame(vectors, "vec_id bigint, v array<double>"), "vec_id", "v").collect()
    assert [tuple(r) for r in found] == [(1, [0, 1], [128, -1])]


def test_one_of_each_group_keeps_columns_of_any_name(spark):
    rows = [(1, "one two three four", 7, 8, 9), (2, "one two three four", 7, 8, 9), (3, "others stand here alone", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept_id int, _fingerprint int, unnamed int")
    assert sorted(map(tuple, one_of_each_group(docs).collect())) == [rows[0], rows[2]]


def test_damaged_payloads_are_noticed(spark, tmp_path):
    fields = {"record_type": "response", "record_id": "<urn:page:1>", "target_uri": "http://a.example/", "refers_to": None}
    good = gzip.decompress(record_bytes({**fields, "payload": b"whole page"}))
    (tmp_path / "a.warc").write_bytes(good.replace(b"whole page", b"wrong page"))
    register(spark)
    load = lambda how: spark.read.format("warc").option("payload", how).load(str(tmp_path)).first()
    assert load("false").payload_digest == f"sha1:{payload_digest(b'whole page')}"
    row = load("measured")
    assert (row.payload_bytes, row.payload_digest, row.payload) == (10, f"sha1:{payload_digest(b'wrong page')}", None)
