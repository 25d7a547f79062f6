"""Each corpus operator against a plain version of it, on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from faultlens.llm import (exact_topk, hashed_lm, language_gru, passage_dedup, pii_crf, sentencepiece_codec, simhash_golay,
                           template_leaks, toxicity_segments, warc)
from faultlens.session import fresh_dir

DOCS = "text string, doc_id bigint, id string, row string"  # with columns whose names the operators use inside


def table(spark, rows):
    return spark.createDataFrame([(text, key, "x", "y") for key, text in rows], DOCS)


def texts(seed, count, words=60):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randrange(1, 7))) for _ in range(300)]
    return [" ".join(pick.choice(vocabulary) for _ in range(pick.randrange(words))) for _ in range(count)]


ODD = [(None, "a text without an id"), (900, None), (901, ""), (902, " \n\t "), (903, "word " * 30_000), (904, "x"), (904, "x")]


# ------------------------------------------------------------------ search

def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-3, 4, (90, 6))
    vectors[10:20] = vectors[10]  # ties
    rows = [(i, list(range(6)), [int(x) for x in v]) for i, v in enumerate(vectors)] + [(5, [0], [9]), (None, [0], [1]), (7, None, None)]
    df = spark.createDataFrame(rows, "id bigint, terms array<bigint>, weights array<bigint>")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in exact_topk.top_k(df.filter("id % 9 = 0"), df, 4).collect()}
    for query in range(0, 90, 9):
        scores = {i: int(v @ vectors[query]) for i, v in enumerate(vectors) if i != query}
        scores[5] = max(scores[5], int(9 * vectors[query][0]))
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4]
        assert [found[query, rank] for rank in (1, 2, 3, 4)] == best


def test_top_k_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1], [2]), (1, [1], [3])], "id bigint, terms array<bigint>, weights array<bigint>")
    assert [tuple(r) for r in exact_topk.top_k(df.filter("id = 0"), df, 5).collect()] == [(0, 1, 1, 6)]
    assert exact_topk.top_k(df.limit(0), df, 5).count() == 0


# ------------------------------------------------------------------ near duplicates

def test_keys_find_every_pair_within_three_bits():
    pick = np.random.default_rng(2)
    left = pick.integers(0, 1 << 63, 3000, dtype=np.uint64)
    right = left.copy()
    for _ in range(3):
        right ^= np.uint64(1) << pick.integers(0, 64, 3000, dtype=np.uint64)
    keys = [set(zip(rows[sides == side].tolist(), own[sides == side].tolist()))
            for side, (rows, own, sides) in enumerate(map(simhash_golay.join_keys, (left, right)))]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_fingerprint_keys_are_not_gathered_in_the_driver(spark, capsys):
    simhash_golay.links(spark.range(10).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_table_of_duplicates_is_broadcast(spark, capsys):
    simhash_golay.one_of_each_group(table(spark, list(enumerate(texts(5, 20))))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_equal_brute_force(spark):
    base = texts(3, 25, 300)
    rows = list(enumerate(base)) + [(100 + i, text + " end") for i, text in enumerate(base)] + ODD
    prints = [simhash_golay.fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted((str(rows[i][0]), f"{prints[i]:016x}", names[group[i]]) for i in range(len(rows)))
    docs = table(spark, rows)
    found = simhash_golay.near_duplicates(docs)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found.collect()) == want
    kept = simhash_golay.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_repeated_passages_equal_brute_force(spark):
    pick, passage = random.Random(4), " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{text} {passage if pick.random() < 0.5 else ''} {text[::-1]}") for i, text in enumerate(texts(4, 30))] + ODD
    first, words = {}, [(key, (text or "").split()) for key, text in rows]
    for key, own in words:
        for i in range(len(own) - 12):
            if key is not None:
                first[tuple(own[i:i + 13])] = min(key, first.get(tuple(own[i:i + 13]), key))
    want = []
    for key, own in words:
        gone = {i + j for i in range(len(own) - 12) if key is not None and first[tuple(own[i:i + 13])] < key for j in range(13)}
        want.append((str(key), len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    found = passage_dedup.without_repeats(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(want)


# ------------------------------------------------------------------ benchmark leaks

def test_changed_numbers_and_names_are_leaks(spark):
    item = "On Monday the farmer Alice sold 12 apples to Bob and then Alice gave 12 pears to her old neighbour."
    changed = item.replace("Alice", "Carol").replace("12", "35")
    mixed = item.replace("12 apples", "35 apples").replace("Alice gave", "Dora gave")
    docs = table(spark, [(1, f"before that. {item} after"), (2, changed), (3, mixed), (4, texts(5, 1, 200)[0]), *ODD])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in template_leaks.leaks(docs, benchmark).collect()}
    assert found[1, 7] is False and found[2, 7] is True and not {4, 900, 901, 903} & {key for key, _ in found}
    assert template_leaks.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_and_number_dense_items_are_leaks(spark):
    items = {1: "What is 12 + 35?", 2: "Which river flows through the old town of Vienna today?",
             3: "How many red apples did Alice eat?", 4: "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 now."}
    docs = table(spark, [(key, f"Easy. Question: {item} Answer: none") for key, item in items.items()] + [
        (11, "What is 12 + 36?"), (13, "They asked 5 How many red apples did Carol eat?"), (14, items[4].replace("13", "14")), *ODD])
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.changed_slots) for r in template_leaks.leaks(docs, benchmark).collect()}
    assert found == {(1, 1, False), (2, 2, False), (3, 3, False), (4, 4, False), (13, 3, True)}


# ------------------------------------------------------------------ archives

def test_archives_round_trip_with_filters(spark):
    rows = [(3, "http://a/", "same"), (1, "http://b/", "same"), (2, None, None), (5, "http://c/", "é" * 200_000), (4, "http://d/", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = fresh_dir(spark, "archive-test")
    warc.archive_pages(pages, path)
    read = spark.read.format("warc").load(path)
    found = {r.record_id: r for r in read.collect()}
    assert found["<urn:page:5>"].payload == ("é" * 200_000).encode() and found["<urn:page:5>"].payload_bytes == 400_000
    assert (found["<urn:page:3>"].record_type, found["<urn:page:3>"].refers_to) == ("revisit", "<urn:page:1>")
    assert found["<urn:page:4>"].refers_to == "<urn:page:2>" and found["<urn:page:1>"].payload == b"same"
    assert {r.record_id for r in read.filter("record_type = 'revisit'").collect()} == {"<urn:page:3>", "<urn:page:4>"}
    assert read.filter("target_uri LIKE 'http://c%'").select("payload_bytes").first()[0] == 400_000


def test_plain_archives_of_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record * 3)
    warc.register(spark)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(str(tmp_path)).collect()] == [b"hello"] * 3


# ------------------------------------------------------------------ models

def test_segments_are_the_best_ones():
    pick = random.Random(6)
    for _ in range(200):
        scores = [pick.choice([-1.0, -1.0, 2.0, 1.5]) for _ in range(12)]
        items = [(i, s) for i, s in enumerate(scores) if s > 0]
        best = max((sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)), default=0)
        found = toxicity_segments.maximal_segments(items, 1.0)
        assert not items or math.isclose(max(s for _, _, s in found), best)
        assert all(math.isclose(sum(scores[a:b + 1]), s) for a, b, s in found)


def test_toxicity_is_learned(spark):
    clean = texts(7, 120)
    rows = [(i, text + (" you rotten blockhead" if i % 3 == 0 else "")) for i, text in enumerate(clean)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs = table(spark, rows)
    scores = {r.doc_id: r.score for r in toxicity_segments.score_texts(docs, toxicity_segments.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(90, 120)) and scores[900] == scores[901] == 0
    unlearned = toxicity_segments.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity_segments.score_texts(docs, unlearned).collect()} == {0.0}


def test_language_is_learned(spark):
    pick = random.Random(8)
    make = lambda letters: " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcde") if i % 2 else make("vwxyz")) for i in range(80)]
    labelled = spark.createDataFrame([(text, "one" if i % 2 else "two") for i, text in rows[:60]], "text string, lang string")
    model = language_gru.train(labelled)
    docs = table(spark, rows + [*ODD, (950, "12 34 !?")])
    found = {r.doc_id: r.lang_pred for r in language_gru.identify(docs, model).collect()}
    assert all(found[i] == ("one" if i % 2 else "two") for i in range(60, 80))
    assert found[900] == found[901] == found[902] == found[950] == "und"
    assert language_gru.drop_undetermined(docs, model).columns == docs.columns
    assert {r.lang_pred for r in language_gru.identify(docs, language_gru.train(labelled.limit(0))).collect()} == {"und"}


def test_copies_of_a_text_take_one_place_in_language_training(spark):
    rows = spark.createDataFrame([("one two", "x"), ("three four", "x")] * 3, "text string, lang string")
    found = language_gru.training_words(rows, "text", "lang", 2)
    assert {r.word for r in found.collect()} == {"one", "two", "three", "four"}


def test_token_counts_are_exact_and_context_helps(spark):
    rows = [(i, "red green blue " * 20 if i % 2 else "one two three " * 20) for i in range(60)] + [(901, ""), (900, None), (902, "New New")]
    docs = table(spark, rows)
    model, counts = hashed_lm.fit(docs.filter("doc_id < 900"))
    tokens = {key: (text or "").lower().split() + [""] for key, text in rows}
    seen = Counter(token for key, own in tokens.items() if key < 900 for token in own)
    total, distinct = sum(seen.values()), len(seen)
    for row in hashed_lm.score(docs, model, counts).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-6)
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in seen for t in own))
        assert row.doc_id >= 900 or row.score > row.base_score
    assert hashed_lm.score(docs, *hashed_lm.fit(docs.limit(0))).count() == len(rows)


def test_personal_data_patterns_and_shapes(spark):
    pick, kinds = random.Random(9), (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))
    for _ in range(3000):
        text = "".join(pick.choice("ab.@@-+ 1234567890.. ()%é\n") for _ in range(40))
        want = set()
        for kind, pattern in kinds:
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and pii_crf.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                    want.add((kind, *match.span()))
        assert set(pii_crf.pattern_spans(text)) == want
    # Made-up personal data.
    rows = [(1, "write to x.y@example.org now"), (2, 'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"'), (3, "no data in 2020"), *ODD]
    docs, field = table(spark, rows), pii_crf.train()
    found = {r.doc_id: r for r in pii_crf.find(docs, field).collect()}
    assert found[1].spans == "email:9:24" and found[2].spans.startswith("secret:") and not found[3].spans and not found[900].spans
    assert found[900].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = pii_crf.mask_texts(docs, field)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()}[1] == "write to <email> now"


# ------------------------------------------------------------------ encoding

@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE))


def test_encoding_equals_the_library(spark, library):
    pick = random.Random(10)
    odd = [" ", "  a   b    c", "▁a", "\n\n\t x", "日本語😀 \0 x", "</s> <0x41>", "a" * 3000, " " * 37 + "the"]
    rows = list(enumerate(odd + texts(11, 30) + ["".join(pick.choice("abcdeth  \n\té▁.,<>(){}=\"19日한😀") for _ in range(50))
                                                 for _ in range(500)])) + ODD
    found = sentencepiece_codec.encode_texts(table(spark, rows), sentencepiece_codec.read_model()).collect()
    own = {key: text or "" for key, text in rows}
    for row in found:
        ids = library.encode(own[row.doc_id], add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), library.decode(ids))
