"""Secrets in texts: the patterns against their plain form, and the network on findings it has not seen.

All passwords, keys and tokens here are made up for these tests.
"""

import random
import re

import pytest

from faultlens.llm import secret_network as sn

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@pytest.fixture(scope="module")
def net():
    return sn.train()


def plain_spans(text):
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], sn.KINDS.index(s[0])))


def test_patterns_equal_their_plain_form():
    pick = random.Random(2)
    parts = ["password", "PassWd", "secret", "toKen", "token", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "AKIA", "AKIA",
             "ABCDEF123456", "0123456789abcdef", "0123456789abcdef", "hunter2", "correcthorse", "é", "\n", "."]
    found = 0
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(25)))
        assert sn.pattern_spans(text, sn.candidate_spans(text)) == plain_spans(text)
        found += len(plain_spans(text))
    assert found > 1000


def test_recall_and_precision_on_unseen_findings(net):
    unseen = sn.made_up_findings(2000, seed=99)
    guesses = net.secrets([f[:3] for f in unseen])
    secrets = [bool(f[3]) for f in unseen]
    assert sum(g and s for g, s in zip(guesses, secrets)) / sum(secrets) > 0.95
    assert sum(g and not s for g, s in zip(guesses, secrets)) / len(secrets) < 0.02


def test_spans_of_odd_rows(spark, net):
    key = "sk_9fQz7LmX2vRt8KpWc4Jd6HsB1nYg3"
    long_text = "so it went on and on " * 20_000 + f'auth="{key}" end'
    rows = [(1, None), (2, ""), (3, f"é use {key} now"), (3, f"é use {key} now"), (4, "token: 'abcdefgh12345678'"), (5, long_text),
            (6, "Donaudampfschifffahrtsgesellschaft owns www.example-ships.example.org ================")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, n_hex int")
    found = sorted((r.doc_id, r.n_assign, r.spans) for r in sn.find_secrets(docs, net).collect())
    start = long_text.index(key)
    assert found == [(1, 0, ""), (2, 0, ""), (3, 0, f"string:6:{6 + len(key)}"), (3, 0, f"string:6:{6 + len(key)}"),
                     (4, 1, "assign:0:24"), (5, 0, f"string:{start}:{start + len(key)}"), (6, 0, "")]
    assert sn.find_secrets(docs.limit(0), net).count() == 0


def test_a_long_string_is_judged_whole(net):
    ordinary = "-" * (3 * sn.PIECE)
    key = "".join(random.Random(1).choice("0123456789abcdefXYZ") for _ in range(60))
    inside = net.strongest([ordinary, ordinary + key])
    assert (inside[1] >= inside[0]).all() and (inside[1] > inside[0]).any()
