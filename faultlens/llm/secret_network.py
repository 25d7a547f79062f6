"""Secrets in texts: fixed patterns, and a character convolutional network over token-like strings.

The patterns find assigned passwords and tokens, access key ids and long hexadecimal strings exactly. The
network judges every other candidate, a long unbroken string, together with the text around it.
Filters slide over the characters; the strongest answer of each filter within the candidate and within its
surroundings gives the score. It is trained on labelled findings. On findings kept back, its scores are calibrated to
probabilities, and each style of string gets the highest threshold that still finds the wanted share of secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from faultlens.llm.batches import map_columns, read_table

KINDS = ("assign", "access", "hex")
ADDED_KIND = "string"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
                    re.IGNORECASE | re.ASCII)
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]++")
HEX = re.compile(r"[0-9a-f]{32,}+")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}+")

BEFORE, AFTER = 24, 8  # characters of the surroundings
WIDTH = 5  # characters of a filter
FILTERS = 32
SIGNS = 128  # characters told apart; all others count as one
PIECE = 4096  # characters judged at once; the strongest answers of a long candidate's pieces are combined
CHARS_AT_ONCE = 1 << 18


def candidate_spans(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in CANDIDATE.finditer(text)]


def pattern_spans(text: str, candidates: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by start and then by kind."""
    spans = [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    lower = text.lower() if "=" in text or ":" in text else ""
    if any(word in lower for word in ASSIGNED):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    for start, end in candidates:
        if end - start >= 32:
            spans += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def codes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < SIGNS - 1, codes, SIGNS - 1).astype(np.int64)


def style(found: str) -> str:
    """What a string is made of; each style has a threshold of its own."""
    digits, letters = re.search("[0-9]", found), re.search("[A-Za-z]", found)
    signs = re.search(r"[+/_.=-]", found.strip(".=-"))
    return " and ".join(name for name, has in (("digits", digits), ("letters", letters), ("signs", signs)) if has)


@dataclass
class SecretNetwork:
    tables: np.ndarray  # a filter's answer to each character, by place in the filter
    bias: np.ndarray
    weights: np.ndarray  # of the strongest answers within the candidate, and then within its surroundings
    offset: float = 0.0
    slope: float = 1.0  # with the offset, turns scores into log odds
    thresholds: dict[str, float] = field(default_factory=dict)

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """All filters at all places; the last axis of ``codes`` is longer by ``WIDTH - 1`` than the result."""
        places = codes.shape[-1] - WIDTH + 1
        return self.bias + sum(self.tables[k][codes[..., k:k + places]] for k in range(WIDTH))

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The strongest answer of each filter in each text."""
        out = np.zeros((len(texts), FILTERS))
        owners, pieces, size = [], [], 0

        def add():
            starts = np.cumsum([0] + [len(p) for p in pieces])
            found = self.answers(np.concatenate([*pieces, np.zeros(WIDTH - 1, np.int64)]))
            # A piece ends in the zeros that keep its filters out of the next one.
            np.maximum.at(out, owners, np.maximum.reduceat(found, starts[:-1], axis=0))

        for owner, text in enumerate(texts):
            codes = codes_of(text)
            for at in range(0, max(len(codes), 1), PIECE):
                piece = np.concatenate([codes[at:at + PIECE + WIDTH - 1], np.zeros(WIDTH - 1, np.int64)])
                owners.append(owner)
                pieces.append(piece)
                size += len(piece)
                if size > CHARS_AT_ONCE:
                    add()
                    owners, pieces, size = [], [], 0
        if pieces:
            add()
        return out

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """The probability that each finding (text before, string, text after) is a secret."""
        inside = self.strongest([found for _, found, _ in findings])
        around = self.strongest([before + "\0" * WIDTH + after for before, _, after in findings])
        scores = np.hstack([inside, around]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * scores, -50, 50)))

    def secrets(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        limits = np.array([self.thresholds.get(style(found), np.inf) for _, found, _ in findings])
        return self.probabilities(findings) >= limits if findings else np.zeros(0, bool)


def made_up_findings(count: int = 1500, seed: int = 7) -> list[tuple[str, str, str, int]]:
    """Labelled findings (before, string, after, label), all made up by rule: half random keys, half ordinary strings."""
    rng = np.random.default_rng(seed)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [digits + "abcdef", digits + "ABCDEF", digits + lower, digits + lower + lower.upper(),
                 digits + lower + lower.upper() + "+/", digits + lower + lower.upper() + "_-"]
    starts, vowels = ["b", "d", "f", "g", "l", "m", "n", "p", "r", "s", "st", "t", "th", "tr", "v", "w", ""], "aeiou"
    pick = lambda options: options[rng.integers(len(options))]
    syllable = lambda: pick(starts) + pick(vowels) + pick(["", "", "n", "r", "s", "t", "nd", "l"])
    word = lambda low=1, high=4: "".join(syllable() for _ in range(rng.integers(low, high + 1)))
    number = lambda: str(rng.integers(10 ** int(rng.integers(1, 9))))

    def key() -> str:
        alphabet, size = pick(alphabets), int(rng.integers(20, 65))
        body = "".join(alphabet[i] for i in rng.integers(len(alphabet), size=size))
        return pick(["", "", "", "sk_", "key-", "pat_"]) + body + pick(["", "", "", "="])

    def ordinary() -> str:
        kind = rng.integers(9)
        if kind < 3:
            text = word(6, 12)
            return pick([text, text.capitalize(), text.upper(), text + "."])
        if kind == 3:
            return pick([".", "-", "_", "/"]).join(word(1, 3) for _ in range(rng.integers(3, 7)))
        if kind == 4:
            return f"{word()}/{rng.integers(1990, 2030)}/{rng.integers(1, 13):02}/{word()}-{word()}.html"
        if kind == 5:
            return "".join(word(1, 2).capitalize() for _ in range(rng.integers(3, 7))) + pick(["", number()])
        if kind == 6:
            return "".join(str(d) for d in rng.integers(10, size=rng.integers(16, 24)))
        if kind == 7:
            return pick("-=._") * int(rng.integers(16, 60))
        return f"{word(2, 4)}{number()}.{word(1, 2)}{number()}.{word(2, 3)}.{pick(['com', 'org', 'net'])}"

    def surroundings(secret: bool) -> tuple[str, str]:
        before = " ".join(word() for _ in range(6))
        if rng.random() < (0.5 if secret else 0.05):
            return before + pick([" key: ", " auth=", ' "credential": "', " Bearer ", " pwd = '", " key "]), pick(['"', "'", " ", "\n"])
        return before + pick([" ", "\n", ' "', " | ", " ("]), pick([" ", ", ", "\n", '"', ")"]) + word()

    out = []
    for i in range(count):
        secret = i % 2 == 0
        before, after = surroundings(secret)
        found = key() if secret else ordinary()
        while len(found) < 16:
            found += word()
        out.append((before[-BEFORE:], found, after[:AFTER], int(secret)))
    return out


def train(findings: list[tuple[str, str, str, int]] | None = None, recall: float = 0.97, rounds: int = 14,
          batch: int = 64, rate: float = 0.01, seed: int = 3) -> SecretNetwork:
    """Fit the network on labelled findings: two thirds train it, the others calibrate it and set the thresholds.

    A threshold is the highest, up to one half, at which a style's secrets are found with the wanted recall. A style
    without any secret among those kept back, such as plain long words, never counts as one.
    """
    findings = made_up_findings() if findings is None else findings
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(findings))
    taught, kept_back = order[len(order) // 3:], [findings[i] for i in order[:len(order) // 3]]
    inside = [codes_of(findings[i][1][:PIECE]) for i in taught]
    around = [codes_of(findings[i][0] + "\0" * WIDTH + findings[i][2]) for i in taught]
    labels = np.array([findings[i][3] for i in taught], float)
    net = SecretNetwork(rng.normal(0, 0.3, (WIDTH, SIGNS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS))
    values = [net.tables, net.bias, net.weights, np.zeros(1)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(rounds):
        for own in np.array_split(rng.permutation(len(taught)), max(1, len(taught) // batch)):
            slopes = [np.zeros_like(v) for v in values]
            parts, tops = [], []
            for side in (inside, around):
                length = max((len(side[i]) for i in own), default=0) + WIDTH - 1
                codes = np.zeros((len(own), length), np.int64)
                for row, i in enumerate(own):
                    codes[row, :len(side[i])] = side[i]
                answers = net.answers(codes)
                top = answers.argmax(axis=1)
                parts.append(np.maximum(np.take_along_axis(answers, top[:, None], axis=1)[:, 0], 0))
                tops.append((codes, top))
            pooled = np.hstack(parts)
            error = 1 / (1 + np.exp(-(pooled @ net.weights + values[3]))) - labels[own]
            slopes[2], slopes[3] = pooled.T @ error / len(own) + 1e-4 * net.weights, error.mean(keepdims=True)
            back = error[:, None] * net.weights * (pooled > 0) / len(own)
            for part, (codes, top) in zip(np.split(back, 2, axis=1), tops):
                slopes[1] += part.sum(axis=0)
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (np.take_along_axis(codes, top + k, axis=1), np.arange(FILTERS)), part)
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    net.offset = float(values[3][0])
    _calibrate(net, kept_back, recall)
    return net


def _calibrate(net: SecretNetwork, findings: list[tuple[str, str, str, int]], recall: float) -> None:
    """Fit offset and slope by likelihood on findings kept back, and set the threshold of each style."""
    labels = np.array([f[3] for f in findings], float)
    if len(set(labels)) < 2:
        return
    odds = net.probabilities([f[:3] for f in findings])
    terms = np.column_stack([np.ones(len(odds)), np.log(odds / (1 - odds + 1e-30) + 1e-30)])
    weights = np.array([0.0, 1.0])
    for _ in range(20):  # Newton's method, held back a little so that separable findings give finite odds
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -50, 50)))
        curve = (terms * (p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(2)
        weights = weights - np.linalg.solve(curve, terms.T @ (p - labels) + 0.1 * (weights - [0.0, 1.0]))
    net.offset, net.slope = float(weights[0] + weights[1] * net.offset), float(weights[1])
    found = net.probabilities([f[:3] for f in findings])
    styles = np.array([style(f[1]) for f in findings])
    for name in np.unique(styles):
        secrets = np.sort(found[(styles == name) & (labels == 1)])
        if len(secrets):
            net.thresholds[str(name)] = min(0.5, float(secrets[math.floor((1 - recall) * len(secrets))]))


def added_spans(texts: list[str], candidates: list[list[tuple[int, int]]], known: list[list[tuple[str, int, int]]],
                net: SecretNetwork) -> list[list[tuple[str, int, int]]]:
    """Candidates that the network takes for secrets and that overlap no known span."""
    places, findings = [], []
    for n, text in enumerate(texts):
        spans = iter(sorted((a, b) for _, a, b in known[n]))
        span, reached = next(spans, None), 0
        for start, end in candidates[n]:
            while span and span[0] < end:
                reached, span = max(reached, span[1]), next(spans, None)
            if reached <= start:
                places.append((n, start, end))
                findings.append((text[max(0, start - BEFORE):start], text[start:end], text[end:end + AFTER]))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (n, start, end), secret in zip(places, net.secrets(findings)):
        if secret:
            out[n].append((ADDED_KIND, start, end))
    return out


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, net: SecretNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every row, as kind:start:end with code point positions, end exclusive.

    Columns: id, one count per pattern kind, SHA-256 of the pattern spans, and all spans by start and then by kind;
    those the network adds are of kind ``string``. A null text counts as empty and has none. Repeated rows
    each give a row, also with a null id; other columns are not read.
    """
    def make():
        def work(keys, texts):
            texts = [text or "" for text in texts]
            candidates = [candidate_spans(text) for text in texts]
            base = [pattern_spans(text, own) for text, own in zip(texts, candidates)]
            more = added_spans(texts, candidates, base, net)
            order = KINDS + (ADDED_KIND,)
            spans = [sorted(a + b, key=lambda s: (s[1], order.index(s[0]))) for a, b in zip(base, more)]
            counts = [[sum(s[0] == kind for s in own) for own in base] for kind in KINDS]
            return (keys, *counts, [hashlib.sha256(written(own).encode()).hexdigest() for own in base],
                    [written(own) for own in spans])
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"`{id_col}` {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                       + ", base_sha256 string, spans string", make)


def secret_spans(spark, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, tables_dir, "documents"), train())
