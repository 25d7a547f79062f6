"""Personal data in texts: fixed patterns, and a linear-chain conditional random field over word shapes.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers exactly. The random
field adds what they miss, such as cards written with dots or access tokens. It labels words by their
own shape and their neighbours' shapes, is trained on a small labelled table, and is decoded by the
Viterbi algorithm over batches of word sequences. Only words near a digit or an @ are decoded, since the
field's kinds of data always hold one.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
from pyspark.sql import DataFrame, functions as F

from faultlens.llm.batches import map_columns, read_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = KINDS + ("secret",)
TAGS = ["O"] + [f"{part}-{kind}" for kind in ADDED_KINDS for part in "BI"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, which keeps these searches linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]\S*")
WORDS_AT_ONCE = 1 << 15  # of sequences decoded together; a longer one is decoded alone
AROUND = 2  # words on either side of a telling word that are decoded with it


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by start and then by kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append(("email", start, free))
        else:
            free = max(free, start)
        at = text.find("@", max(free, at + 1))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdecimal, match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def shape_features(word: str) -> list[str]:
    """What a word looks like: its shape with repeated signs merged, its digits and its length."""
    shape = "".join("9" if c.isdigit() else "x" if c.islower() else "X" if c.isupper() else c for c in word[:60])
    short = re.sub(r"(.)\1+", r"\1+", shape)
    hexadecimal = len(re.sub(r"[^0-9a-fA-F]", "", word)) >= 20 and bool(re.search("[a-f]", word))
    return [f"shape {short}" if len(short) < 16 else "long shape", f"digits {min(sum(c.isdigit() for c in word), 20)}",
            f"length {min(len(word), 24) // 3}", f"signs {''.join(sorted(set(re.sub('[0-9xX]', '', shape))))[:4]}",
            f"token {hexadecimal}"]


class ShapeField:
    """Linear-chain CRF: a word's scores add up from its features and those of its neighbours."""

    def __init__(self):
        self.features: dict[str, int] = {}
        self.emit = np.zeros((0, len(TAGS)))
        self.step = np.zeros((len(TAGS), len(TAGS)))
        for i, tag in enumerate(TAGS):  # a span's inside only follows its own kind
            if tag.startswith("I-"):
                self.step[[j for j, before in enumerate(TAGS) if before[2:] != tag[2:]], i] = -30

    def _rows(self, words: list[str], learn: bool = False) -> list[list[int]]:
        shapes, rows = [shape_features(word) for word in words], []
        for i in range(len(words)):
            names = [f"{offset} {name}" for offset in (-1, 0, 1) if 0 <= i + offset < len(words)
                     for name in shapes[i + offset]] + ["any"]
            if learn:
                for name in names:
                    self.features.setdefault(name, len(self.features))
            rows.append([self.features[name] for name in names if name in self.features])
        return rows

    def train(self, sentences: list[tuple[list[str], list[str]]], rounds: int = 80, rate: float = 0.5,
              decay: float = 1e-3) -> None:
        """Maximise the likelihood of tagged sentences by gradient steps scaled per weight."""
        rows = [self._rows(words, learn=True) for words, _ in sentences]
        tags = [[TAGS.index(tag) for tag in own] for _, own in sentences]
        self.emit = np.zeros((len(self.features), len(TAGS)))
        fixed, past_emit, past_step = self.step < -1, np.full_like(self.emit, 1e-3), np.full_like(self.step, 1e-3)
        width = max(map(len, rows))
        mask = np.arange(width) < np.array([len(r) for r in rows])[:, None]
        gold = np.zeros((*mask.shape, len(TAGS)))
        for i, own in enumerate(tags):
            gold[i, np.arange(len(own)), own] = 1
        gold_steps = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        places = np.array([(i, t, f) for i, row in enumerate(rows) for t, own in enumerate(row) for f in own])
        for _ in range(rounds):
            scores = np.zeros_like(gold)
            np.add.at(scores, (places[:, 0], places[:, 1]), self.emit[places[:, 2]])
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, width):
                ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + self.step, 1)
                u = width - 1 - t
                after = _log_sum(self.step + (scores[:, u + 1] + behind[:, u + 1])[:, None, :], 2)
                behind[:, u] = np.where(mask[:, u + 1, None], after, 0)
            ends = ahead[np.arange(len(rows)), mask.sum(axis=1) - 1]
            total = _log_sum(ends, 1)[:, None, None]
            likely = np.exp(ahead + behind - total) * mask[:, :, None]
            pairs = np.zeros_like(self.step)
            for t in range(width - 1):
                joint = ahead[:, t, :, None] + self.step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :] - total
                pairs += (np.exp(joint) * mask[:, t + 1, None, None]).sum(axis=0)
            slope = np.zeros_like(self.emit)
            np.add.at(slope, places[:, 2], (gold - likely)[places[:, 0], places[:, 1]])
            slope -= decay * len(rows) * self.emit
            slope_step = np.where(fixed, 0, gold_steps - pairs - decay * len(rows) * self.step)
            past_emit += slope ** 2
            past_step += slope_step ** 2
            self.emit += rate * slope / np.sqrt(past_emit)
            self.step += rate * slope_step / np.sqrt(past_step)

    def _score(self, words: list[str], scores: np.ndarray) -> None:
        """Fill in the scores of each word's tags, some words at a time with their neighbours."""
        for at in range(0, len(words), 4096):
            first = max(at - 1, 0)
            rows = self._rows(words[first:at + 4097])[at - first:]
            for t, row in enumerate(rows[:4096], at):
                scores[t] = self.emit[row].sum(axis=0)

    def decode(self, sequences: list[list[str]]) -> list[list[str]]:
        """The likeliest tags of each word sequence, by the Viterbi algorithm over the whole batch."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            count = 1  # as many of the longest as fit, since all take the room of the first
            while count < len(order) and (count + 1) * len(sequences[order[-1]]) <= WORDS_AT_ONCE:
                count += 1
            own, order = order[-count:], order[:-count]
            lengths = np.array([len(sequences[i]) for i in own])
            scores = np.zeros((len(own), int(lengths.max()), len(TAGS)))
            for n, i in enumerate(own):
                self._score(sequences[i], scores[n])
            best, came = scores[:, 0].copy(), np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.step
                came[:, t] = paths.argmax(axis=1)
                best = np.where((t < lengths)[:, None], paths.max(axis=1) + scores[:, t], best)
            tag = best.argmax(axis=1)
            for n, i in enumerate(own):
                now, tags = int(tag[n]), []
                for t in range(lengths[n] - 1, -1, -1):
                    tags.append(TAGS[now])
                    now = int(came[n, t, now])
                out[i] = tags[::-1]
        return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


# Made-up training sentences; [kind] stands for a value of that kind below, also made up.
SENTENCES = [
    "Please write to [email] before noon", "contact | [email] | office", "Mail [email] or call [phone] today.",
    "Reach me at [phone] after work", "tel. [phone] and fax", "the host [ip] did not answer", "| [ip] | [ip] |",
    "charged card [card] on Monday", "her card is [card] , thanks", "[card]", "[phone]", "[email]", "[ip]",
    'token = [secret]', 'api_key = [secret] was found', "the secret [secret] leaked", "with [card] and [secret] inside",
    "licensed under CC BY-NC 4.0. See the file", "version 12.4 came out in 2019", "it sold 1,200 units in 3 weeks",
    "page 7 of 120", "| 14 | 250 | 3.5 |", "at 10:45 on 12/03/2021 we left", "Room 301, floor 3", "a+b = 12",
    "chapter 4 verse 17", "the total was $4,310.25 in 2020", "see @ann and @bob there", "he ran 42 km in 3.5 hours",
    "order 20391 shipped", "The words here have no numbers at all", "and then it was over.",
]
VALUES = {
    "email": ["ann.lee@mail.example.org", "b.kim77@example.com,", "info@shop.example.net.", "x_1@a.example.com"],
    "ip": ["10.20.30.40", "192.0.2.17,", "198.51.100.201.", "203.0.113.9"],
    "card": ["4000123412341234", "4000.1234.1234.1234", "4000 1234 1234 1234", "5100-1234-1234-1234,"],
    "phone": ["+1 (202) 555-0147", "+44 20 7946 0958", "+49.30.901820", "(202) 555-0199"],
    "secret": ['"9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"', "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
               '"00ffeeddccbbaa99887766554433221100aabbcc",'],
}


def labelled_examples() -> list[tuple[list[str], list[str]]]:
    """The small labelled table: each sentence with each choice of values, as words and tags."""
    out = []
    for sentence in SENTENCES:
        parts = re.split(r"\[(\w+)\]", sentence)
        for turn in range(4 if len(parts) > 1 else 1):
            words, tags = [], []
            for i, part in enumerate(parts):
                value = VALUES[part][(turn + i // 2) % len(VALUES[part])] if i % 2 else part
                own = value.split()
                words += own
                tags += [f"{'I' if n else 'B'}-{part}" for n in range(len(own))] if i % 2 else ["O"] * len(own)
            out.append((words, tags))
    return out


def train(examples: list[tuple[list[str], list[str]]] | None = None) -> ShapeField:
    field = ShapeField()
    field.train(examples or labelled_examples())
    return field


def plausible(kind: str, found: str) -> bool:
    """The checks that hold for a kind however it is written."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        return bool(IP.fullmatch(found)) and all(int(part[-4:]) <= 255 for part in found.split("."))
    return "@" in found if kind == "email" else len(found) >= 16


def _windows(text: str) -> list[list[tuple[int, int]]]:
    """Word positions around each word with a digit or an @; windows that touch are one."""
    out: list[list[tuple[int, int]]] = []
    done = 0
    for match in TELLING.finditer(text):
        if match.start() < done:
            continue
        start, end = match.span()
        while start > done and not text[start - 1].isspace():
            start -= 1
        before: list[tuple[int, int]] = []
        left = start
        for _ in range(AROUND):
            stop = left
            while stop > done and text[stop - 1].isspace():
                stop -= 1
            left = stop
            while left > done and not text[left - 1].isspace():
                left -= 1
            if left == stop:
                break
            before.insert(0, (left, stop))
        joined = out and not text[done:before[0][0] if before else start].strip()
        if joined:
            out[-1] += before + [(start, end)]
        else:
            out.append(before + [(start, end)])
        done = end
    for window in out:  # words after the last telling one are context only where no other window holds them
        follow = re.compile(r"\s*(\S{1,60})").match(text, window[-1][1])
        if follow and window is out[-1]:
            window.append(follow.span(1))
    return out


def added_spans(texts: list[str], known: list[list[tuple[str, int, int]]], field: ShapeField) -> list[list[tuple[str, int, int]]]:
    """Spans the field finds that overlap no known one, without punctuation at their ends."""
    windows = [(n, window) for n, text in enumerate(texts) for window in _windows(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    tags = field.decode([[texts[n][a:b] for a, b in window] for n, window in windows])
    for (n, window), own in zip(windows, tags):
        for _, group in itertools.groupby(
                zip(window, own, itertools.accumulate(tag[0] != "I" for tag in own)), key=lambda x: x[2]):
            words = list(group)
            kind, start, end = words[0][1][2:], words[0][0][0], words[-1][0][1]
            while start < end and texts[n][start] in "\"'([{<|,;:":
                start += 1
            while start < end and not texts[n][end - 1].isalnum():
                end -= 1
            if kind and start < end and plausible(kind, texts[n][start:end]) and all(
                    end <= a or b <= start for _, a, b in known[n]):
                found[n].append((kind, start, end))
    return found


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _all_spans(texts: list[str | None], field: ShapeField):
    texts = [text or "" for text in texts]
    base = [pattern_spans(text) if TELLING.search(text) else [] for text in texts]
    more = added_spans(texts, base, field)
    return texts, base, [sorted(a + b, key=lambda s: (s[1], ADDED_KINDS.index(s[0]))) for a, b in zip(base, more)]


def find(docs: DataFrame, field: ShapeField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every row, as kind:start:end with code point positions, end exclusive.

    Columns: id, one count per pattern kind, SHA-256 of the pattern spans, and all spans. A null text
    counts as empty and has none. Repeated rows each get a row.
    """
    def make():
        def work(keys, texts):
            _, base, spans = _all_spans(texts, field)
            counts = [[sum(s[0] == kind for s in own) for own in base] for kind in KINDS]
            return keys, *counts, [hashlib.sha256(written(own).encode()).hexdigest() for own in base], [written(x) for x in spans]
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"{id_col} {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                       + ", base_sha256 string, spans string", make)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_texts(docs: DataFrame, field: ShapeField, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data in the text replaced; null texts stay null."""
    others = [c for c in docs.columns if c != text_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others, text_col).schema)

    def make():
        def work(*columns):
            texts, _, spans = _all_spans(columns[-1], field)
            return *columns[:-1], [None if old is None else masked(text, own)
                                   for old, text, own in zip(columns[-1], texts, spans)]
        return work

    return map_columns(docs, [*others, text_col], schema, make).select(*docs.columns)


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find(read_table(spark, tables_dir, "documents"), train())
