"""Exact encoding and decoding with merge-type SentencePiece models, by backtracking.

A merge-type encoding is the only sequence of pieces in which every piece and every pair of
neighbours survives being merged again from single characters. The encoder therefore takes the
longest piece at each position (found by an Aho-Corasick automaton), checks it against the piece
before it by re-merging the two, and backs up when nothing fits. Positions that failed are kept in
a bitfield, so none is tried twice and the work stays linear.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from faultlens.llm.batches import map_columns, read_table

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
MODEL_FILE = "piece_bpe_32k.model"


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file.

    Supports merge-type models with byte fallback, identity normalisation and a leading space, and
    raises ValueError for others.
    """

    def __init__(self, model: bytes, cached_units: int = 100_000):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or rules.precompiled_charsmap
                or any(p.type == USER_DEFINED for p in proto.pieces)):
            raise ValueError("needs a merge-type model with byte fallback, no normalisation and a leading space")
        self.pieces = [p.piece for p in proto.pieces]
        self.end_id = self.pieces.index("</s>")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_values = {i: b for b, i in self.byte_ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.units = self._unit_pattern()
        self.fits: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}  # the cache before the present one
        self.cached_units = cached_units

    def _unit_pattern(self) -> re.Pattern:
        """Splits text where no piece can cross: before a space, and on both sides of some punctuation.

        Short units repeat more often, so more of them are found in the cache.
        """
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in longer):
            return re.compile(r"(?s).+")
        crossed = set()
        for piece in longer:
            for left, right in zip(piece, piece[1:]):
                if left.isalnum() or left == SPACE:
                    crossed.add(right)
        ends = "".join(re.escape(c) for c in map(chr, range(128)) if not c.isalnum() and c not in crossed)
        return re.compile(f"{SPACE}*[^{SPACE}{ends}]+|{SPACE}+|[{ends}][^{SPACE}]*" if ends
                          else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, text: str) -> list[str]:
        """Merge single characters by the best-scored pair, leftmost first, until no pair is a piece."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if 0 <= left and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in self.scores:
                    heapq.heappush(queue, (-self.scores[pair], left, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, left, pair = heapq.heappop(queue)
            if parts[left] is None or after[left] >= len(parts) or parts[left] + parts[after[left]] != pair:
                continue
            right = after[left]
            parts[left], parts[right] = pair, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def fit(self, left: str, right: str) -> bool:
        """Whether two neighbours (or a first piece, with an empty left) come out of a merge unchanged."""
        if len(self.fits) > 150_000:
            self.fits.clear()
        fit = self.fits[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return fit

    def split(self, unit: str) -> list[str]:
        """The pieces of a unit; characters outside the vocabulary stand alone."""
        if unit.startswith(SPACE * 2):
            return self.merge(unit)  # pieces of spaces share one score, so their merges depend on the position
        ids, fits, n = self.ids, self.fits, len(unit)
        starts = [[] if character in ids else [character] for character in unit]
        for end, (before_end, piece) in self.matches.iter(unit):
            starts[end - before_end].append(piece)  # the longest come last
        chosen: list[str] = []
        tried: list[list[str]] = []  # what is left to try where each chosen piece starts
        at = failed = 0
        last, options = "", starts[0][:]
        while True:
            while options:
                piece = options.pop()
                end = at + len(piece)
                if failed and failed >> end & 1:
                    continue
                fit = fits.get((last, piece))
                if fit or fit is None and self.fit(last, piece):
                    break
            else:
                failed |= 1 << at
                at -= len(chosen.pop())
                last, options = chosen[-1] if chosen else "", tried.pop()
                continue
            chosen.append(piece)
            if end == n:
                return chosen
            tried.append(options)
            last, at, options = piece, end, starts[end]

    def _unit(self, unit: str) -> tuple[str, int, str]:
        found = self.older.get(unit)
        if found:
            self.cache[unit] = found
            return found
        pieces = self.split(unit)
        try:
            ids = [self.ids[piece] for piece in pieces]
            text = "".join(pieces).replace(SPACE, " ")
        except KeyError:  # characters outside the vocabulary become bytes
            ids = []
            for piece in pieces:
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
            text = self._decode_unit(ids)
        if len(self.cache) >= self.cached_units:
            self.older, self.cache = self.cache, {}
        found = self.cache[unit] = (" ".join(map(str, ids)), len(ids), text)
        return found

    def _decode_unit(self, ids: list[int]) -> str:
        out = bytearray()
        for i in ids:
            if i in self.byte_values:
                out.append(self.byte_values[i])
            elif i != self.end_id:
                out += self.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def encoded(self, text: str) -> tuple[str, int, str]:
        """Ids as decimal text, their number, and the text they decode to; an end id closes every text."""
        if not text:
            return str(self.end_id), 1, ""
        found = [self.cache.get(unit) or self._unit(unit) for unit in self.units.findall(SPACE + text.replace(" ", SPACE))]
        ids = " ".join([x[0] for x in found])
        return f"{ids} {self.end_id}", sum([x[1] for x in found]) + 1, "".join([x[2] for x in found])[1:]

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encoded(text)[0].split()]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the one space that encoding puts first is taken off again."""
        text = self._decode_unit(ids)
        return text[1:] if text.startswith(" ") else text


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes, read on the driver and sent along with the tasks (about half a megabyte)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every row: (id, n_tokens, ids array<int>, decoded).

    A null text counts as empty and gives the end id alone. Repeated rows each give a row.
    """
    def make():
        codec = PieceCodec(model)  # one for each task, so that its caches are freed with it

        def work(keys, texts):
            found = [codec.encoded(text or "") for text in texts]
            ids = [np.fromstring(x[0], np.int32, sep=" ") for x in found]
            return keys, [x[1] for x in found], ids, [x[2] for x in found]
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], f"{id_col} {kind}, n_tokens bigint, ids array<int>, decoded string",
                       make)


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_texts``, with SHA-256 digests in place of ids and text, so that rows stay small."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def make():
        codec = PieceCodec(model)  # one for each task, so that its caches are freed with it

        def work(keys, texts):
            found = [codec.encoded(text or "") for text in texts]
            return keys, [x[1] for x in found], [digest(x[0]) for x in found], [digest(x[2]) for x in found]
        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col],
                       f"{id_col} {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string", make)


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, for comparing tokenised corpora."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_model())
