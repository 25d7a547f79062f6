"""Words of many texts as 64-bit codes, computed over whole byte arrays at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0xD1342543DE82EF95
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count - 1, base, np.uint64))))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MIX
    return values ^ values >> np.uint64(29)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(place of the first, texts as UTF-8) in groups of about ``CHUNK_BYTES``; a longer text is a group."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield first, group
            group, size, first = [], 0, i
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and for each text the number of words before it.

    ASCII white space separates words. A code is a polynomial of the word's bytes, taken from running
    sums over all bytes; different words share one with a chance of about 2**-60.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if not hasattr(word_codes, "powers") or len(word_codes.powers) < len(data):
        size = max(len(data), 2 * CHUNK_BYTES)
        word_codes.powers, word_codes.inverse = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(np.where(space, np.uint64(0), BYTE_VALUES[data] * word_codes.powers[:len(data)]))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    codes = mixed((sums[ends - 1] - before) * word_codes.inverse[starts])
    offsets = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
    return codes, np.searchsorted(starts, offsets)


def group_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of the ``size`` words from each position on, put together from groups of doubling length."""
    count = max(0, len(codes) - size + 1)
    total, done, power = np.zeros(count, np.uint64), 0, codes
    width, factor = 1, int(MIX)
    while done < size:
        if size & width:
            total = total * np.uint64(factor) + power[done:done + count]
            done += width
        if done < size:
            power = power[:-width] * np.uint64(factor) + power[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
    return mixed(total)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each position on."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])
