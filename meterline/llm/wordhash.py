"""Words of whole text columns as arrays of 64-bit hashes, computed with numpy on Arrow buffers.

A text is read as its UTF-8 bytes. A *word code table* maps each byte to 0 (a separator) or to a
non-zero code (a word byte, with A-Z mapped like a-z), so splitting and lower-casing are one lookup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPAN = 1 << 16  # bytes whose products are held at once
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def code_table(separators: list[tuple[int, int]]) -> np.ndarray:
    """Word code of every byte; ``separators`` are inclusive ranges of lower-cased byte values."""
    codes = np.arange(1, 257, dtype=np.uint64)
    for low, high in separators:
        codes[low:high + 1] = 0
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = code_table([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = code_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser that spreads every input bit over the result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                      for b in (np.uint64(_BASE), np.uint64(_INVERSE))]
    return _powers


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends in them; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def small_batches(batches, column: str = "text", size: int = 1 << 22):
    """The rows of Arrow batches in parts whose texts have about ``size`` bytes, so that long texts need no more memory."""
    for batch in batches:
        bounds, start = utf8_buffers(batch.column(column))[1], 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def hashed_words(texts: pa.Array, codes: np.ndarray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (or of its ``first_bytes``) of every text, in order, and each text's bounds in that array."""
    return hashed_bytes(*utf8_buffers(texts), codes, first_bytes)


def hashed_bytes(raw: np.ndarray, bounds: np.ndarray, codes: np.ndarray,
                 first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``hashed_words`` of texts that lie in ``raw``, one after another, between ``bounds``."""
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    begins = (codes != 0)[raw]
    before = np.concatenate([[False], begins[:-1]])
    before[bounds[:-1][bounds[:-1] < len(raw)]] = False
    starts = np.flatnonzero(begins & ~before)
    edges = np.append(starts, len(raw))
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(edges, starts[at] + SPAN, "right")) - 1)
        size = edges[to] - starts[at]
        up, down = _power_tables(max(SPAN, int(size)))
        own = starts[at:to] - starts[at]
        products = codes[raw[starts[at]:edges[to]]] * up[:size]
        if first_bytes is None:
            hashes[at:to] = np.add.reduceat(products, own) * down[own]
        else:
            ends = np.minimum(own + first_bytes, np.append(own[1:], size))
            parts = np.add.reduceat(np.append(products, np.uint64(0)), np.stack([own, ends], 1).ravel())
            hashes[at:to] = parts[::2] * down[own]
        at = to
    return mix(hashes), np.searchsorted(starts, bounds)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    total = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:len(words) - length + 1 + i]
    return mix(total)


def prefix_hashes(raw: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total`` and ``down`` at some ``places`` in ``raw``: ``(total[j] - total[i]) * down[i]`` depends only on the bytes from
    place i to place j. Callers ``mix`` it."""
    up, down = _power_tables(len(raw) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * up[:len(raw)])])
    return total[places], down[places]
