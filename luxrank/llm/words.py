"""Words of whole text batches as 64-bit hashes, computed with numpy.

A text column arrives in a task as one Arrow buffer. Its words are found and
hashed for the whole buffer at once, so the cost is a few nanoseconds a byte
and no Python object is made per word. Two different words share a hash with
probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once: bounds the working memory whatever the text lengths.
SLICE_BYTES = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value per byte, and a table in which A-Z share those of a-z.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _table(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


# Bytes that belong to a word. In UTF-8 every byte of a non-ASCII character is
# 0x80 or above, so byte tables state these classes exactly.
NOT_SPACE = _table([(0x20, 0x20), (0x09, 0x0D)])
LETTERS_AND_DIGITS = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
# Punctuation and line ends that part phrases, and words between them, spaces and tabs.
PHRASE_ENDS = ~_table([(ord(c), ord(c)) for c in ".,;:!?"] + [(0x0A, 0x0D)])
IN_PHRASE = ~PHRASE_ENDS & _table([(0x20, 0x20), (0x09, 0x09)])


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up), 2 * SLICE_BYTES)
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _MULTIPLIER, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse, np.uint64)])
        return self.up, self.down


_POWERS = _Powers()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _cut(data: np.ndarray, word_byte: np.ndarray, start: int, end: int) -> int:
    """The first end of a slice near ``SLICE_BYTES`` that splits no word."""
    stop = start + SLICE_BYTES
    while stop < end:
        gaps = np.flatnonzero(~word_byte[data[stop : stop + SLICE_BYTES]])
        if len(gaps):
            return min(stop + int(gaps[0]) + 1, end)
        stop += SLICE_BYTES
    return end


def word_spans(
    data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per slice of the buffer: its bytes, the word starts and ends in it, and its position."""
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        stop = _cut(data, word_byte, at, last)
        inside = word_byte[data[at:stop]]
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[breaks] = inside[breaks]
        ends = np.zeros(len(inside) + 1, dtype=bool)
        ends[1:] = inside
        ends[1:-1] &= ~inside[1:]
        inner = breaks[breaks > 0]
        ends[inner] = inside[inner - 1]
        yield data[at:stop], np.flatnonzero(starts), np.flatnonzero(ends), at
        at = stop


def prefix_sums(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running sums of the bytes' values times powers, from which any span's hash follows."""
    values = _FOLDED if fold_case else _EXACT
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(values[data], _POWERS.get(len(data) + 1)[0][: len(data)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes, equal for equal bytes (up to the case of A-Z if the sums fold it)."""
    return mix((sums[ends] - sums[starts]) * _POWERS.get(len(sums))[1][starts])


def word_hashes(texts: pa.Array, word_byte: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more entry than texts)."""
    (hashes,), bounds = word_and_stem_hashes(texts, word_byte, ())
    return hashes, bounds


def word_and_stem_hashes(
    texts: pa.Array, word_byte: np.ndarray, stems: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Like ``word_hashes``, with one more array per stem length: the hashes of the words' first bytes."""
    data, offsets = text_buffer(texts)
    hashes: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in (0, *stems)]
    positions = [np.zeros(0, np.int64)]
    for part, starts, ends, at in word_spans(data, offsets, word_byte):
        sums = prefix_sums(part)
        hashes[0].append(span_hashes(sums, starts, ends))
        for found, length in zip(hashes[1:], stems):
            found.append(span_hashes(sums, starts, np.minimum(starts + length, ends)))
        positions.append(starts + at)
    return [np.concatenate(h) for h in hashes], np.searchsorted(np.concatenate(positions), offsets)


def words_in_place(texts: pa.Array, word_byte: np.ndarray) -> tuple[np.ndarray, ...]:
    """The texts' bytes, each word's start, end and hash in them, and where each text's words start."""
    data, offsets = text_buffer(texts)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for part, starts, ends, at in word_spans(data, offsets, word_byte):
        found.append((starts + at, ends + at, span_hashes(prefix_sums(part), starts, ends)))
    starts, ends, hashes = (np.concatenate(arrays) for arrays in zip(*found))
    return data, starts, ends, hashes, np.searchsorted(starts, offsets)


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash per row for a sequence of hashes; the order of the parts matters."""
    total = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_MULTIPLIER) + part + _STEP)
    return total


def text_batches(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Split a record batch so that each part holds about ``max_bytes`` of text at most.

    A longer single text still comes whole, in a part of its own.
    """
    lengths = np.diff(text_buffer(batch.column(column))[1])
    start = size = 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
