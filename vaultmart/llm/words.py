"""Words, word hashes and shingles of many texts at once, as numpy arrays.

The operators read Arrow batches of documents. A batch is cut into blocks of
whole texts, and each block is handled with array operations over its UTF-8
bytes, so that the cost of a word does not include a Python call.

Hashes are 64 bits wide and depend only on the word, so that tasks and runs
agree on them. Equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one block holds at most, unless a single text is longer.
BLOCK_BYTES = 1_000_000

_UPPER = np.arange(256)
_UPPER = (_UPPER >= 65) & (_UPPER <= 90)

#: Byte tables of what separates words: ASCII white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix((np.where(_UPPER, np.arange(256) + 32, np.arange(256)) + 1).astype(np.uint64) * _BASE)


def _place_keys(places: np.ndarray) -> np.ndarray:
    return mix((places + 1).astype(np.uint64) * _STEP)


_PLACE_KEYS = _place_keys(np.arange(1 << 16))


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Weigh each value with an unrelated key for its place in its run, and add up the runs.

    Powers of one base would not do as keys: texts of two letters exist that
    give equal sums for every base.
    """
    first = int(starts[0])
    sizes = np.diff(np.append(starts, len(values)))
    places = np.arange(first, len(values)) - np.repeat(starts, sizes)
    keys = _PLACE_KEYS[places] if sizes.max() <= len(_PLACE_KEYS) else _place_keys(places)
    keys *= values[first:]
    return mix(np.add.reduceat(keys, starts - first))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, UTF-8 bytes, text offsets) blocks; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte of every word, and the number of the first word of each text (one more at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = offsets[offsets < len(data)]
    starts[edges] |= inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] |= inside[edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Hash each word of find_words, with A-Z read as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return _run_sums(np.where(separators, np.uint64(0), _BYTE_VALUES)[data], starts)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each run of values that begins at one of ``starts`` and lasts until the next."""
    return _run_sums(values.astype(np.uint64) + np.uint64(1), starts)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of n consecutive words; runs may cross texts, which the caller leaves out."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    grams = hashes[:count].copy()
    for k in range(1, n):
        grams *= _STEP
        grams += hashes[k : k + count]
    return mix(grams)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-word shingles of each text, sorted, one text after another, and where each text's begin.

    A text of fewer words, but at least one, has one shingle: all its words.
    """
    grams = gram_hashes(hashes, n)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= n:
            own = np.sort(grams[start : end - n + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(gram_hashes(hashes[start:end], end - start) if end > start else grams[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else grams[:0], ends
