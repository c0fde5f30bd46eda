"""Split texts the way GPT-2-style byte-level tokenizers do, and encode every distinct piece once.

The split pattern is
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Its pieces are found with array operations over character classes. The ids of
a piece do not depend on its surroundings, so a task encodes each piece once
and looks its later occurrences up. The same holds for the words of other
tokenizers, which ``PieceIds`` serves too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from vaultmart.llm.words import blocks, run_hashes

E = TypeVar("E")

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)

#: Pieces, and characters of theirs, that a worker remembers at most before it starts afresh.
MAX_KNOWN, MAX_CHARACTERS = 1_000_000, 16_000_000

_ONE_LETTER = np.array([ord(c) for c in "stmd"], np.uint32)
_TWO_LETTERS = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]


class CharacterClasses:
    """The class of each code point as the tokenizers library sees it, asked once per code point."""

    def __init__(self) -> None:
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self._table = np.full(0x110000, UNKNOWN, np.uint8)

    def _classify(self, char: str) -> int:
        for kind, around in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self._split(around + char + around)) == 1:
                return kind
        return SPACE

    def __call__(self, points: np.ndarray) -> np.ndarray:
        classes = self._table[points]
        missing = classes == UNKNOWN
        if missing.any():
            for point in np.unique(points[missing]).tolist():
                self._table[point] = self._classify(chr(point))
            classes = self._table[points]
        return classes


def piece_starts(points: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Flag the code points at which a piece begins; ``first`` flags those at which a text or section begins."""
    n = len(points)
    starts = first.copy()
    starts[1:] |= classes[1:] != classes[:-1]
    if n < 2:
        return starts
    # White space before something else: its last character stands alone, and a blank joins what follows.
    after = np.flatnonzero((classes[1:] != SPACE) & (classes[:-1] == SPACE) & ~first[1:]) + 1
    starts[after - 1] = True
    starts[after[points[after - 1] == 0x20]] = False
    # Contractions: a quote that begins a piece, and the letters after it.
    quotes = np.flatnonzero((points[:-1] == 0x27) & starts[:-1] & ~first[1:])
    if len(quotes):
        padded = np.append(points, [0, 0]).astype(np.uint32)
        closed = np.append(first, [True, True])
        short = quotes[np.isin(padded[quotes + 1], _ONE_LETTER)]
        long = quotes[[False] * len(quotes)]
        for a, b in _TWO_LETTERS:
            long = np.append(long, quotes[(padded[quotes + 1] == a) & (padded[quotes + 2] == b) & ~closed[quotes + 2]])
        starts[short + 1] = False
        starts[long + 1] = False
        ends = np.concatenate([short + 2, long + 3])
        starts[ends[ends < n]] = True
    return starts


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the positions of all runs that begin at ``begins`` and have these sizes, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def distinct_pieces(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct piece's hash and the number of one such piece, and for every piece which of them it is.

    Pieces are grouped by hash, then compared with the one that stands for them.
    """
    hashes = run_hashes(points, starts)
    keys, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = np.diff(np.append(starts, len(points)))
    model = first[kind]
    if (sizes == sizes[model]).all() and (points == points[spread(starts[model], sizes)]).all():
        return keys, first, kind
    # Different pieces share a hash.
    seen: dict[bytes, int] = {}
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    kind = np.array([seen.setdefault(points[a:b].tobytes(), len(seen)) for a, b in spans])
    first = np.unique(kind, return_index=True)[1]
    return hashes[first], first, kind


class PieceIds:
    """The token ids of pieces, by ``encode``, which maps a list of distinct pieces to their ids.

    Known pieces are found by their hash; their characters are compared before
    their ids are used again.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        #: For each key: where its characters begin, how many they are, where its ids begin, how many they are.
        self._places = np.zeros((4, 0), np.int64)
        self._points = np.zeros(0, np.uint32)
        self._ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray, points: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each piece, and whether the piece there is the same."""
        if not len(self._keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        slots = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        same = (self._keys[slots] == keys) & (self._places[1][slots] == sizes)
        at = np.flatnonzero(same)
        equal = points[spread(begins[at], sizes[at])] == self._points[spread(self._places[0][slots[at]], sizes[at])]
        if not equal.all():
            same[at[np.repeat(np.arange(len(at)), sizes[at])[~equal]]] = False
        return slots, same

    def _remember(self, keys: np.ndarray, points: np.ndarray, sizes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        if len(self._keys) + len(keys) > MAX_KNOWN or len(self._points) + len(points) > MAX_CHARACTERS:
            self._forget()
        if len(points) > MAX_CHARACTERS:
            return
        keys, one = np.unique(keys, return_index=True)
        places = np.stack([np.cumsum(sizes) - sizes + len(self._points), sizes, np.cumsum(counts) - counts + len(self._ids), counts])
        where = np.searchsorted(self._keys, keys)
        unused = self._keys[np.minimum(where, len(self._keys) - 1)] != keys if len(self._keys) else np.ones(len(keys), bool)
        where, keys, one = where[unused], keys[unused], one[unused]
        self._keys = np.insert(self._keys, where, keys)
        self._places = np.insert(self._places, where, places[:, one], axis=1)
        self._points = np.concatenate([self._points, points])
        self._ids = np.concatenate([self._ids, ids])

    def __call__(self, text: str, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all pieces in a row, and where each piece's begin (one more at the end).

        ``points`` are the code points of ``text``; the first piece starts at 0.
        """
        keys, first, kind = distinct_pieces(points, starts)
        begins, sizes = starts[first], np.diff(np.append(starts, len(points)))[first]
        slots, known = self._find(keys, points, begins, sizes)
        at, counts, ids = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), self._ids
        at[known], counts[known] = self._places[2:, slots[known]]
        if not known.all():
            new = ~known
            found = self._encode([text[a : a + n] for a, n in zip(begins[new].tolist(), sizes[new].tolist())])
            counts[new] = own = np.fromiter(map(len, found), np.int64, len(found))
            at[new] = len(ids) + np.cumsum(own) - own
            flat = np.fromiter((x for piece in found for x in piece), np.uint32, int(own.sum()))
            ids = np.concatenate([ids, flat])
            self._remember(keys[new], points[spread(begins[new], sizes[new])], sizes[new], flat, own)
        return ids[spread(at[kind], counts[kind])], np.concatenate([[0], np.cumsum(counts[kind])])


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Return a block's text, its code points, and the text offsets counted in them."""
    text = data.tobytes().decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(points) < len(data):
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return text, points, offsets


class BlockEncoder:
    """Encode blocks of texts piece by piece; subclasses say where pieces begin.

    ``encode`` maps a list of distinct pieces to their ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._ids = PieceIds(encode)

    def _begins(self, text: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Flag the code points at which a piece begins; ``first`` flags where texts begin, and the end."""
        raise NotImplementedError

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts of a block in a row, and where each text's begin (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text, points, bounds = code_points(data, offsets)
        first = np.zeros(len(points) + 1, bool)
        first[bounds] = True
        starts = np.flatnonzero(self._begins(text, points, first))
        ids, ends = self._ids(text, points, starts)
        return ids, ends[np.searchsorted(starts, bounds)]

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, end row, ids, offsets) for each block of a text column; null reads as empty."""
        for start, end, data, offsets in blocks(texts):
            yield start, end, *self.encode_block(data, offsets)


class PieceEncoder(BlockEncoder):
    """Cuts texts by the pattern above, and at the ``special`` strings."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: list[str]) -> None:
        super().__init__(encode)
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._classes = CharacterClasses()

    def _begins(self, text: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        special = [m.span() for m in self._special.finditer(text)] if self._special else []
        if special:
            ends = np.flatnonzero(first)
            special = [(a, b) for a, b in special if np.searchsorted(ends, a, "right") == np.searchsorted(ends, b, "left")]
            for a, b in special:
                first[[a, b]] = True
        starts = piece_starts(points, self._classes(points), first[:-1])
        for a, b in special:
            starts[a + 1 : b] = False
        return starts


class WordEncoder(BlockEncoder):
    """Cuts texts after runs of ASCII white space, for tokenizers that drop white space."""

    def _begins(self, text: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        space = (points == 0x20) | (points - np.uint32(0x09) < 5)
        starts = first[:-1].copy()
        starts[1:] |= space[:-1] & ~space[1:]
        return starts


class SpacedWordEncoder(BlockEncoder):
    """Cuts texts before runs of blanks, for tokenizers whose tokens hold blanks at their beginning only."""

    def _begins(self, text: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        space = points == 0x20
        starts = first[:-1].copy()
        starts[1:] |= space[1:] & ~space[:-1]
        return starts


def library_encoder(content: str, special_as_text: bool = False) -> tuple[Callable[[list[str]], list[list[int]]], list[str]]:
    """Return the encoding function of a ``tokenizers`` file's content, and the strings of its special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    encode = tokenizer.encode_batch_fast
    special = [] if special_as_text else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return lambda pieces: [x.ids for x in encode(pieces, add_special_tokens=False)], special


_encoders: dict[str, object] = {}


def worker_encoder(name: str, make: Callable[[], E]) -> E:
    """Return this worker's encoder of that name, so that later tasks find the pieces that earlier ones met."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = make()
    return _encoders[name]


def packed_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value each."""
    buffers = [None, pa.py_buffer((offsets * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's ids into one binary value of little-endian unsigned 32-bit integers."""
    return packed_column(ids.astype("<u4", copy=False), offsets)
