"""Find secrets in texts: known patterns, and strings that look random.

Known kinds are assignments to secret-like names, access keys and long hex
runs. Beyond them, long candidate strings are judged by the Shannon entropy of
a sliding window. The window's character counts are updated by one character
in and one out. What counts as random depends on the character class: hex
digits, letters of one case with digits, letters and digits, or base64. Each
class has the limit that nearly all random strings of its alphabet and the
window's length reach. As words can have as much entropy, a window must also
change between words and numbers as often as random strings do. Strings
without a digit count if capitals begin new words in them far more often than
in names. Strings under 16 characters, or of small letters or capitals alone,
are not told from words. An allow list
suppresses strings that are random by design but no secret, such as UUIDs and
data in links.

Offsets are code points, ends exclusive. A null or empty text has no spans.
Repeated rows are scanned each for itself; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from math import factorial, log2, perm, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGNMENT = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Shortest value of an assignment that counts.
ASSIGNMENT_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Characters of a window at most; shorter runs are one window.
WINDOW = 24
#: Runs of each character class, with the small letters, capitals, digits and signs that random strings of it are drawn from.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{16,}"), (0, 0, 16, 0)),
    (re.compile(r"[0-9A-Z]{16,}|[0-9a-z]{16,}"), (0, 26, 6, 0)),
    (re.compile(r"[0-9A-Za-z]{16,}"), (26, 26, 10, 0)),
    (re.compile(r"[0-9A-Za-z+/_-]{16,}={0,2}"), (26, 26, 10, 2)),
)
#: Share of random windows that may fall below each limit of their class.
MISSED = 0.005
#: Where a word or number ends and the next begins without a sign between them.
CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
#: Where a capital begins a word in a string of letters, and how many letters there are to each such place in random strings, at most.
CAPITALISED, LETTERS_TO_CAPITALISED = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"), 3
#: Random-looking strings that are no secrets: UUIDs, paths of lower-case words, a word with a number, repeated placeholders.
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"[/_-]?(?:[A-Z]?[a-z]++[/_-]++)++[A-Z]?[a-z]*+"),
    re.compile(r"[A-Z]?[a-z]+[0-9]{1,4}"),
    re.compile(r"(.{1,8}?)\1{2,}.{0,7}"),
)

DIGIT = re.compile("[0-9]")
_SUMMANDS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def partitions(total: int, largest: int) -> Iterator[list[int]]:
    """Yield all ways to write ``total`` as a sum of falling numbers up to ``largest``."""
    if not total:
        yield []
    for first in range(min(total, largest), 0, -1):
        for rest in partitions(total - first, first):
            yield [first, *rest]


@cache
def least_entropy(symbols: int, length: int) -> float:
    """Return the bits a character that all but ``MISSED`` of the random strings of this length reach."""
    chances = []
    for counts in partitions(length, length):
        if len(counts) <= symbols:
            ways = factorial(length) * perm(symbols, len(counts))
            ways //= prod(map(factorial, counts)) * prod(map(factorial, Counter(counts).values()))
            chances.append((log2(length) - sum(_SUMMANDS[n] for n in counts) / length, ways / symbols**length))
    below = 0.0
    for entropy, chance in sorted(chances):
        below += chance
        if below > MISSED:
            return entropy
    return log2(length)


@cache
def least_changes(symbols: tuple[int, int, int, int], length: int) -> int:
    """Return the changes between words and numbers that all but ``MISSED`` of the random strings of this length reach, 1 at least."""
    shares = [n / sum(symbols) for n in symbols]
    chances = {(kind, 0): share for kind, share in enumerate(shares)}
    for _ in range(length - 1):
        following: Counter[tuple[int, int]] = Counter()
        for (last, changes), chance in chances.items():
            for kind, share in enumerate(shares):
                following[kind, changes + (kind != last and 3 not in (kind, last) and (last, kind) != (1, 0))] += chance * share
        chances = following
    below = 0.0
    for changes in range(length):
        below += sum(chance for (_, n), chance in chances.items() if n == changes)
        if below > MISSED:
            return max(changes, 1)
    return length


def random_stretch(text: str, least: float, changes: int = 0, change: re.Pattern[str] = CHANGE) -> tuple[int, int] | None:
    """Return the stretch covered by windows with ``least`` bits of entropy a character and so many changes."""
    window = min(WINDOW, len(text))
    counts = Counter(text[:window])
    total = sum(_SUMMANDS[n] for n in counts.values())
    limit = window * (log2(window) - least) + 1e-9
    begins = bytearray(len(text))
    for m in change.finditer(text) if changes else ():
        begins[m.start()] = 1
    changed = sum(begins[1:window])
    first = last = 0 if total <= limit and changed >= changes else None
    for at in range(window, len(text)):
        gone, new = text[at - window], text[at]
        if gone != new:
            n = counts[gone]
            total += _SUMMANDS[n - 1] - _SUMMANDS[n]
            counts[gone] = n - 1
            n = counts[new]
            total += _SUMMANDS[n + 1] - _SUMMANDS[n]
            counts[new] = n + 1
        changed += begins[at] - begins[at - window + 1]
        if total <= limit and changed >= changes:
            last = at - window + 1
            first = last if first is None else first
    return None if first is None else (first, last + window)


def random_stretches(text: str) -> list[tuple[int, int]]:
    """Return the stretches that look random in any character class, joined where they overlap."""
    found = []
    for characters, symbols in CLASSES:
        for run in characters.finditer(text):
            length = min(WINDOW, len(run[0]))
            changes, change = least_changes(symbols, length), CHANGE
            if not DIGIT.search(run[0]):
                changes, change = length // LETTERS_TO_CAPITALISED, CAPITALISED
            if stretch := random_stretch(run[0], least_entropy(sum(symbols), length), changes, change):
                found.append((run.start() + stretch[0], run.start() + stretch[1]))
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def blank_out(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Return the text with spaces in place of the spans, so that offsets stay."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Return (start, kind, end) of every secret, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= ASSIGNMENT_VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    for m in CANDIDATE.finditer(blank_out(text, spans)):
        found = m[0]
        if not DIGIT.search(found) and not CAPITALISED.search(found):
            continue
        if any(allowed.fullmatch(found) for allowed in ALLOWED):
            continue
        spans += [(m.start() + start, 3, m.start() + end) for start, end in random_stretches(found)]
    return sorted(spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, secrets): the spans of each text as structs of kind, start and end, in order."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in find_secrets(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, found)], [id_col, "secrets"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("secrets", T.ArrayType(span))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Count and list each document's secrets: (doc_id, n_assign, n_access, n_hex, base_sha256, spans)."""
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
