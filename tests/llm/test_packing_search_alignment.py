"""Packed sequences, ranked search and token alignment against plain Python versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vaultmart.llm import alignment, bpe, packing, pretokens, queries, search, words

PLAIN = " ".join(f"word{i % 23}" for i in range(400))
# Made up for the tests: odd texts, copies, control strings and characters that tokenizers treat apart.
TEXTS = {
    1: PLAIN, 2: PLAIN.upper(), 3: PLAIN + " one more end", 4: "", 5: None, 6: "one two", 7: "ONE two", 8: " ", 9: "  two  blanks  ",
    10: "It's\ta\n\ntest's <|endoftext|><|startoftext|> <s> <0x41> über é 日本 😀 42x!? İ", 11: "a" * 30_000, 12: "one▁two ▁ x",
    13: "end " * 9000, 14: "¿?!", 15: "x\0y", 16: "one two",
}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "block", i, float(i)) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, rank long, length double").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or ""))


def test_pieces_are_powers_of_two_and_hold_all_ids(docs):
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    tokenizer, found = Tokenizer.from_file(path), defaultdict(list)
    rows = packing.pack(docs, path, 7).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        found[row.doc_id].append(row)
    for i, text in TEXTS.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], 0
        lengths = [row.length for row in sorted(found[i], key=lambda row: row.start)]
        assert lengths == sorted(lengths, reverse=True) and all(n <= 4096 and n & (n - 1) == 0 for n in lengths)
        assert len(lengths) == len(ids) // 4096 + (len(ids) % 4096).bit_count()
        for row in sorted(found[i], key=lambda row: row.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert memoryview(row.ids).cast("I").tolist() == ids[at : at + row.length]
            at += row.length
        assert at == len(ids)


def test_sequence_ids_of_a_bucket_lie_together(docs, spark, tmp_path):
    packing.write_buckets(packing.pack(docs, queries.tokenizer_path(queries.WORD_TOKENIZER), 7), str(tmp_path / "buckets"))
    rows = spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    lengths = [row.length for row in rows]
    assert lengths == sorted(lengths)


def test_packing_refuses_other_lengths(docs):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs, queries.tokenizer_path(queries.WORD_TOKENIZER), 7, longest=1000)


def ranking(texts, items, best):
    """Score every document for every item, one by one."""
    found = {i: own for i, text in texts.items() if (own := terms(text))}
    total, frequency = sum(own.total() for own in found.values()), Counter(term for own in found.values() for term in own)
    for item, text in items:
        scores = {}
        for i, own in found.items():
            m = 100 - 25 + 25 * own.total() * len(found) // total
            scores[i] = sum(
                count * math.floor(1000 * math.log((2 * len(found) + 2) / (2 * frequency[term] + 1)))
                * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * m)) for term, count in terms(text).items() if term in own
            )
        order = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:best]
        yield from ((item, rank + 1, i, scores[i]) for rank, i in enumerate(order))


@pytest.mark.parametrize("best", [2, 20])
def test_search_ranks_like_scoring_every_document(docs, spark, best):
    items = [(1, "One TWO two end"), (2, "word1 word2 more"), (3, ""), (4, None), (5, "absent"), (6, "日本 über 42x word3 a end")]
    table = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, search.search(docs, table, best).collect())) == sorted(ranking(TEXTS, items, best))


def test_search_drops_no_document_over_many_blocks(spark, monkeypatch):
    # Common and rare terms in random texts, over several blocks, and queries in several passes.
    monkeypatch.setattr(search, "PASS_TERMS", 30)
    draw = np.random.default_rng(3)
    texts = {i: " ".join(f"t{int(n)}" for n in draw.zipf(1.3, 12) if n < 500) for i in range(9000)}
    items = [(i, " ".join(f"t{int(n)}" for n in draw.zipf(1.2, 15) if n < 500)) for i in range(6)]
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = search.search(rows, spark.createDataFrame(items, "item_id int, text string"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(ranking(texts, items, 5))


def aligned(texts):
    """Align texts byte by byte."""
    path, model = queries.tokenizer_path(), queries.tokenizer_path(queries.PIECE_TOKENIZER)
    tokenizer, pieces = Tokenizer.from_file(path), SentencePieceProcessor(model_file=model)
    tokenizer.encode_special_tokens = True
    strings = bpe.Vocabulary.read(path).strings
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    for i, text in texts.items():
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
        split_a, split_b = [strings[x] for x in a], [piece(x) for x in b]
        if not text or not b"".join(split_a) == b"".join(split_b) == f" {text}".encode():
            yield i, 0, 0, [], []
            continue
        owner_a, owner_b = ([k for k, s in enumerate(split) for _ in s] for split in (split_a, split_b))
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        last = lambda owner: {at + 1 for at in range(len(owner)) if owner[at : at + 1] != owner[at + 1 : at + 2]}
        groups, before = [], 0
        for cut in sorted(last(owner_a) & last(owner_b)):
            own = (sorted(set(owner[before:cut])) for owner in (owner_a, owner_b))
            groups.append("|".join(",".join(str(ids[k]) for k in side) for ids, side in zip((a, b), own)))
            before = cut
        yield i, len(a), len(b), groups, links


def test_alignment_equals_comparing_bytes(docs):
    expected = {i: rest for i, *rest in aligned(TEXTS)}
    assert [i for i, (n, *_) in expected.items() if not n] == [4, 5, 12]
    documents = Counter(pair for *_, links in expected.values() for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    report = alignment.alignment_report(docs, queries.tokenizer_path(), queries.tokenizer_path(queries.PIECE_TOKENIZER))
    found = {row.doc_id: tuple(row)[1:] for row in report.collect()}
    assert found == {
        i: (
            n_a, n_b, len(groups), len(links), sum(documents[pair] == most[pair[0]] for pair in links),
            sum(documents[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "",
        )
        for i, (n_a, n_b, groups, links) in expected.items()
    }


def test_galloping_finds_the_ranks_of_a_binary_search():
    draw = np.random.default_rng(1)
    for short, long in [(0, 5), (1, 1), (5, 2000), (1000, 1000), (3000, 90)]:
        shorter, longer = (np.sort(draw.choice(20_000, n, replace=False)) for n in (short, long))
        assert alignment.gallop(shorter, longer).tolist() == np.searchsorted(longer, shorter).tolist()


def test_new_operators_on_empty_tables(empty, spark):
    path, words_path = queries.tokenizer_path(), queries.tokenizer_path(queries.WORD_TOKENIZER)
    item = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert packing.packing_report(empty, words_path, 2).count() == 0
    assert search.search(empty, item).count() == search.search(item.withColumnRenamed("item_id", "doc_id"), item.limit(0)).count() == 0
    assert alignment.alignment_report(empty, path, queries.tokenizer_path(queries.PIECE_TOKENIZER)).count() == 0


def mirrored(size):
    """Two different words of a and b that sums weighted with powers of one base can't tell apart."""
    a, b = "a", "b"
    while len(a) < size:
        a, b = a + b, b + a
    return a, b


def test_long_words_of_two_letters_differ_in_their_hashes():
    data = np.frombuffer(" ".join(mirrored(4096)).encode(), np.uint8)
    starts, *_ = words.find_words(data, np.array([0, len(data)]), words.WHITE_SPACE)
    assert len(set(words.word_hashes(data, starts, words.WHITE_SPACE).tolist())) == 2


@pytest.mark.parametrize("collide", [False, True])
def test_pieces_with_equal_hashes_keep_their_own_ids(collide, monkeypatch):
    if collide:
        monkeypatch.setattr(pretokens, "run_hashes", lambda points, starts: np.full(len(starts), 5, np.uint64))
    path = queries.tokenizer_path()
    with open(path, encoding="utf-8") as file:
        encoder = pretokens.PieceEncoder(*pretokens.library_encoder(file.read()))
    tokenizer = Tokenizer.from_file(path)
    for texts in [[*mirrored(1024), "one two one"], [*mirrored(4096)[::-1], "two three"], ["one four"], ["one"]]:
        for _, _, ids, offsets in encoder.encode_texts(pa.array(texts)):
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [tokenizer.encode(t).ids for t in texts]
