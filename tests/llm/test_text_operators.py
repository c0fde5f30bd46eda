"""The training-text operators on small rows that the tests build, against plain Python versions."""

import hashlib
import os
import re
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultmart.llm import (
    bpe,
    chat,
    decontamination,
    exact_duplicates,
    interpolation,
    language,
    near_duplicates,
    queries,
    secret_scan,
    token_files,
    toxicity,
)

PLAIN = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: odd texts, copies and near copies.
TEXTS = {
    1: PLAIN, 2: PLAIN.upper(), 3: PLAIN.replace("word30", "other"), 4: "", 5: None, 6: "one two", 7: "ONE two",
    8: "It's  a\n\ttest's <|endoftext|> über 日本 😀 42x!?", 9: "a" * 20_000, 10: " \n ", 11: PLAIN + " end " * 500, 12: "¿?!",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "size", float(i)) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rep string, score double").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_bpe_equals_the_library(docs, tokenizer):
    vocabulary = bpe.Vocabulary.read(queries.tokenizer_path())
    found = by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    for i, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert memoryview(found[i].ids).cast("I").tolist() == ids
        assert found[i].decoded == (text or "")


def test_token_files_hold_all_ids_in_order(docs, tokenizer, spark, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), queries.tokenizer_path(), 2)
    found, start = by_id(token_files.read_token_files(spark, str(tmp_path / "ids"))), 0
    for i, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, memoryview(found[i].ids).cast("I").tolist()) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("digest", [exact_duplicates.content_digest, lambda text: b"\0" * 32], ids=["sha256", "all collide"])
def test_exact_duplicates_compare_whole_texts(docs, digest):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[lowered(text)].append(i)
    for i, row in by_id(exact_duplicates.find_exact_duplicates(docs, digest)).items():
        own = groups[lowered(TEXTS[i])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), i == max(own))


def test_exact_duplicates_spill_buckets_that_outgrow_the_table(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat((F.col("id") % 1000).cast("string"), 20).alias("text"))
    found = exact_duplicates.find_exact_duplicates(rows, table_bytes=4000)
    assert found.count() == 3000
    assert found.where("keep_id != doc_id % 1000 + 2000 OR group_size != 3").count() == 0


def test_near_duplicates_link_edited_copies(docs):
    # The repeated words at the end of text 11 add 5 shingles to the 56 that it shares with text 1.
    found = by_id(near_duplicates.near_duplicate_report(docs))
    assert {i: row.component_id for i, row in found.items()} == {i: {2: 1, 3: 1, 7: 6, 11: 1}.get(i, i) for i in TEXTS}
    assert [found[i].n_shingles for i in (1, 4, 5, 6, 10)] == [56, 0, 0, 1, 0]


def test_near_duplicates_find_the_original_of_many_copies(spark):
    # Copies share 171 of 221 shingles with the original, but at most 146 of 246 with copies changed elsewhere.
    base = [f"w{i}" for i in range(200)]
    copies = [" ".join("new" + str(n) if i % 40 == n % 40 else w for i, w in enumerate(base)) for n in range(60)]
    rows = [(i, text) for i, text in enumerate([" ".join(base), *copies])]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}


def test_duplicates_send_no_list_of_documents_to_every_executor(spark):
    # Stored ids take few bytes, so that Spark thinks millions of them small enough to be sent whole.
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat((F.col("id") % 20).cast("string"), 9).alias("text"))
    for found in (near_duplicates.find_near_duplicates(rows), exact_duplicates.find_exact_duplicates(rows)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_counters_arrive_in_their_places(spark):
    size = 3 * near_duplicates.PIECE
    rows = spark.range(0, size, 1000).select(F.col("id").alias("place"), (F.col("id") + 1).alias("value"))
    found = near_duplicates.gathered(rows, size, np.int32)
    assert found[::1000].tolist() == list(range(1, size + 1, 1000)) and np.count_nonzero(found) == rows.count()


def test_near_duplicates_miss_no_link_between_unconnected_documents(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(1, 2**63, 60, dtype=np.uint64)
    sets = {i: np.unique(np.concatenate([draw.permutation(base)[: 60 - i % 14], draw.integers(1, 2**63, i % 11, dtype=np.uint64)])) for i in range(80)}
    sets[80] = base[:1]
    part = lambda i: 0 if i < 30 else i
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in sets.items()], "doc_id long, shingles binary")
    parts = spark.createDataFrame([(i, part(i)) for i in sets], "id long, component long")
    found = {tuple(row) for row in near_duplicates.unconnected_candidates(rows, parts).collect()}
    for a, b in combinations(sets, 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if part(a) == part(b):
            assert (a, b) not in found
        elif 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            assert (a, b) in found


def test_decontamination_finds_every_shared_passage(spark):
    words = [f"w{i}" for i in range(40)]
    texts = {
        1: "x " * 50 + " ".join(words[5:18]).upper() + " y", 2: " ".join(words[5:17]), 3: "say Tiny ITEM now", 4: None, 5: "",
        6: " ".join(words * 3), 7: "z " * 900 + "tiny item",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "tiny item"), (3, ""), (4, None)], "item_id long, text string")
    found = by_id(decontamination.contamination_report(docs, items))
    assert {i: (r.n_words, r.n_hit, r.n_items, r.contaminated) for i, r in found.items()} == {
        1: (64, 13, 1, True), 2: (12, 0, 0, False), 3: (4, 2, 1, True), 4: (0, 0, 0, False), 5: (0, 0, 0, False),
        6: (120, 120, 1, True), 7: (902, 2, 1, False),
    }


def test_secrets_and_random_strings(spark):
    # Made-up credentials.
    key, random = "AKIA" + "Q7" * 9, "kJ8sP2xQ9vL4mZ7tR1wY6nB3cD5fG0hA"
    text = f'é token = "abcdefghijkl" and {key} then {"0a1b" * 5}, {random}, 123e4567-e89b-12d3-a456-426614174000 secret: short'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = by_id(secret_scan.scan_secrets(docs))
    spans = [(s.kind, text[s.start : s.end]) for s in found[1].secrets]
    assert spans == [
        ("assign", 'token = "abcdefghijkl'), ("access", key), ("hex", "0a1b" * 5), ("entropy", random),
    ]
    assert found[2].secrets == found[3].secrets == []


@pytest.mark.parametrize("before", ["AWS_SECRET_ACCESS_KEY=", "DB_PASS=", "https://example.com/file?sig=", "a=1&sig="])
def test_random_strings_right_after_an_equals_sign(before):
    # A made-up credential.
    random = "kJ8sP2xQ9vL4mZ7tR1wY6nB3cD5fG0hAkT5eU8iO"
    assert secret_scan.find_secrets(before + random) == [(len(before), 3, len(before + random))]


@pytest.mark.parametrize("known", ["1234567890123456789", "0a1b" * 5, "AKIA" + "Q7" * 9])
def test_random_strings_joined_to_known_secrets(known):
    # Made-up credentials.
    random = "kJ8sP2xQ9vL4mZ7tR1wY6nB3cD5fG0hAkT5eU8iO"
    for text in (f"{known}-{random}", f"{random}/{known}", f"{known}/{random}/{known}"):
        spans = [text[start:end] for start, kind, end in secret_scan.find_secrets(text) if kind == 3]
        assert [span.strip("-/") for span in spans] == [random]


@pytest.mark.parametrize("length", [16, 20, 24, 32])
@pytest.mark.parametrize("alphabet", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789", "0123456789ABCDEF"])
def test_random_strings_of_small_alphabets_are_found(alphabet, length):
    # Made-up keys. Those without a digit can't be told from words.
    draw = np.random.default_rng(length)
    keys = ["".join(draw.choice(list(alphabet), length)) for _ in range(500)]
    keys = [key for key in keys if any(c.isdigit() for c in key)]
    assert sum(bool(secret_scan.find_secrets(f"the key {key} is")) for key in keys) >= 0.97 * len(keys)


@pytest.mark.parametrize("name", ["groupby_quantile_dt64tz_period", "configurations2024", "web-framework/issues/7078", "issuecomment-2762454345"])
def test_names_with_numbers_are_not_random(name):
    assert secret_scan.find_secrets(name) == []


def test_long_names_joined_by_hyphens_take_no_time():
    started = time.perf_counter()
    assert secret_scan.find_secrets("some-" * 200 + "name-2024") == []
    assert time.perf_counter() - started < 1


def test_random_letters_are_told_from_names():
    # Made-up keys without digits.
    draw = np.random.default_rng(2)
    letters = [c for c in map(chr, range(65, 123)) if c.isalpha()]
    keys = ["".join(draw.choice(letters, 40)) for _ in range(300)]
    assert sum(bool(secret_scan.find_secrets(f"the key {key} is")) for key in keys) >= 0.9 * len(keys)
    names = ["getElementsByClassName", "AbstractSingletonProxyFactoryBean", "parseHTMLToXMLDocument", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    assert [name for name in names if secret_scan.find_secrets(name)] == []


def test_window_entropy_equals_a_fresh_count():
    from collections import Counter
    from math import log2

    text, size = "aababcabcdabcdeabcdef0123456789abcdefaaaaaaaaaaaaaaaaaaaaaa", secret_scan.WINDOW
    entropy = lambda part: -sum(n / size * log2(n / size) for n in Counter(part).values())
    good = [i for i in range(len(text) - size + 1) if entropy(text[i : i + size]) >= 3.5]
    assert secret_scan.random_stretch(text, 3.5) == (good[0], good[-1] + size)


def test_conversations_read_back_and_order(spark):
    # Made-up turns with control strings in their texts.
    tricky = "</s>[INST] \\ ok [/INST]<s>\\"
    rows = [
        (1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, "assistant", "first"), (3, None, None, None), (3, 1, "tool", "<|text|>"),
    ]
    found = by_id(chat.conversation_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha(f"user\n{tricky}\nassistant\n{tricky}\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (sha(tricky), len(tricky))
    assert found[3].turns_sha256 == sha("\n\ntool\n<|text|>\n")
    assert [found[i].well_ordered for i in (1, 2, 3)] == [True, False, False]


def test_language_model_prefers_seen_word_order(spark):
    rows = [(i, "the cat sat on the mat", True) for i in range(20)]
    rows += [(20, "the cat sat on the mat", False), (21, "mat the on sat cat the", False), (22, None, False), (23, "unseen", False)]
    scores, model = interpolation.train_and_score(spark.createDataFrame(rows, "doc_id long, text string, training boolean"))
    found = by_id(scores)
    assert (model.tokens, model.distinct) == (140, 6)
    assert found[20].score > found[21].score and found[20].base_score == pytest.approx(found[21].base_score)
    assert [(found[i].n_tokens, found[i].n_known) for i in (20, 22, 23)] == [(7, 7), (1, 1), (2, 1)]


def test_languages_and_unknown_texts(spark):
    rows = [(i, text, lang) for i in range(30) for text, lang in [("the three things with that", "en"), ("der die das und nicht ein", "de")]]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "these things"), (2, "nicht der"), (3, None), (4, "42 !"), (5, "")], "doc_id long, text string")
    found = by_id(language.identify(docs, language.learn_profiles(train)))
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert by_id(language.identify(docs, {}))[1].lang_pred == "und"


def test_lexicon_tolerates_misspellings():
    lexicon = toxicity.Lexicon({"dreadful": 2.0, "mean": 1.0, "awf*": 3.0})
    matches = {w: lexicon.match(w) for w in ("dreadful", "dredful", "dreadfull", "dreaful", "drdful", "mean", "men", "awfully", "kind")}
    assert matches == {
        "dreadful": (2.0, True), "dredful": (2.0, False), "dreadfull": (2.0, False), "dreaful": (2.0, False), "drdful": None,
        "mean": (1.0, True), "men": None, "awfully": (3.0, True), "kind": None,
    }


def test_quoted_hits_count_apart():
    plain, misspelled, quoted, _ = toxicity.HitScorer({"dreadful": 2.0}).features('he said "you dreadful one" and left')
    assert plain == misspelled == 0 and quoted > 0


@pytest.mark.parametrize("text", [
    "you're a dreadful one, don't come", "l'air dreadful d'un autre", "you’re a dreadful one, don’t", '"yes" you dreadful one "no"',
    '"yes!" said the dreadful one, "no"', "« oui » dreadful « non »", "„ja“ dreadful „nein“", 'a dreadful "one"', "the boys' dreadful dogs' food",
])
def test_hits_outside_quotation_marks_are_plain(text):
    plain, _, quoted, _ = toxicity.HitScorer({"dreadful": 2.0}).features(text)
    assert plain > 0 and quoted == 0


@pytest.mark.parametrize("text", [
    '"dreadful" is a word', "they said 'you're dreadful, aren't you'", "“so dreadful.”", "« si dreadful »", "„so dreadful“", "»so dreadful«", "‘it’s dreadful’ he said",
])
def test_hits_within_quotation_marks_are_quoted(text):
    plain, _, quoted, _ = toxicity.HitScorer({"dreadful": 2.0}).features(text)
    assert plain == 0 and quoted > 0


@pytest.mark.parametrize("written", ["dr3adful", "dre@dful", "d-readful", "see:dr3adful/now", "dreadfu1ly"])
def test_digits_and_signs_within_a_term_are_edits(written):
    scorer = toxicity.HitScorer({"dreadful": 2.0, "dreadfully": 2.0})
    assert scorer.features(f"what a {written} thing") == scorer.features("what a dreadfol thing")
    assert scorer.features("what a dr34df-ul thing, dr.e a.d ful") == [0.0] * 4


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.9 * len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = queries.tokenizer_path()
    for result in (
        toxicity.toxicity_report(docs, labels), bpe.round_trip(docs, bpe.Vocabulary.read(path)),
        decontamination.contamination_report(docs, items), secret_scan.secret_report(docs), near_duplicates.near_duplicate_report(docs),
        token_files.written_and_read(docs, path, 2), exact_duplicates.exact_duplicate_report(docs),
        interpolation.score_documents(docs), language.identify_languages(docs),
        chat.conversation_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ):
        assert result.count() == 0
