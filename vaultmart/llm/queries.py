"""Ready-to-run jobs over a folder with ``documents``, ``labels``, ``benchmark`` and ``conversations`` as Parquet.

Each takes a session and the folder and covers the whole table. Tokenizer
files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultmart.llm import (
    alignment,
    bpe,
    decontamination,
    exact_duplicates,
    interpolation,
    language,
    near_duplicates,
    packing,
    search,
    secret_scan,
    token_files,
    toxicity,
)

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Ends each document in token-id files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The path of a tokenizer file, by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return bpe.round_trip(_table(spark, folder, "documents"), bpe.Vocabulary.read(tokenizer_path()))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages in every document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their shingles."""
    return near_duplicates.near_duplicate_report(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token-id files and list what the files hold."""
    return token_files.written_and_read(_table(spark, folder, "documents"), tokenizer_path(), END_ID)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts."""
    return exact_duplicates.exact_duplicate_report(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of the corpus."""
    return interpolation.score_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language.identify_languages(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document into training sequences of power-of-two lengths."""
    return packing.packing_report(_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every document."""
    return alignment.alignment_report(_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path(PIECE_TOKENIZER))
