"""Turn raw documents into token ids for language-model training.

Documents whose language can't be told are removed, then exact copies, near
copies and documents contaminated by the benchmark. What is left is encoded.
Each stage is written as Parquet before the next one reads it.

Null and empty texts have no language, so they go in the first stage. Of equal
texts the one with the largest id stays, of near copies the one with the
smallest. Ids must be unique: rows that share one stay or go together. Long
texts are handled whole. An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultmart.llm import bpe, decontamination, exact_duplicates, language, near_duplicates
from vaultmart.llm.queries import tokenizer_path
from vaultmart.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a language."""
    return language.drop_unidentified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of several equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: (doc_id, n_tokens, ids, decoded), where ``decoded`` is the text read back from the ids."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path())
    encoded = bpe.encode_and_decode(docs, vocabulary)
    return encoded.selectExpr("doc_id", "octet_length(ids) div 4 AS n_tokens", "ids", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
