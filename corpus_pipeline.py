"""A training corpus from raw documents: language, near-duplicates, benchmark leaks, secrets, token ids.

Each stage takes all documents that the one before kept. All but the last return documents
with the columns they came with; the last adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, language_id, secrets, sentence_pieces, simhash
from starloom.llm.pieces import default_model_path, load_pieces
from starloom.llm.text import read_table
from starloom.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter; where a document has no language, enter the one found."""
    model = language_id.fit(docs, [piece for piece, _, _ in load_pieces(default_model_path())])
    packed = docs.select(F.struct("*").alias("document"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(packed, model, ["document"], ("document", "text")).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*(F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring n_chars in line; other texts stay as they are."""
    return secrets.without_secrets(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return sentence_pieces.encode(docs, default_model_path())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
