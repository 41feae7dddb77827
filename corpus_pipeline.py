"""Prepares the ``documents`` table for training a language model.

Five stages run in order, each on all rows that the one before kept: identify
languages, keep one of each group of near duplicates, remove copies of benchmark
items, replace personal data, and encode to tokens.  Each stage's rows are written
as Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.contamination import find_contamination
from starmart.llm.language import UNKNOWN, identify, train
from starmart.llm.private import pseudonymize
from starmart.llm.similarity import near_duplicates
from starmart.llm.tokens import tokenize
from starmart.session import checkpoint_dir, scratch_path

SURROGATE_KEY = "documents"
#: Rows that Spark sends to Python at once.  Texts are long, and executors keep buffers for the largest batch they ever sent.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def with_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without any letter; fills in missing languages.

    If no text has a language to learn from, they stay missing.
    """
    prepare(spark)
    written = identify(docs, train(docs)).where(F.col("text").rlike(r"\p{L}"))
    return written.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document of smallest id in each group of near duplicates, once."""
    prepare(spark)
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark item, edited or not."""
    prepare(spark)
    copies = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    prepare(spark)
    return pseudonymize(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text; ``intact`` tells that they decode to it."""
    prepare(spark)
    encoded = tokenize(docs, digests=True)
    intact = F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", intact.alias("intact"))


STAGES = [
    ("language identification", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_surrogates),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages applied to ``<source_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
