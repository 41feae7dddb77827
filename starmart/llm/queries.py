"""The operators applied to the ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import classifier
from starmart.llm.alignment import align
from starmart.llm.contamination import find_contamination
from starmart.llm.language import identify, train
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.private import pseudonymize
from starmart.llm.quality import filter_quality
from starmart.llm.secrets import BASE, find_secrets, span_text
from starmart.llm.similarity import near_duplicates
from starmart.llm.suffixes import remove_repeated_bytes
from starmart.llm.tokens import tokenize
from starmart.llm.toxicity import fit, score
from starmart.session import checkpoint_dir, scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _id_remainder(n: int) -> F.Column:
    """Splits documents into n folds by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per document and whether it passes the base and calibrated rules."""
    judged = filter_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language per document; a quarter of the ids is held out of training."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the decoded bytes."""
    return tokenize(_table(spark, source_dir, "documents").select("doc_id", "text"), ids=None, digests=True).drop("text")


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    learned = labels.where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit(docs.select("doc_id", "text").join(learned, "doc_id"))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def linked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials per document: counts and digest of the strong ones, and all spans."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    strong = F.filter("found", lambda f: f["strong"])
    kinds = F.transform(strong, lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(span_text(strong), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"))


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key="documents").select("doc_id", "n_entities", "text")


def benchmark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it."""
    return find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left per document once passages of earlier documents are removed."""
    kept = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes left per document once strings that occur earlier are removed."""
    kept = remove_repeated_bytes(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % of their three-word shingles."""
    return near_duplicates(_table(spark, source_dir, "documents"), size=3, percent=90)


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    learned = labels.where(~held_out).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = classifier.fit(docs.select("doc_id", "text").join(F.broadcast(classifier.draw(learned)), "doc_id"))
    return classifier.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a digest of the groups."""
    return align(_table(spark, source_dir, "documents"), scratch_path(spark, "token-groups"), groups=False)
