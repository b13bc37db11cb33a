"""Cleaning a corpus for training: five steps from raw documents to piece ids.

Each step reads what the one before it wrote.  Toxic documents, near copies and
documents that hold benchmark passages go; secrets are masked; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import contamination, near_duplicates, pieces, queries, secret_spans, toxicity
from cartwheel.llm.common import store


def by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, which depends on the text alone: ids may be null or repeat."""
    return docs.withColumn("key", F.md5(F.coalesce("text", F.lit(""))))


def without(docs: DataFrame, gone: DataFrame, key: str = "key") -> DataFrame:
    """``docs`` whose key is not in ``gone``, without that column."""
    return docs.join(gone.select(key).distinct(), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at least 0.7 under a model of all labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return without(by_text(docs), toxicity.score_toxicity(by_text(docs), model, id_col="key").where("score >= 0.7"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    # Copies can have all columns in common, so each row gets a stored number.
    docs = store(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    return without(docs, near_duplicates.near_duplicates(docs, id_col="row").where("NOT kept"), "row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = contamination.benchmark_overlap(by_text(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return without(by_text(docs), found.where(F.size("items") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts and bring their lengths up to date."""
    return secret_spans.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model")).select("doc_id", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
