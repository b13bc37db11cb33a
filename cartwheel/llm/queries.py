"""Each operator over a whole folder of tables, as ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.llm import (contamination, edit_fingerprints, language_model, manifest, near_duplicates, nearest, pieces, repeated_passages, secret_spans,
                           surrogates, token_alignment, token_files, toxicity)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(column: str, parts: int) -> F.Column:
    """A part of the rows, from 0 to ``parts - 1``, that depends on the id alone."""
    return F.crc32(F.col(column).cast("string")) % parts


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model fitted on the labelled documents outside the held-out third."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(_fold("doc_id", 3) != 1)
    return toxicity.fit_toxicity(_documents(spark, folder).select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, to filter training data; a third of the labels is held out."""
    scored = toxicity.score_toxicity(_documents(spark, folder), toxicity_model(spark, folder))
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document, to review or mask them."""
    kinds = [r.kind for r in secret_spans.BASE_RULES]
    found = secret_spans.secret_spans(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["nth"] < len(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_spans.span_text(base), 256).alias("base_sha256"),
                        secret_spans.span_text(F.col("spans")).alias("spans"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages that repeat, with a digest of what is left."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, folder), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle_words=2, percent=80)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, for models that use that vocabulary."""
    return pieces.encode_pieces(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a bigram model of the corpus; a seventh of the documents is held out."""
    scored = language_model.score_texts(_documents(spark, folder), _fold("doc_id", 7) != 2)
    return scored.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in every document, so that evaluations stay fair."""
    return contamination.benchmark_overlap(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as ORC token files and return where each document stands in them."""
    path = scratch.fresh_dir(spark, "llm", "token-files")
    token_files.write_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.token_index(token_files.read_tokens(spark, path))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced; set SURROGATE_KEY to keep surrogates secret and stable."""
    return surrogates.replace_personal_data(_documents(spark, folder), os.environ.get("SURROGATE_KEY", "surrogates").encode())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    found = nearest.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def verified_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether each text as received (``received_text``) still belongs to it."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    signed = docs.select("doc_id", "source", manifest.row_digest(*columns, "text").alias("leaf"), manifest.row_digest(*columns, "received_text").alias("received"))
    proven = manifest.merkle_manifest(signed, leaf="leaf", group="source", order="doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text("siblings"), 256).alias("proof_sha256"),
                         manifest.folded("received", "siblings").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text, and how alike those of its edited version and of the next document are."""
    described = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"), "text", "edited_text", "next_text")
    marked = edit_fingerprints.with_fingerprints(described, {"text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"})
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         edit_fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         edit_fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    return token_alignment.align_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
