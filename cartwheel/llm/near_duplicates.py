"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles.  Each hash function gives two signature
values, the smallest and the largest hash of the set, so a signature needs half
the hash evaluations of plain MinHash.  Bands of the signature pick candidates;
a candidate pair is linked only if the full sets are similar enough.

With the default 32 bands of 4 values, a pair with similarity 0.8 shares no band
with a probability below one in ten million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import components, distinct, gram_hashes, mix, split_words, store, text_or_empty, word_hashes

BANDS, ROWS = 32, 4


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of the lower-cased text.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    hashes = word_hashes(split_words(text, lower=True))
    return distinct(gram_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(values: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """Smallest and largest value of the set under each of ``bands * rows / 2`` hash functions."""
    functions = np.arange(1, bands * rows // 2 + 1, dtype=np.uint64)
    factor, shift = mix(functions) | np.uint64(1), mix(functions + np.uint64(1 << 32))
    low, high = np.full(len(functions), 2**64 - 1, np.uint64), np.zeros(len(functions), np.uint64)
    for at in range(0, len(values), 2048):
        hashed = values[at : at + 2048, None] * factor + shift
        np.minimum(low, hashed.min(0), out=low)
        np.maximum(high, hashed.max(0), out=high)
    return np.concatenate([low, high])


def band_keys(sig: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of a signature; keys of different bands differ."""
    parts = sig.reshape(-1, bands)
    key = np.arange(bands, dtype=np.uint64)
    for part in parts:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key.view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                values = shingles(text, size)
                some = len(values) > 0
                rows.append((key, len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest() if some else None,
                             band_keys(signature(values)) if some else None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "members": [shingles(t, size).view(np.int64) for t in batch["text"]]})
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets have at least ``percent`` % similarity."""
    full = (pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("members").alias("of_a")), "a"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return full.where(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent).select("a", "b")


def _pairs_by_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of different parts that can be linked, one of them marked ``outside``.

    With shingles ordered from rare to common, two similar sets have their first
    common shingle early in both: what follows it must be enough for the
    similarity.  So only the rare shingles of a set are looked up, and fewer of
    the smaller set's, which must be matched almost whole.  Sets are looked up
    only among those of similar size.  A family of texts that share a template,
    but not enough of it for a link, thereby forms no pairs.
    """
    held = store(apart.join(sets, "id").select("id", "n", "part", "outside", F.explode("members").alias("shingle")), "shingles")
    spread = held.groupBy("shingle").agg(F.count("*").alias("texts"))
    ordered = (held.join(spread, "shingle").groupBy("id", "n", "part", "outside")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("all"))
               .select("id", "n", "part", "outside", F.posexplode(F.slice("all", 1, (F.col("n") * (100 - percent) / 100).cast("int") + 1)).alias("at", "one"))
               .where("one.texts > 1"))
    # Sizes that allow a link are at most one class apart; the margin covers rounding.
    size_class = F.floor(F.log("n") / (math.log(100 / percent) + 1e-6))
    early = store(ordered.select("id", "n", "part", "outside", "at", "one.shingle", size_class.alias("class")), "early")
    smaller = (early.where((F.col("n") - F.col("at")) * (100 + percent) >= F.col("n") * 2 * percent)
               .withColumn("class", F.explode(F.array(F.col("class"), F.col("class") + 1))))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", "class", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "n", "part", "at")))

    def pairs(small: DataFrame, large: DataFrame) -> DataFrame:
        after = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
        return (side(small, "a").join(side(large, "b"), ["shingle", "class"])
                .where((F.col("part_a") != F.col("part_b")) & (F.col("n_a") <= F.col("n_b")) & (after * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent))
                .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))

    return pairs(smaller.where("outside"), early).union(pairs(smaller.where("NOT outside"), early.where("outside")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents linked, directly or in a chain, by similar shingle sets.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (the row has that id).

    Equal sets first collapse to one representative.  In each bucket of
    documents that share a band, a centre is then compared with the others,
    which joins most of a large group with few comparisons; a second centre joins
    most of the rest.  Then the documents of a bucket that are still in different
    groups are compared if they share a rare shingle early enough for a link, so
    no link is skipped.

    Texts that are null or have no words are linked with nothing.  A row with a
    null id keeps a null ``component_id`` and is kept.  Rows that repeat an id
    count as one document and stay or go together.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = store(texts.mapInPandas(_sketches(shingle_words), f"id {id_type}, n_shingles long, digest binary, keys array<long>"), "sketches")
    firsts = (sketches.where("id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
              .agg(F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n")))
    entries = firsts.select("id", "n", F.explode("keys").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    entries = store(entries.join(shared, "bucket"), "buckets")
    sets = store(texts.join(entries.select("id").distinct(), "id", "left_semi")
                 .mapInPandas(_sets(shingle_words), f"id {id_type}, members array<long>")
                 .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("members")), "sets")

    links, groups = None, None
    for turn in range(3):
        known = entries.withColumn("part", F.col("id")) if groups is None else (
            entries.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component"))
        parts = known.groupBy("bucket", "part").agg(F.count("*").alias("size"))
        buckets = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max_by("part", F.struct("size", "part")).alias("main")).where("parts > 1")
        open_rows = known.join(buckets.select("bucket", "main"), "bucket")
        if turn < 2:
            # The first centres are the smallest ids, so that buckets share them; later ones differ by bucket.
            order = F.col("id") if turn == 0 else F.xxhash64("id", "bucket")
            centre = (open_rows.where("part = main" if turn else "true").groupBy("bucket")
                      .agg(F.min_by(F.struct(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a")), order).alias("centre")))
            pairs = (open_rows.join(centre.select("bucket", "centre.*"), "bucket").withColumnRenamed("id", "b")
                     .where((F.col("part") != F.col("part_a")) & (F.least("n", "n_a") * 100 >= F.greatest("n", "n_a") * percent)))
        else:
            apart = open_rows.groupBy("id").agg(F.first("n").alias("n"), F.first("part").alias("part"), F.max(F.col("part") != F.col("main")).alias("outside"))
            pairs = _pairs_by_rare_shingles(apart, sets, percent)
        found = store(_verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent), "links")
        links = found if links is None else links.union(found)
        groups = components(links)

    classes = firsts.select("digest", F.col("id").alias("first_id"))
    classes = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    out = sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but one document of each near-duplicate group; all columns stay."""
    gone = near_duplicates(docs, id_col, text_col, shingle_words, percent).where("NOT kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")
