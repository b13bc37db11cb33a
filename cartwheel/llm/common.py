"""Word hashing, stored intermediate tables and connected components."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import scratch

#: Odd multiplier of the rolling hashes (the 64-bit golden ratio).
MULTIPLIER = 0x9E3779B97F4A7C15
SPACE = r"[\x20\x09-\x0D]+"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    The plan runs once, and a lost executor costs only a reread.
    """
    path = scratch.fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    """The text with null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; much faster on long arrays than numpy's own function, which hashes them first."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text; bytes split on exactly the six ASCII space characters."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out = out * np.uint64(MULTIPLIER) + hashes[j : j + n]
    return mix(out)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Alternates two star operations until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.  The
    number of steps grows with the logarithm of the nodes; only counts and a
    checksum reach the driver.  Returns ``node`` and ``component``; nodes
    without an edge to another node are absent.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "edges")
    seen = None
    while True:
        check = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")).alias("sum")).first()
        if check == seen or not check["n"]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
        seen = check
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("root"))
        larger = both.where("u > v").join(lowest, "v").select(F.col("u").alias("v"), F.col("root").alias("u")).distinct()
        lowest = larger.groupBy("v").agg(F.min("u").alias("root"))
        smaller = larger.join(lowest, "v").where("u <> root").select(F.col("u").alias("v"), F.col("root").alias("u"))
        edges = store(smaller.union(lowest.select("v", F.col("root").alias("u"))).distinct(), "edges")
