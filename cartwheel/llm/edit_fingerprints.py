"""Fingerprints that stay alike when a text is edited.

A random walk runs through the characters of a text: in each step, random bits shared
by all texts decide for the character at hand whether to go on to the next one.  Two
texts with few edits between them fall back into step soon after each edit, so the
sequences of visited characters differ in few places: edit distance becomes Hamming
distance.  A fingerprint keeps one byte for each of 128 places drawn from the whole walk,
and the share of equal bytes estimates how much two texts have in common.

``near_copies`` finds all texts close to each other: bits sampled from the fingerprints
form bands, texts that share a band are candidates, and their edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import MULTIPLIER, components, mix, store, text_or_empty

#: Bytes of a fingerprint, steps of the walk that each byte covers, and steps after which the random bits repeat (one byte counts them).
PLACES, COVERED, PERIOD = 128, 16, 256
#: Bands, and the bytes whose bits each band samples.
BANDS, SAMPLED = 24, 4
SEED = 11


class Walker:
    """The shared random bits, and the places of the walk that fingerprints keep."""

    def __init__(self):
        draw = np.random.default_rng(SEED)
        moves = np.tile(draw.integers(0, 2, (256, PERIOD), np.uint8), 2)
        # after[c][j]: the step, modulo the period, in which a walk has left character c that it met in step j.
        at = np.where(moves, np.arange(2 * PERIOD), 2 * PERIOD)
        last = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
        self.after = ((last + 1) % PERIOD).tolist()
        # Each place moves on ever more rarely as the walk gets longer, and so stays uniform over all steps so far.
        kept, last = [np.ones(PLACES)], np.ones(PLACES)
        while last.min() < 2**40:
            last = np.floor(last / (1 - draw.random(PLACES))) + 1
            kept.append(last)
        self.kept = np.array(kept).T

    def fingerprint(self, text: str) -> str:
        """128 bytes as lower-case hex; all zero for an empty text."""
        if not text:
            return "00" * PLACES
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        after, j = self.after, 0
        turns = np.frombuffer(bytes([j := after[c][j] for c in letters.astype(np.uint8).tobytes()]), np.uint8)
        # Differences of bytes wrap around as the steps do, so their sum counts all steps.
        left = np.cumsum(np.diff(turns, prepend=np.uint8(0)), dtype=np.int64)
        place = np.take_along_axis(self.kept, (self.kept <= left[-1]).sum(1)[:, None] - 1, 1).astype(np.int64) - 1
        visited = np.append(letters, 0)[np.searchsorted(left, place + np.arange(COVERED), "right")].astype(np.uint64)
        value = np.zeros(PLACES, np.uint64)
        for column in visited.T:
            value = value * np.uint64(MULTIPLIER) + column + np.uint64(1)
        return mix(value).astype(np.uint8).tobytes().hex()


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with each text column of ``columns`` replaced by its fingerprint, under the name it maps to.

    Null texts count as empty.  Equal texts have equal fingerprints.
    """
    others = [c for c in texts.columns if c not in columns]
    read = texts.select(*(F.col(f"`{c}`") for c in others), *(text_or_empty(f"`{c}`").alias(c) for c in columns))
    # Strings are used as names of the new columns, so a clash with a kept one is an error of the caller.
    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others), *(f"`{name}` string" for name in columns.values())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walker = Walker()
        for batch in batches:
            found = {text: walker.fingerprint(text) for text in set().union(*(batch[c] for c in columns))}
            yield batch[others].assign(**{name: batch[c].map(found) for c, name in columns.items()})

    return read.mapInPandas(run, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal bytes of two fingerprints, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    byte = lambda text, i: F.substring(text, i * 2 + 1, F.lit(2))
    same = F.aggregate(F.sequence(F.lit(0), F.lit(PLACES - 1)), F.lit(0), lambda n, i: n + (byte(a, i) == byte(b, i)).cast("int"))
    return same / F.lit(float(PLACES))


def near_copies(docs: DataFrame, distance: float = 0.1, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``component_id`` of every row: the smallest id among the texts that lead to each other by few edits.

    Two texts are linked if their fingerprints are alike by ``least`` and it takes at most
    ``distance`` times the longer one's length of edits to turn one into the other.  Each text is
    compared with one text of each of its 24 bands, another one in every band, so large groups
    cause no comparison of all pairs; a link can be missed where no band puts the two, or a chain
    of links between them, together.  Null and empty texts are linked with nothing.  Rows without an id
    have no component; rows that share an id count as one.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    held = texts.where("id IS NOT NULL AND text <> ''").withColumn("key", F.sha2("text", 256))
    marked = store(with_fingerprints(held, {"text": "fingerprint"}), "fingerprints")
    copies = marked.groupBy("key", "fingerprint").agg(F.min("id").alias("node"))

    draw = np.random.default_rng(SEED)
    bands = [F.concat(*(F.substring("fingerprint", 2 * int(i) + 1, 2) for i in draw.choice(PLACES, SAMPLED, replace=False))) for _ in range(BANDS)]
    banded = copies.select("node", "fingerprint", F.posexplode(F.array(*bands)).alias("band", "bits"))
    one = F.struct(F.xxhash64("band", "node").alias("turn"), "node", "fingerprint")
    chosen = banded.groupBy("band", "bits").agg(F.min(one).alias("one"), F.count("*").alias("n")).where("n > 1")
    pairs = (banded.join(chosen, ["band", "bits"]).where((F.col("node") != F.col("one.node")) & (likeness("fingerprint", "one.fingerprint") >= least))
             .select(F.least("node", "one.node").alias("a"), F.greatest("node", "one.node").alias("b")).distinct())
    text = held.dropDuplicates(["id"])
    both = pairs.join(text.select(F.col("id").alias("a"), F.col("text").alias("first")), "a").join(text.select(F.col("id").alias("b"), F.col("text").alias("second")), "b")
    allowed = f"int(floor({distance} * greatest(length(first), length(second))))"
    links = both.where(f"levenshtein(first, second, {allowed}) >= 0").select("a", "b")
    same = marked.join(copies, ["key", "fingerprint"]).where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = components(links.union(same))
    return (docs.select(F.col(id_col).alias("id")).join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("component_id")))
