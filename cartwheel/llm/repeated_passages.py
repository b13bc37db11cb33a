"""Removing long passages that repeat, by compacting a de Bruijn graph of word windows.

Every window of ``length`` consecutive words is an edge of the graph.  Windows
that contain the same smallest short gram (their anchor) and follow each other
form a path, so a text of n words gives about n / 14 paths instead of n edges.
Paths with equal anchor and content are one path with a count: where copies run
in parallel without branching, nothing smaller is ever compared.  Only where one
anchor leads to different paths (the ends of a copied passage, or an edit in it)
are single windows compared.  The document and word position of each path then
say which words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import MULTIPLIER, gram_hashes, mix, split_words, store, text_or_empty, word_hashes

#: Words in an anchor; a path spans at most length - ANCHOR + 1 windows.
ANCHOR = 8
POSITION_BITS = 24
#: Texts worked on at once.
AT_ONCE = 200


def _anchor_positions(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams, the position of the smallest, the first if tied."""
    order = (mix(grams) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS))
    mask, out = np.uint64((1 << POSITION_BITS) - 1), []
    block = (1 << POSITION_BITS) - 2 * width
    for at in range(0, len(grams) - width + 1, block):
        low = order[at : at + block + width - 1] | np.arange(len(order[at : at + block + width - 1]), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
        out.append((low & mask).astype(np.int64) + at)
    return np.concatenate(out)


class _Texts:
    """The words of several texts in one list, so that numpy works on all of them at once."""

    def __init__(self, texts: pa.Array):
        self.words, ends = [], [0]
        for text in texts.to_pylist():
            self.words += split_words(text)
            ends.append(len(self.words))
        self.ends = np.array(ends)
        self.counts = np.diff(self.ends)

    def members(self, lists: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The paths listed for each text: where its text begins and each field as one array."""
        paths = lists.flatten()
        begin = np.repeat(self.ends[:-1], pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        return begin, {field.name: paths.field(field.name).to_numpy() for field in paths.type}


def _each_window(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every path: the path's place and the window's number within it."""
    path = np.repeat(np.arange(len(windows)), windows)
    return path, np.arange(len(path)) - np.repeat(np.cumsum(windows) - windows, windows)


def paths(texts: _Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, anchor hash, content hash, first window and number of windows of each path."""
    hashes = word_hashes(texts.words)
    grams = gram_hashes(hashes, ANCHOR)
    text, nth = _each_window(np.maximum(texts.counts - length + 1, 0))
    window = texts.ends[text] + nth
    # Windows of different texts never share an anchor's position, so a path ends with its text.
    at = _anchor_positions(grams, length - ANCHOR + 1)[window]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    start, windows = window[first], np.diff(np.r_[first, len(at)])
    # A prefix sum of hash * multiplier^position gives the content hash of any span.
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), MULTIPLIER, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), pow(MULTIPLIER, -1, 1 << 64), np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(mix(hashes) * power[:-1])]
    content = mix((total[start + windows + length - 1] - total[start]) * inverse[start] + windows.astype(np.uint64))
    return text[first], grams[at[first]].view(np.int64), content.view(np.int64), nth[first], windows


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def _all_paths(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = _Texts(part["text"])
            if texts.counts.max() >= length:
                text, anchor, content, start, windows = paths(texts, length)
                rows = part.select(["id", "version"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(anchor), pa.array(content), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                                                 ["id", "version", "anchor", "content", "start", "windows"])
    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = _Texts(part["text"])
            edges = gram_hashes(word_hashes(texts.words), length).view(np.int64)
            begin, found = texts.members(part["found"])
            path, nth = _each_window(found["windows"])
            columns = {name: found[name][path] for name in ("anchor", "content", "copies")} | {"nth": nth.astype(np.int32), "edge": edges[(begin + found["start"])[path] + nth]}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _kept(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = _Texts(part["text"])
            begin, found = texts.members(part["found"])
            path, nth = _each_window(found["windows"])
            repeats = found["repeated"][path] >> nth & 1 > 0
            first = np.unique(((begin + found["start"])[path] + nth)[repeats])
            change = np.zeros(len(texts.words) + 1, np.int64)
            change[first] += 1
            change[first + length] -= 1
            left = np.cumsum(change[:-1]) == 0
            n_left = np.diff(np.r_[0, np.cumsum(left)][texts.ends])
            stays, ends = left.tolist(), texts.ends.tolist()
            kept = [b" ".join(compress(texts.words[a:b], stays[a:b])).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts.counts), pa.array(texts.counts - n_left), pa.array(kept, pa.string())],
                                             ["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that starts anywhere else too.

    Returns one row per document: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space).  A repeat inside one
    document counts; windows are judged on the input, so all copies go.

    A null text, an empty text and a text shorter than a window lose nothing.
    Rows with a null or a repeated id are documents like all others, so a row
    that stands twice is a copy of itself.  ``length`` is between 9 and 70.
    """
    if not ANCHOR < length <= 62 + ANCHOR:
        raise ValueError(f"length must be from {ANCHOR + 1} to {62 + ANCHOR}")
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).withColumn("version", F.hash("text"))
    key = texts.schema["id"].dataType.simpleString()

    def same_text(other: DataFrame):
        return texts["id"].eqNullSafe(other["id"]) & (texts["version"] == other["version"])

    found = texts.mapInArrow(_all_paths(length), f"id {key}, version int, anchor long, content long, start int, windows int")
    counted = store(found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "version", "start", "windows")).alias("example")), "paths")
    branching = counted.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    examples = (counted.join(branching, "anchor").select("example.id", "example.version", F.struct("anchor", "content", "copies", "example.start", "example.windows").alias("path"))
                .groupBy("id", "version").agg(F.collect_list("path").alias("found")))
    edges = store(texts.join(examples, same_text(examples)).select("text", "found")
                  .mapInArrow(_windows(length), "anchor long, content long, copies long, nth int, edge long"), "edges")
    shared = edges.groupBy("anchor", "edge").agg(F.sum("copies").alias("starts")).where("starts > 1")
    partly = (edges.where("copies = 1").join(shared, ["anchor", "edge"]).groupBy("anchor", "content")
              .agg(F.expr("bit_or(shiftleft(1L, nth))").alias("repeated")))
    marked = counted.where("copies > 1").select("anchor", "content", F.lit(-1).cast("long").alias("repeated")).union(partly)
    spans = (found.join(marked, ["anchor", "content"]).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "windows", "repeated")).alias("found")))
    return (texts.join(spans, same_text(spans), "left").select(texts["id"], "text", "found").mapInArrow(_kept(length), f"id {key}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
