"""Token ids of a corpus as ORC files, and reading them back.

Documents are stored in order of id.  ORC packs the ids of each stripe with
integer run-length encoding and keeps minima, maxima and a Bloom filter of the
document ids for every group of rows, so readers split files by stripe and skip
what a filter on the id rules out.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import store, text_or_empty
from cartwheel.llm.token_alignment import byte_letters

STRIPE_BYTES, ROWS_IN_INDEX = 16 << 20, 1000
#: Texts encoded at once, and distinct words remembered by a worker.
AT_ONCE, REMEMBERED = 2000, 500_000
#: Unicode's white space.  Byte-level tokens never go on from another character into white space, so a text can be cut there into runs.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Marks where a text is cut.  That can be at every space and line end if none follows other white space.
CUT, WHITE_BEFORE_CUT = "\0", re.compile(f"[{WHITE}][ \n]")
#: A space or line end with printable ASCII and common letters behind it, and the words that a byte-level tokenizer cuts such runs into.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ"
PLAIN = f"^[ \n][!-~{LETTERS}]+$"
PLAIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^ \n0-9{LETTERS}]+|\n")


class _Runs(dict):
    """The packed ids of words, which are runs of letters, digits or marks, found by the tokenizer when first needed."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.letters = {b: letter for letter, b in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word != "\n":
            letters = "Ġ" + word[1:] if word[0] == " " else word
        else:
            letters = "".join(map(self.letters.__getitem__, word.encode()))
        ids = self[word] = array("i", [t.id for t in self.tokenize(letters)]).tobytes()
        return ids


class TextEncoder:
    """Encodes texts with the tokenizers library, which sees each distinct word once where its settings allow that."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, settings = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        cut, model = settings["pre_tokenizer"] or {}, settings["model"]
        self.by_words = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"] and model["type"] == "BPE"
                         and not any((settings["normalizer"], settings["truncation"], settings["padding"], settings["post_processor"], model.get("dropout"))))
        # Names of added tokens can hold spaces or stand within words, so texts with one are left to the library.
        names = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.named = re.compile("|".join(names) or "(?!)").search
        self.runs = _Runs(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        if len(self.runs) > REMEMBERED:
            self.runs.clear()
        whole = [n for n, text in enumerate(texts) if not self.by_words or CUT in text or self.named(text)]
        found = dict(zip(whole, self._by_library([texts[n] for n in whole])))
        others = iter(self._by_runs([text for n, text in enumerate(texts) if n not in found]))
        return [found[n] if n in found else next(others) for n in range(len(texts))]

    def _by_library(self, texts: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_runs(self, texts: list[str]) -> list[bytes]:
        marked = [CUT.join(RUNS.findall(text)) if WHITE_BEFORE_CUT.search(text) else text.replace(" ", CUT + " ").replace("\n", CUT + "\n") for text in texts]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), CUT)
        runs = cut.flatten().dictionary_encode()
        plain = pc.match_substring_regex(runs.dictionary, PLAIN)
        others = self._by_library(runs.dictionary.filter(pc.invert(plain)).to_pylist())
        ids = pa.concat_arrays([self._by_words(runs.dictionary.filter(plain)), pa.array(others, pa.large_binary())])
        # The ids of plain runs come first, then those of the others.
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        ids = ids.take(pa.array(place[runs.indices.to_numpy()]))
        ends = np.append(0, np.cumsum(pc.binary_length(ids)))[cut.offsets]
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def _by_words(self, runs: pa.Array) -> pa.Array:
        """The packed ids of plain runs.  Each begins with white space, so their words are the same when all runs are joined."""
        words = PLAIN_WORDS.findall("".join(runs.to_numpy(zero_copy_only=False)))
        ids = list(map(self.runs.__getitem__, words))
        word_ends, id_ends = (np.cumsum(np.fromiter(map(len, x), np.int64, len(x))) for x in (words, ids))
        last = np.searchsorted(word_ends, np.cumsum(pc.utf8_length(runs)))
        return pa.Array.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(np.append(0, id_ends[last])), pa.py_buffer(b"".join(ids))])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> TextEncoder:
    """One encoder for all tasks of a worker, so that a later task finds the words of earlier ones."""
    return TextEncoder(tokenizer_json.decode())


def encode_documents(docs: DataFrame, tokenizer_json: bytes, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` (with ``end_id`` after the last) of every row, in the order of the rows.

    Null texts count as empty.  Where a text holds the name of a special token, the library's
    default applies: it becomes that token.  Ids may be null or repeat.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    packed = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        encoder, end = _encoder(packed.value), array("i", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                encoded = encoder.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *(len(ids) // 4 + 1 for ids in encoded)], dtype=np.int32)
                ids = np.frombuffer(end.join([*encoded, b""]), np.int32)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, ids)], ["doc_id", "tokens"])

    # Arrow data passes the ids on as they are; pandas would make an object of each.
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def write_tokens(docs: DataFrame, tokenizer_json: bytes, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all rows and write ``doc_id`` and ``tokens`` as ORC files in ascending order of id.

    ``part`` numbers the files in that order.  Rows with a null id come first.
    """
    # The texts are put in order, not their tokens: these are larger, and drawing the ranges would encode the texts twice.
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (encode_documents(ordered, tokenizer_json, end_id, id_col, text_col).withColumn("part", F.spark_partition_id())
     .write.option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROWS_IN_INDEX)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``tokens`` and ``part`` of the files; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.orc(path)


def token_index(stored: DataFrame) -> DataFrame:
    """Where each document starts in the whole token sequence, from what ``read_tokens`` gives.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum
    of the ids as little-endian unsigned 32-bit integers.  Rows that share an id
    follow each other in order of checksum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            ends = tokens.offsets.to_numpy().astype(np.int64)
            ids = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4").view(np.uint8))
            checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(np.diff(ends)), pa.array(checks, pa.int64())], ["doc_id", "part", "n_tokens", "ids_crc32"])

    key = stored.schema["doc_id"].dataType.simpleString()
    counted = store(stored.select("doc_id", "tokens", "part").mapInArrow(run, f"doc_id {key}, part int, n_tokens long, ids_crc32 long"), "counts")
    # One row for each file is small; within a file the window runs on that file's rows.
    parts = counted.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = parts.selectExpr("part", "coalesce(sum(held) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    inside = counted.selectExpr("*", "coalesce(sum(n_tokens) OVER (PARTITION BY part ORDER BY doc_id, ids_crc32 "
                                "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS inside")
    return inside.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
