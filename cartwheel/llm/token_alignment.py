"""Aligning the tokens that two tokenizers give for the same texts.

Tokens are byte ranges of the text.  Those of both tokenizers are sorted by start, and
the running maximum of their ends shows where groups break: where a token starts at or
beyond all earlier ends, both tokenizers have a boundary.  Within a group, all pairs of
ranges that overlap are links.  Counts of the linked ids over the whole corpus then say
which token of one vocabulary usually stands for a token of the other, for example to
move a model from one tokenizer to another.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import store, text_or_empty

#: How a byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How ids are stored.
TOKEN = np.int32
#: Characters or tokens aligned at once, and counted pairs that a task holds before it sums them up.
CHARACTERS, HELD = 1 << 17, 500_000
#: Pairs whose counts every task gets; texts with rarer ones look these up by a join.
FREQUENT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + n): b for n, b in enumerate(others)}}


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizer.json`` whose merges are in order of id; special tokens count as plain text."""

    def __init__(self, tokenizer_json: bytes):
        import tiktoken

        letters, vocabulary = byte_letters(), json.loads(tokenizer_json)["model"]["vocab"]
        special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.raw = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.raw[i] = token
        self.library = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A SentencePiece model, which adds the space in front itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.raw = [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.vocab_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


@dataclass
class Aligned:
    """The sorted tokens of several texts (``side`` 0 or 1, ``group`` numbered through all texts), and their links."""

    ids: np.ndarray
    side: np.ndarray
    group: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray
    linked_at: np.ndarray


def align(ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Align two sequences of tokens with these ids and sizes in bytes; both cover the same bytes."""
    ends = [np.cumsum(s) for s in sizes]
    side = np.repeat(np.array([0, 1], np.int8), [len(i) for i in ids])
    ids, end = np.concatenate(ids), np.concatenate(ends)
    start = end - np.concatenate(sizes)
    order = np.lexsort((side, start))
    ids, side, start, end = ids[order], side[order], start[order], end[order]
    reach = np.maximum.accumulate(end)
    group = np.cumsum(np.r_[False, start[1:] >= reach[:-1]]) if len(ids) else np.empty(0, np.int64)
    # Two tokens overlap from where the later one starts, so each token meets the last one of the other side if that is still open.
    at = np.arange(len(ids))
    last = [np.maximum.accumulate(np.where(side == s, at, -1)) for s in (0, 1)]
    other = np.where(side == 0, last[1], last[0])
    met = np.flatnonzero((other >= 0) & (end[other] > start))
    a, b = np.where(side[met] == 0, met, other[met]), np.where(side[met] == 0, other[met], met)
    return Aligned(ids, side, group, ids[a], ids[b], met)


def links(found: tuple[list[np.ndarray], list[np.ndarray]], sizes: list[np.ndarray]) -> tuple[Aligned, np.ndarray, np.ndarray, np.ndarray]:
    """The aligned tokens of several texts, where each text ends among them, and each link's pair, and where each text's links end.

    ``sizes`` holds the bytes of each token of both vocabularies.  A pair is numbered as ``a * len(sizes[1]) + b``.
    """
    flat = tuple(np.concatenate(ids).astype(np.int64) for ids in found)
    aligned = align(flat, tuple(s[i] for s, i in zip(sizes, flat)))
    # Both tokenizers end each text at the same byte, so the sorted tokens of a text stand together.
    cuts = np.r_[0, np.cumsum([len(a) + len(b) for a, b in zip(*found)])]
    return aligned, cuts, aligned.linked_a * len(sizes[1]) + aligned.linked_b, np.searchsorted(aligned.linked_at, cuts)


class Aligner:
    """Encodes batches of texts with both tokenizers and aligns their tokens."""

    def __init__(self, a: bytes, b: bytes):
        self.tokenizers = ByteTokenizer(a), PieceTokenizer(b)
        self.sizes = [np.array([len(r) for r in t.raw]) for t in self.tokenizers]
        # Decimal ids with what follows them: a token of the same group and side, the other side, the next group, or nothing.
        self.written = [[f"{i}{after}" for i in range(max(map(len, self.sizes)))] for after in (",", "|", ";", "")]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text under both tokenizers; none if either does not give the text back."""
        found = [], []
        for text, *both in zip(texts, *(t.encode(texts) for t in self.tokenizers)):
            whole = b" " + text.encode("utf-8", "replace")
            same = text and all(b"".join(map(t.raw.__getitem__, ids)) == whole for t, ids in zip(self.tokenizers, both))
            for out, ids in zip(found, both):
                out.append(np.array(ids if same else [], TOKEN))
        return found

    def figures(self, found: tuple[list[np.ndarray], list[np.ndarray]]) -> tuple[pd.DataFrame, np.ndarray]:
        """Figures of each text, and the pairs of all links."""
        aligned, cuts, pairs, link_cuts = links(found, self.sizes)
        # In writing, each group's tokens of the first side come before those of the second.
        order = np.argsort(aligned.group * 2 + aligned.side, kind="stable")
        group, side = aligned.group[order], aligned.side[order]
        after = np.where(group[1:] != group[:-1], 2, (side[1:] != side[:-1]).astype(np.int64)) if len(order) else order
        after = np.append(after, 3)[: len(order)]
        after[cuts[1:][cuts[1:] > 0] - 1] = 3
        words = [self.written[k][i] for k, i in zip(after.tolist(), aligned.ids[order].tolist())]
        first = np.append(aligned.group, aligned.group[-1] + 1 if len(order) else 0)
        ends = cuts.tolist()
        return pd.DataFrame({
            "n_a": [len(i) for i in found[0]], "n_b": [len(i) for i in found[1]], "n_groups": np.diff(first[cuts]), "n_links": np.diff(link_cuts),
            "groups_sha256": [sha256("".join(words[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]}), pairs


def _blocks(sizes: pd.Series, most: int) -> Iterator[slice]:
    """Consecutive texts of sizes that sum to ``most`` at most; a longer text is a block of its own."""
    ends, at = np.cumsum(sizes.to_numpy(np.int64)), 0
    while at < len(ends):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield slice(at, until)
        at = until


def _tallied(pairs: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, sorted, and how often each occurs, or the sum of its ``times``."""
    if times is not None:
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
    else:
        pairs = np.sort(pairs)
    start = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.empty(0, np.int64)
    return pairs[start], np.diff(np.append(start, len(pairs))) if times is None else np.add.reduceat(times, start) if len(start) else times


def align_tokens(docs: DataFrame, byte_tokenizer: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers match in every text.

    Both encode the text with a space in front and no special tokens.  Returns the id and, for
    every row, the number of tokens ``n_a`` and ``n_b``, of ``n_groups`` between common boundaries
    and of ``n_links``, pairs of overlapping tokens; ``n_best``, the links whose pair is the most
    frequent one of its second id in the corpus; ``count_sum``, the sum of the pairs' frequencies
    over the links; and ``groups_sha256``, a digest of all groups.  Null and empty texts, and texts
    that a tokenizer does not give back exactly, have no tokens.  Ids may be null or repeat.

    Every task gets the counts of up to ``frequent`` pairs; rarer ones are joined.  The result
    does not depend on it.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    key = texts.schema["id"].dataType.simpleString()
    files = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))
    figures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    schema = f"id {key}, {figures}, a binary, b binary, pairs binary, times binary"
    columns = [c.split()[0] for c in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of texts with their ids, and now and then a row of pairs with their counts so far."""
        aligner, held = Aligner(*files.value), []

        def passed_on() -> pd.DataFrame:
            pairs, times = held.pop()
            return pd.DataFrame({c: [{"pairs": pairs.tobytes(), "times": times.tobytes()}.get(c)] for c in columns})

        for batch in batches:
            for block in _blocks(batch["text"].str.len(), CHARACTERS):
                part = batch.iloc[block]
                found = aligner.tokens(part["text"].tolist())
                rows, pairs = aligner.figures(found)
                packed = {name: [i.tobytes() for i in ids] for name, ids in zip("ab", found)}
                yield rows.assign(id=part["id"].to_numpy(), **packed, pairs=None, times=None)[columns]
                held.append(_tallied(pairs))
                if sum(len(p) for p, _ in held) > HELD:
                    held[:] = [_tallied(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD // 2:
                        yield passed_on()
        if held:
            held[:] = [_tallied(*map(np.concatenate, zip(*held)))]
            yield passed_on()

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, times in zip(batch["pairs"], batch["times"]):
                yield pd.DataFrame({"pair": np.frombuffer(pairs, np.int64), "times": np.frombuffer(times, np.int64)})

    stored = store(texts.mapInPandas(encode, schema), "encoded")
    # Tokens are found once; what follows needs only their sizes.
    sizes = Aligner(byte_tokenizer, piece_model).sizes
    counts = stored.where("pairs IS NOT NULL").select("pairs", "times").mapInPandas(unpacked, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    counts = store(counts.withColumn("second", F.col("pair") % len(sizes[1])), "counts")
    # One row for each id of the second vocabulary at most.
    highest = counts.groupBy("second").agg(F.max("times").alias("highest"))
    counts = counts.join(F.broadcast(highest), "second").select("pair", "times", (F.col("times") == F.col("highest")).alias("best"))
    least, rest = _least_count(counts, frequent)
    common = counts.where(F.col("times") >= least).toPandas().sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast((sizes, common["pair"].to_numpy(), common["times"].to_numpy(), common["best"].to_numpy()))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, known, times, best = table.value
        for batch in batches:
            for block in _blocks(batch["n_a"] + batch["n_b"], CHARACTERS):
                part = batch.iloc[block]
                _, _, pairs, cuts = links(tuple([np.frombuffer(i, TOKEN) for i in part[name]] for name in "ab"), sizes)
                order = np.argsort(pairs)
                at = np.empty(len(pairs), np.int64)
                at[order] = np.searchsorted(known, pairs[order])
                at[at == len(known)] = 0
                hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                sums = [np.diff(np.r_[0, np.cumsum(v[at] * hit if len(known) else hit)][cuts]).astype(np.int64) for v in (best, times)]
                out = part.drop(columns=["a", "b"]).assign(n_best=sums[0], count_sum=sums[1])
                if rest:
                    out["rare"] = [pairs[i:j][~hit[i:j]] for i, j in zip(cuts, cuts[1:])]
                yield out

    encoded = stored.where("pairs IS NULL").drop("pairs", "times")
    result = [F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = encoded.mapInPandas(look_up, f"id {key}, {figures}, n_best long, count_sum long" + (", rare array<long>" if rest else ""))
    if not rest:
        return found.select(*result)
    found = store(found, "found").withColumn("row", F.monotonically_increasing_id())
    rare = (found.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("times") < least), "pair")
            .groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("times").alias("more")))
    added = found.join(rare, "row", "left").na.fill(0, ["more_best", "more"])
    return added.withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more")}).select(*result)


def _least_count(counts: DataFrame, most: int) -> tuple[int, bool]:
    """The lowest power of two that at most ``most`` pairs reach in count, and whether any pair stays below."""
    sizes = {r[0]: r[1] for r in counts.groupBy(F.floor(F.log2("times")).alias("power")).count().collect()}
    power = max(sizes, default=0) + 1
    while power and (most := most - sizes.get(power - 1, 0)) >= 0:
        power -= 1
    return 2**power, any(p < power for p in sizes)
