"""Log probabilities of texts under a bigram model kept as compact tries.

The corpus is dealt by word to shards.  Each shard counts its part of the
training texts, lays it out as a trie of words and the words before them, and
answers for every text that holds its words; a text's score is the sum of the
answers.  No task holds the whole model, which grows with the corpus.

The levels are Elias-Fano coded: monotone numbers as packed low bits and a bitmap
of high bits.  They are memory-mapped, and a word is searched only among the
successors of its context.  Bigram counts are quantised logarithms.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import mix, split_words, store, text_or_empty, word_hashes

START, END = np.uint64(1), np.uint64(2)
DISCOUNT = 0.5
#: Words above one in so many tokens have their counts sent to every task: there are fewer than this.
FREQUENT = 20_000
#: Weight of the unigram model against a frequent context's count, and the number of imaginary tokens that it has after any other.
PRIOR, RARE_PRIOR = 0.5, 40.0
TOKENS_PER_SHARD, TEXTS_PER_BLOCK = 2_000_000, 2000
STEPS = 8192
BYTES = 6


class EliasFano:
    """A sorted sequence of distinct numbers below ``2**bits``, searched without unpacking it."""

    def __init__(self, values: np.ndarray, bits: int, folder: str, name: str):
        self.low = min(bits, max(0, bits - max(1, int(len(values)).bit_length())))
        high = (values >> np.uint64(self.low)).astype(np.int64)
        bitmap = np.zeros(len(values) + (1 << (bits - self.low)) + 1, bool)
        bitmap[high + np.arange(len(values))] = True
        wide = np.uint64 if self.low > 32 else np.uint32 if self.low > 16 else np.uint16
        self.lows = _mapped(folder, f"{name}-low", (values & np.uint64((1 << self.low) - 1)).astype(wide))
        self.bitmap = _mapped(folder, f"{name}-high", np.packbits(bitmap))
        # The h-th zero ends the numbers with high part h.
        zeros = np.flatnonzero(np.unpackbits(self.bitmap, count=len(bitmap)) == 0)
        self.ends = zeros - np.arange(len(zeros))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1."""
        if not len(self.lows):
            return np.full(len(wanted), -1)
        high, low = (wanted >> np.uint64(self.low)).astype(np.int64), wanted & np.uint64((1 << self.low) - 1)
        first, last = np.where(high > 0, self.ends[high - 1], 0), self.ends[high]
        stop = last.copy()
        while (first < last).any():
            middle = (first + last) // 2
            less = (self.lows[np.minimum(middle, len(self.lows) - 1)] < low) & (first < last)
            first, last = np.where(less, middle + 1, first), np.where(less, last, np.minimum(last, middle))
        hit = (first < stop) & (self.lows[np.minimum(first, len(self.lows) - 1)] == low)
        return np.where(hit, first, -1)


def _mapped(folder: str, name: str, values: np.ndarray) -> np.ndarray:
    np.save(path := os.path.join(folder, f"{name}.npy"), values)
    return np.load(path, mmap_mode="r" if len(values) else None)


class Trie:
    """Words, and for each the words before it with their counts."""

    def __init__(self, words: np.ndarray, before: np.ndarray, folder: str):
        order = np.lexsort((before, words))
        words, before = words[order], before[order]
        new = np.r_[True, (words[1:] != words[:-1]) | (before[1:] != before[:-1])][: len(words)]
        starts = np.flatnonzero(new)
        pairs = np.diff(np.r_[starts, len(words)])
        firsts = np.flatnonzero(np.r_[True, words[starts][1:] != words[starts][:-1]][: len(starts)])
        self.words = EliasFano(words[starts][firsts], 64, folder, "words")
        self.counts = np.add.reduceat(pairs, firsts) if len(firsts) else firsts
        self.pointers = _mapped(folder, "pointers", np.r_[firsts, len(starts)])
        self.before = _mapped(folder, "before", before[starts])
        self.logs = _mapped(folder, "logs", np.round(np.log10(np.maximum(pairs, 1)) * STEPS / 2).astype(np.uint16))

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each word; -1 and 0 if it is unknown."""
        at = self.words.find(words)
        return at, np.where(at >= 0, self.counts[at] if len(self.counts) else 0, 0)

    def pairs(self, at: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often ``before`` stands before the word at each place, searched among that word's successors."""
        known = at >= 0
        first, last = (np.where(known, self.pointers[at + i] if len(self.pointers) > 1 else 0, 0) for i in (0, 1))
        stop, most = last.copy(), max(0, len(self.before) - 1)
        if not len(self.before):
            return np.zeros(len(at))
        while (first < last).any():
            middle = (first + last) // 2
            less = (self.before[np.minimum(middle, most)] < before) & (first < last)
            first, last = np.where(less, middle + 1, first), np.where(less, last, np.minimum(last, middle))
        place = np.minimum(first, most)
        return np.where((first < stop) & (self.before[place] == before), 10 ** (self.logs[place] * 2.0 / STEPS), 0)


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of the training texts of each batch."""
    for batch in batches:
        hashes = [word_hashes(split_words(t, lower=True)) for t in batch["text"]]
        word, n = np.unique(np.concatenate([*hashes, np.full(len(batch), END)]), return_counts=True)
        yield pd.DataFrame({"word": word.view(np.int64), "n": n})


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows for which ``learns`` holds and score every row.

    Returns the id, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score`` (the model), both log10
    probabilities of the text.  Null and empty texts consist of the end alone.
    Ids may be null or repeat.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = store(texts.where("learns").select("text").mapInPandas(_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1.0, total / FREQUENT)
    frequent = counts.where((F.col("n") > least) | (F.col("word") == int(END))).toPandas().sort_values("word")
    frequent = {int(np.int64(w).view(np.uint64)): int(n) for w, n in zip(frequent["word"], frequent["n"])}
    frequent[int(START)] = frequent.get(int(END), 0)
    hot = np.array(sorted(frequent), np.uint64)
    hot_counts = np.array([frequent[int(w)] for w in hot])
    short = hot & np.uint64((1 << 8 * BYTES) - 1)
    by_short = np.argsort(short)
    shards = max(4, -(-total // TOKENS_PER_SHARD))
    key = texts.schema["id"].dataType.simpleString()

    def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words of each block of texts, parted by shard; the first part also carries the ids."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_BLOCK):
                part = batch.iloc[at : at + TEXTS_PER_BLOCK]
                each = [np.r_[word_hashes(split_words(t, lower=True)), END] for t in part["text"]]
                word = np.concatenate(each)
                before = np.concatenate([np.r_[START, e[:-1]] for e in each])
                text = np.repeat(np.arange(len(each), dtype=np.uint16), [len(e) for e in each])
                # Pairs of a frequent word are spread over all shards.
                shard = mix(np.where(looked_up(hot, hot_counts, word) > 0, word + mix(before), word)) % np.uint64(shards)
                order = np.lexsort((word, shard))
                bounds = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = []
                for n in range(shards):
                    mine = order[bounds[n] : bounds[n + 1]]
                    if len(mine):
                        held, place = np.unique(text[mine], return_inverse=True)
                        different, times = np.unique(word[mine], return_counts=True)
                        rows.append((n, block, None if rows else part["id"].tolist(), held.tobytes(), part["learns"].to_numpy(bool)[held].tobytes(), place.astype(np.uint16).tobytes(),
                                     different.tobytes(), times.astype(np.uint32).tobytes(), before[mine].view(np.uint8).reshape(-1, 8)[:, :BYTES].tobytes()))
                yield pd.DataFrame(rows, columns=["shard", "block", "ids", "held", "learns", "place", "word", "times", "before"])
                block += 1

    def prior(known: np.ndarray) -> np.ndarray:
        """The weight of the unigram model after contexts with these counts; 0 stands for any context that is not frequent."""
        return np.where(known > 0, PRIOR * known, RARE_PRIOR)

    def unpacked(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of a block, the words before them, and the text that each is in."""
        before = np.zeros((len(block.before) // BYTES, 8), np.uint8)
        before[:, :BYTES] = np.frombuffer(block.before, np.uint8).reshape(-1, BYTES)
        return np.repeat(np.frombuffer(block.word, np.uint64), np.frombuffer(block.times, np.uint32)), before.view(np.uint64).ravel(), np.frombuffer(block.place, np.uint16)

    def answer(blocks: pd.DataFrame) -> pd.DataFrame:
        training = []
        for block in blocks.itertuples():
            word, before, text = unpacked(block)
            learning = np.frombuffer(block.learns, bool)[text]
            training.append((word[learning], before[learning]))
        found = []
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(*map(np.concatenate, zip(*training)), folder)
            training.clear()
            for block in blocks.itertuples():
                word, before, text = unpacked(block)
                at, count = trie.count(word)
                pair = trie.pairs(at, before)
                common = looked_up(hot, hot_counts, word)
                count = np.maximum(count, common)
                alone = np.where(count > 0, count - DISCOUNT, DISCOUNT * distinct + 1) / (total + 1)
                # Every word but the end is the context of the next one, so its count is known here.
                score = np.log10(pair + prior(looked_up(short[by_short], hot_counts[by_short], before)) * alone)
                score -= np.where(word != END, np.log10(count + prior(common)), 0)
                sums = np.array([np.bincount(text, x) for x in (np.ones(len(text)), count > 0, np.log10(count + 1.0), score)])
                found.append((block.block, block.ids, block.held, sums[:2].astype(np.uint32).tobytes(), sums[2:].tobytes()))
        return pd.DataFrame(found, columns=["block", "ids", "held", "counts", "logs"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        """The sums of a block's texts over all shards."""
        ids = next(list(i) for i in parts["ids"] if i is not None)
        counts, logs = np.zeros((2, len(ids)), np.int64), np.zeros((2, len(ids)))
        for part in parts.itertuples():
            held = np.frombuffer(part.held, np.uint16)
            counts[:, held] += np.frombuffer(part.counts, np.uint32).reshape(2, -1)
            logs[:, held] += np.frombuffer(part.logs).reshape(2, -1)
        return pd.DataFrame({"id": ids, "n_tokens": counts[0], "n_known": counts[1], "base": logs[0], "score": logs[1]})

    dealt = texts.mapInPandas(deal, f"shard int, block long, ids array<{key}>, held binary, learns binary, place binary, word binary, times binary, before binary")
    parts = dealt.groupBy("shard").applyInPandas(answer, f"block long, ids array<{key}>, held binary, counts binary, logs binary")
    scored = parts.groupBy("block").applyInPandas(added, f"id {key}, n_tokens long, n_known long, base double, score double")
    first = float(np.log10(frequent[int(START)] + prior(np.array(frequent[int(START)]))))
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") - first).alias("score"))
