"""Encoding texts with a SentencePiece vocabulary, many words at a time in numpy.

The words of a batch are grouped by length, and words of one length advance
together.  Hashes of their substrings are looked up in the sorted hashes of the
pieces.  ``best_pieces`` is the Viterbi search for vocabularies whose scores are
log probabilities (unigram models).  In a vocabulary made by merging pairs (BPE)
the scores are an order of merging instead, and ``merged_pieces`` follows it.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import MULTIPLIER, mix, text_or_empty

SPACE_MARK = "▁"
#: Words of one length searched at once, and distinct words remembered by a task.
AT_ONCE, REMEMBERED = 4096, 300_000
#: Longer runs without a space are parted where no piece can lie across; what is still longer merges by a queue.
LONGEST = 512


@dataclass
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 single bytes."""

    pieces: list[str]
    scores: np.ndarray
    bytes_from: int
    normal: np.ndarray

    def __post_init__(self):
        usable = np.flatnonzero(self.normal)
        keys = hashes([self.pieces[i] for i in usable])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], usable[order].astype(np.int32)
        # Whether any key starts with these 20 bits; most substrings are ruled out here.
        self.begun = np.zeros(1 << 20, bool)
        self.begun[self.keys >> np.uint64(44)] = True
        self.lengths = np.array([len(p) for p in self.pieces])
        self.longest = int(self.lengths[usable].max())
        self.id_of = {self.pieces[i]: i for i in usable.tolist()}
        self.raw = [p.encode() for p in self.pieces]
        self.raw[self.bytes_from : self.bytes_from + 256] = [bytes([b]) for b in range(256)]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these rolling hashes, or -1."""
        keys = mix(values)
        ids = np.full(keys.shape, -1, np.int32)
        likely = np.nonzero(self.begun[keys >> np.uint64(44)])
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ids[likely] = np.where(self.keys[at] == keys, self.ids[at], -1)
        return ids

    def parts(self, run: str) -> list[str]:
        """The run, cut wherever no piece can lie across, so that the parts have the same ids as the whole."""
        letters = code_points([run])[0] + np.uint64(1)
        value, change = letters.copy(), np.zeros(len(run) + 1, np.int64)
        for length in range(2, min(self.longest, len(run)) + 1):
            value = value[:-1] * np.uint64(MULTIPLIER) + letters[length - 1 :]
            start = np.flatnonzero(self.find(value) >= 0)
            change[start + 1] += 1
            change[start + length] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(change)[1:-1] == 0) + 1).tolist(), len(run)]
        return [run[a:b] for a, b in zip(cuts, cuts[1:])]


def read_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback."""
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = p.vocab_size()
    special = np.array([p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in range(n)])
    return Vocabulary([p.id_to_piece(i) for i in range(n)], np.array([p.get_score(i) for i in range(n)]), p.piece_to_id("<0x00>"), ~special)


def hashes(texts: list[str]) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        value = 0
        for letter in text:
            value = (value * MULTIPLIER + ord(letter) + 1) & (2**64 - 1)
        out[i] = value
    return mix(out)


def code_points(words: list[str]) -> np.ndarray:
    """The code points of equally long words, one row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


def best_pieces(words: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The ids of each word's best segmentation; all words have the same length.

    A character that is no piece becomes its UTF-8 bytes, which score less than
    any piece.  Of equal scores the longest last piece wins.
    """
    size = len(words[0])
    letters = code_points(words) + np.uint64(1)
    rows = np.arange(len(words))
    missing = float(vocabulary.scores.min()) * 2 - 10
    score = np.full((len(words), size + 1), -np.inf)
    score[:, 0] = 0
    back = np.full((len(words), size + 1), -1, np.int32)
    # value[:, s] is the hash so far of the substring from s up to the present end.
    value = np.zeros((len(words), size), np.uint64)
    for end in range(1, size + 1):
        first = max(0, end - vocabulary.longest)
        value[:, first:end] = value[:, first:end] * np.uint64(MULTIPLIER) + letters[:, end - 1 : end]
        piece = vocabulary.find(value[:, first:end])
        total = score[:, first:end] + np.where(piece >= 0, vocabulary.scores[piece], -np.inf)
        total[:, -1] = np.where(piece[:, -1] >= 0, total[:, -1], score[:, end - 1] + missing)
        best = total.argmax(1)
        score[:, end], back[:, end] = total[rows, best], piece[rows, best]
    out = []
    for word, pointers in zip(words, back.tolist()):
        ids, end = [], size
        while end:
            piece = pointers[end]
            if piece < 0:
                ids += [vocabulary.bytes_from + b for b in reversed(word[end - 1].encode("utf-8", "replace"))]
                end -= 1
            else:
                ids.append(piece)
                end -= int(vocabulary.lengths[piece])
        out.append(ids[::-1])
    return out


def merged_run(run: str, vocabulary: Vocabulary) -> list[int]:
    """The ids that merging gives for one long run, in time that hardly grows faster than its length."""
    size, id_of, scores = len(run), vocabulary.id_of, vocabulary.scores
    # after[s] is where the piece that starts at s ends, 0 if none starts there; before[e] is where the piece that ends at e starts.
    after, before = [*range(1, size + 1), 0], [*range(-1, size)]
    queue: list[tuple[float, int, int, int]] = []

    def offer(start: int, middle: int, end: int) -> None:
        if end - start <= vocabulary.longest and (piece := id_of.get(run[start:end])) is not None:
            heapq.heappush(queue, (-scores[piece], start, middle, end))

    for start in range(size - 1):
        offer(start, start + 1, start + 2)
    while queue:
        _, start, middle, end = heapq.heappop(queue)
        if after[start] != middle or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, 0, start
        if start:
            offer(before[start], start, end)
        if end < size:
            offer(start, end, after[end])
    ids, start = [], 0
    while start < size:
        piece = id_of.get(run[start : after[start]])
        ids += [piece] if piece is not None else [vocabulary.bytes_from + b for b in run[start].encode("utf-8", "replace")]
        start = after[start]
    return ids


def merged_pieces(words: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The ids that merging gives; all words have the same length.

    In each step, every word joins its two neighbouring pieces whose union has
    the best score, the leftmost if tied, until no union is a piece.
    """
    size, rows = len(words[0]), np.arange(len(words))
    if size > LONGEST:
        return [merged_run(word, vocabulary) for word in words]
    letters = code_points(words) + np.uint64(1)
    # piece[:, s, e] is the id of the substring from s up to e, or -1.
    piece = np.full((len(words), size + 1, size + 2), -1, np.int32)
    value = np.zeros((len(words), size), np.uint64)
    for end in range(1, size + 1):
        first = max(0, end - vocabulary.longest)
        value[:, first:end] = value[:, first:end] * np.uint64(MULTIPLIER) + letters[:, end - 1 : end]
        piece[:, first:end, end] = vocabulary.find(value[:, first:end])
    # after[:, s] is where the piece that starts at s ends; size + 1 if none starts there.
    after = np.tile(np.minimum(np.arange(1, size + 3), size + 1), (len(words), 1))
    after[:, size:] = size + 1
    # before[:, s] is where the piece that ends at s starts.  Index -1 stands for none, here and below.
    before = np.tile(np.arange(-1, size), (len(words), 1))
    scores = np.append(vocabulary.scores, -np.inf)
    # score[:, s] is that of the union of the piece that starts at s and the next one.
    score = np.full((len(words), size + 1), -np.inf)
    score[:, : size - 1] = scores[piece[:, np.arange(size - 1), np.arange(2, size + 1)]]
    while True:
        best = score.argmax(1)
        live = np.flatnonzero(score[rows, best] > -np.inf)
        if not len(live):
            break
        at = best[live]
        gone = after[live, at]
        end = after[live, gone]
        after[live, at], after[live, gone], before[live, end] = end, size + 1, at
        previous = before[live, at]
        score[live, gone] = -np.inf
        score[live, at] = scores[piece[live, at, after[live, end]]]
        score[live, previous] = scores[piece[live, previous, end]]
    begins = after[:, :size] <= size
    row, start = np.nonzero(begins)
    ids = piece[row, start, after[row, start]]
    ends = np.cumsum(begins.sum(1)).tolist()
    flat, out = ids.tolist(), []
    for first, end in zip([0, *ends], ends):
        out.append(flat[first:end])
    for n in set(row[ids < 0].tolist()):
        letters_at = start[row == n].tolist()
        out[n] = [i for one, at in zip(out[n], letters_at)
                  for i in ([one] if one >= 0 else [vocabulary.bytes_from + b for b in words[n][at].encode("utf-8", "replace")])]
    return out


def split_text(text: str) -> list[str]:
    """The text as words that start with space marks; joined, they are the marked text."""
    return re.findall(f"{SPACE_MARK}+[^{SPACE_MARK}]*", SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []


class Encoder:
    """Encodes texts, remembering the ids of the words it has met as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, search=merged_pieces):
        self.vocabulary, self.search, self.known = vocabulary, search, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [split_text(t) for t in texts]
        for n, words in enumerate(split):
            if max(map(len, words), default=0) > LONGEST:
                split[n] = [part for w in words for part in (self.vocabulary.parts(w) if len(w) > LONGEST else [w])]
        if len(self.known) > REMEMBERED:
            self.known = {}
        by_length: dict[int, list[str]] = {}
        for word in {w for words in split for w in words} - self.known.keys():
            by_length.setdefault(len(word), []).append(word)
        for size, words in by_length.items():
            step = max(1, AT_ONCE * 256 // max(256, size * size))
            for at in range(0, len(words), step):
                found = self.search(words[at : at + step], self.vocabulary)
                self.known.update(zip(words[at : at + step], (array("i", ids).tobytes() for ids in found)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, the exact inverse of ``encode``."""
        text = b"".join(map(self.vocabulary.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE_MARK, " ")[1:]


def encode_pieces(docs: DataFrame, model: bytes, search=merged_pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the piece ids ``pieces`` and ``restored`` of every row.

    ``search`` is ``merged_pieces`` for a BPE model, ``best_pieces`` for a unigram model.
    ``restored`` says whether decoding the ids gives the text back; only texts
    that hold the space mark itself can fail to.  Texts are not normalised.  Null
    and empty texts have no pieces.
    """
    texts = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    packed = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(read_vocabulary(packed.value), search)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = encoder.encode(part["text"].tolist())
                same = [encoder.decode(i) == t for i, t in zip(ids, part["text"])]
                yield pd.DataFrame({id_col: part[id_col].to_numpy(), "pieces": ids, "restored": same})

    return texts.mapInPandas(run, f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, pieces array<int>, restored boolean")
