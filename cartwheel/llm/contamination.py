"""Finding benchmark passages in training texts by latent semantic retrieval.

Texts are cut into overlapping passages, weighted by TF-IDF over the words of
the benchmark.  A randomised singular value decomposition, whose sketch Spark
sums over all passages, gives a small latent space.  Passages close to an item
there are candidates; the longest common subsequence of words, for the item as a
whole and for its end (where an answer stands), decides.  So a passage with some
words changed, added or left out is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct, store, text_or_empty

PASSAGE, STEP = 64, 32
#: Words in more than this share of the passages carry no weight, but for the rarest of each item.
COMMON, RAREST = 0.02, 5
LATENT, MIXTURES, SEED = 32, 256, 7
#: The share of an item's least projection that a passage needs, as added words can move some of the item's out of a passage; less than ``ROUNDING`` is none.
MARGIN, ROUNDING = 0.85, 1e-6
#: Passages compared with the items at once, few enough for a processor's cache, and words cut into passages at once (a longer text by itself).
BLOCK, WORDS = 128, 1 << 18
EDGES = b"\"'.,;:!?()[]{}<>*#%&$|-_~"


def clean_words(text: str) -> list[bytes]:
    return [w for w in (x.strip(EDGES) for x in text.encode("utf-8", "replace").lower().split()) if w]


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for word in b:
        if word in where:
            hit = state & where[word]
            state = (state + hit | state - hit) & full
    return len(a) - state.bit_count()


def _numbered(batches: Iterator[pd.DataFrame], terms: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """The words of each text as packed 32-bit numbers of benchmark words, -1 for all others."""
    number = (terms | {b"": -2}).get  # -2: nothing but punctuation, no word
    for batch in batches:
        words = []
        for text in batch["text"]:
            numbers = np.array([number(w.strip(EDGES), -1) for w in text.encode("utf-8", "replace").lower().split()], np.int32)
            words.append(numbers[numbers > -2].tobytes())
        yield pd.DataFrame({"id": batch["id"], "words": words})


class _Passages:
    """The overlapping passages of a batch of numbered texts, and which wanted words each holds."""

    def __init__(self, texts: pd.Series, wanted: np.ndarray):
        self.words = np.frombuffer(b"".join(texts), np.int32)
        lengths = np.array([len(t) // 4 for t in texts], np.int64)
        self.start = np.r_[0, np.cumsum(lengths)]
        count = np.maximum(1, -(-(lengths - STEP) // STEP))
        base = np.r_[0, np.cumsum(count)]
        self.text = np.repeat(np.arange(len(texts)), count)
        self.first = (np.arange(base[-1]) - base[self.text]) * STEP
        # The last entry of ``wanted`` stands for all other words, which have number -1.
        at = np.flatnonzero(np.append(wanted, False)[self.words])
        text = np.repeat(np.arange(len(texts)), lengths)[at]
        last = (at - self.start[text]) // STEP
        pairs = [((last - shift + base[text]) * len(wanted) + self.words[at])[(last >= shift) & (last - shift < count[text])] for shift in (0, 1)]
        # A word counts once, so that one that repeats does not hide all others.
        small = base[-1] * len(wanted) < 2**31
        self.passage, self.term = np.divmod(distinct(np.concatenate(pairs).astype(np.int32 if small else np.int64)), len(wanted))

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each ``BLOCK`` passages: the first one's number, the distinct wanted words in them, and which passage (row) holds which word (column)."""
        for at in range(0, len(self.text), BLOCK):
            here = slice(*np.searchsorted(self.passage, [at, at + BLOCK]))
            terms, column = np.unique(self.term[here], return_inverse=True)
            holds = np.zeros((min(BLOCK, len(self.text) - at), len(terms)), np.float32)
            holds[self.passage[here] - at, column] = 1
            yield at, terms, holds


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in parts of ``WORDS`` words at most, so that memory does not depend on how long the texts of a batch are."""
    for batch in batches:
        ends = np.cumsum([len(w) // 4 for w in batch["words"]])
        at = 0
        while at < len(batch):
            until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + WORDS, "right")))
            yield batch.iloc[at:until]
            at = until


def _least_projection(words: np.ndarray, vector: np.ndarray, weight: np.ndarray, basis: np.ndarray, share: float) -> float:
    """The least projection onto an item's latent direction that is left when as many words are changed as ``share`` allows, whichever they are.

    The item begins anywhere in a passage; of the passages it touches, the closest counts.  Other
    words lengthen a passage's vector but hardly move its projection, so the text around does not matter.
    """
    gain, changed, lowest = weight[words] * (basis[words] @ vector), int((1 - share) * len(words)), np.inf
    for begin in range(STEP):
        best = 0.0
        for first in range(-begin - STEP, len(words), STEP):
            at = slice(max(0, first), first + PASSAGE)
            held = np.sort(gain[at][np.unique(words[at], return_index=True)[1]])
            # The words that add most are changed.
            best = max(best, float(held.sum() - held[max(0, len(held) - changed) :].clip(0).sum()))
        lowest = min(lowest, best)
    # Where a change can take all words with weight, any one that is left will do; without such words the cosine alone decides.
    return lowest if lowest > ROUNDING else float(gain[gain > ROUNDING].min(initial=np.inf))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", closeness: float = 0.4, share: float = 0.7) -> DataFrame:
    """The benchmark items that each text contains.

    Returns the id and ``items``, a sorted array of item ids, for every row; the
    array is empty for null, empty and clean texts.  An item counts if ``share``
    of its words, and half of its last quarter, stand in order near a passage
    whose latent cosine with the item is at least ``closeness``, or that reaches
    as far in the item's direction as a changed copy of it does, whatever else
    the passage holds.  Items without an id or words are ignored.  The benchmark is held in memory; the texts are not.
    """
    items = [(r[0], clean_words(r[1])) for r in benchmark.select(item_col, item_text_col).dropna().collect()]
    items = [(i, w) for i, w in items if w]
    terms = {w: n for n, w in enumerate(sorted({w for _, words in items for w in words}))}
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    key = texts.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    if not items:
        return texts.select(F.col("id").alias(id_col), F.array().cast(f"array<{item_type}>").alias("items"))

    # Stored, so that the later passes neither read nor split the texts again.
    numbered = store(texts.mapInPandas(lambda batches: _numbered(batches, terms), f"id {key}, words binary"), "numbered")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in _parts(batches):
            held = _Passages(batch["words"], np.ones(len(terms), bool))
            total += np.append(np.bincount(held.term, minlength=len(terms)), len(held.text))
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(len(terms) + 1)
    for row in numbered.select("words").mapInPandas(spread, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    passages = max(1.0, counts[-1])
    idf = np.log((passages + 1) / (counts[:-1] + 0.5)).clip(1e-3)
    weight = np.where(counts[:-1] <= max(5.0, COMMON * passages), idf, 0)
    for _, words in items:  # an item of common words alone is still looked for
        rarest = sorted({terms[w] for w in words}, key=lambda t: (counts[t], t))[:RAREST]
        weight[rarest] = idf[rarest]

    random = np.random.default_rng(SEED)
    start = random.standard_normal((len(terms), LATENT)).astype(np.float32)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(terms), LATENT))
        for batch in _parts(batches):
            held = _Passages(batch["words"], weight > 0)
            for _, terms_here, holds in held.blocks():
                rows = holds * weight[terms_here].astype(np.float32)
                total[terms_here] += rows.T @ (rows @ start[terms_here])
        some = np.flatnonzero(total.any(1))
        yield pd.DataFrame(total[some], columns=[f"y{i}" for i in range(LATENT)]).assign(term=some)

    columns = [f"y{i}" for i in range(LATENT)]
    summed = (numbered.select("words").mapInPandas(sketch, ", ".join(f"{c} double" for c in columns) + ", term int")
              .groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    found = np.zeros((len(terms), LATENT))
    found[summed["term"].to_numpy(np.int64)] = summed[columns].to_numpy()
    # Random mixtures of the items join the sketch, so that an item that rarely occurs is not lost.
    wanted = [np.array([terms[w] for w in words]) for _, words in items]
    own = np.zeros((len(terms), MIXTURES))
    for words in map(np.unique, wanted):
        own[words] += weight[words, None] * random.standard_normal(MIXTURES)
    basis = np.linalg.qr(np.hstack([found / max(np.abs(found).max(), 1e-30), own / max(np.abs(own).max(), 1e-30)]))[0].astype(np.float32)
    latent = np.array([weight[words].astype(np.float32) @ basis[words] for words in map(np.unique, wanted)])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-30)
    least = np.array([MARGIN * _least_projection(words, vector, weight, basis, share) for words, vector in zip(wanted, latent)], np.float32)

    wanted = [words.tolist() for words in wanted]
    weighted = weight.astype(np.float32)[:, None] * basis

    def holds(words: np.ndarray, item: list[int]) -> bool:
        around, answer = words.tolist(), item[-max(1, len(item) // 4) :]
        return common_length(item, around) >= share * len(item) and common_length(answer, around) * 2 >= len(answer)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            found: list[set] = [set() for _ in range(len(batch))]
            held = _Passages(batch["words"], weight > 0)
            for at, terms_here, holds_here in held.blocks():
                rows = holds_here @ weighted[terms_here]
                length = np.linalg.norm(rows, axis=1, keepdims=True)
                reach = rows @ latent.T
                near = ((reach >= closeness * length) | (reach >= least)) & (length > 0)
                for i, n in zip(*(x.tolist() for x in np.nonzero(near))):
                    text, first, size = held.text[at + i], held.first[at + i], len(wanted[n])
                    begin, end = held.start[text], held.start[text + 1]
                    if items[n][0] not in found[text] and holds(held.words[begin + max(0, first - size) : min(end, begin + first + PASSAGE + size)], wanted[n]):
                        found[text].add(items[n][0])
            yield pd.DataFrame({"id": batch["id"], "items": [sorted(f) for f in found]})

    return numbered.mapInPandas(search, f"id {key}, items array<{item_type}>").withColumnRenamed("id", id_col)
