"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that mark toxic texts, learned from
labelled texts.  It is a trie; running the Levenshtein automaton of one edit
along it gives a small deterministic automaton, built as words need it, that
reads each word once.  A hit inside quotation marks counts little: repeating an
insult is not insulting.  A logistic model turns the hits into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import gram_hashes, store, text_or_empty, word_hashes

#: A word this long may have one edit; shorter ones are too close to other words.
FUZZY_LENGTH = 5
STEM_LENGTHS = (4, 5, 6)
FUZZY_WEIGHT, QUOTED_WEIGHT = 0.6, 0.1
#: Words on each side of a hit that are searched for quotation marks.
CONTEXT = 8
#: Words remembered by a task before it starts afresh.
REMEMBERED = 500_000
EDGES = "\"'“”„«»‹›‘’`.,;:!?()[]{}<>*#%&$|-_~"
OPENING, CLOSING = "\"“„«‹‘`'", "\"”“»›’`'"


class TermAutomaton(dict):
    """Maps a word to the weight of its hit: 1 for a term, less for a misspelling, else 0.

    A state is a set of (trie node, edits so far); states and their transitions
    are made when a word first needs them.  The first letter has to be right.
    """

    def __init__(self, terms: set[str], stems: set[str], ordinary: set[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        self.ordinary = ordinary
        for text in terms | stems:
            node = 0
            for letter in text:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            if text in terms:
                self.ends[node] = len(text)
            if text in stems:
                self.stems.add(node)
        self.states: dict[frozenset, dict] = {}

    def _follow(self, state: frozenset, letter: str) -> frozenset:
        out, first = set(), state == frozenset({(0, 0)})
        for node, edits in state:
            after = self.children[node].get(letter)
            if after is not None:
                out.add((after, edits))
            if not edits and not first:
                out.add((node, 1))
                for other in self.children[node].values():
                    out.add((other, 1))
                    if letter in self.children[other]:
                        out.add((self.children[other][letter], 1))
        return frozenset(out)

    def weight(self, word: str) -> float:
        state = frozenset({(0, 0)})
        for letter in word:
            moves = self.states.setdefault(state, {})
            if letter not in moves:
                moves[letter] = self._follow(state, letter)
            state = moves[letter]
            if not state:
                return 0.0
            if any(not edits and node in self.stems for node, edits in state):
                return 1.0
        if any(not edits and node in self.ends for node, edits in state):
            return 1.0
        near = any(self._near_end(node, edits) for node, edits in state)
        return FUZZY_WEIGHT if near and len(word) >= FUZZY_LENGTH - 1 and word not in self.ordinary else 0.0

    def _near_end(self, node: int, edits: int) -> bool:
        last = [node] if edits else self.children[node].values()
        return any(self.ends.get(x, 0) >= FUZZY_LENGTH for x in last)

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = weight = self.weight(token.strip(EDGES))
        return weight


@dataclass
class ToxicityModel:
    """Terms and word beginnings that mark toxic texts, words that only look like them, and the logistic weights."""

    terms: set[str] = field(default_factory=set)
    stems: set[str] = field(default_factory=set)
    ordinary: set[str] = field(default_factory=set)
    weights: tuple[float, float] = (0.0, 0.0)
    intercept: float = -20.0


def _quoted(words: list[str], at: int) -> bool:
    """Whether quotation marks open before, and close after, the word within its context."""
    before = next((i for i in range(at, max(-1, at - CONTEXT), -1) if words[i][0] in OPENING), None)
    after = next((i for i in range(at, min(len(words), at + CONTEXT)) if words[i].rstrip(".,;:!?)")[-1:] in CLOSING and words[i].rstrip(".,;:!?)")), None)
    closed = before is not None and any(words[i].rstrip(".,;:!?)")[-1:] in CLOSING for i in range(before, at) if words[i].rstrip(".,;:!?)"))
    return before is not None and after is not None and not closed


def evidence(text: str, automaton: TermAutomaton) -> tuple[float, float]:
    """Weighted hits of a text: their logarithm, and the logarithm of their rate per hundred words."""
    words = text.lower().split()
    total = 0.0
    for at, weight in enumerate(map(automaton.__getitem__, words)):
        if weight:
            total += weight * (QUOTED_WEIGHT if _quoted(words, at) else 1.0)
    return math.log1p(total), math.log1p(100 * total / max(1, len(words)))


def _terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words and word beginnings (ending in *) of each text."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(EDGES) for w in text.lower().split()} - {""}
            stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}
            yield pd.DataFrame({"term": pd.Series(sorted(words | stems), dtype=object), "toxic": toxic})


def _copy_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds a key that near copies mostly share: the smallest hash of three consecutive words."""
    for batch in batches:
        keys = [int(gram_hashes(word_hashes(t.encode("utf-8", "replace").split()), 3).min(initial=2**64 - 1)) - 2**63 for t in batch["text"]]
        yield batch.assign(copy=np.array(keys, np.int64))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", most_rows: int = 20_000) -> ToxicityModel:
    """Learn the lexicon and the weights from texts labelled 1 (toxic) or 0.

    At most about ``most_rows`` rows, drawn by a hash of the text, are used, one
    for each group of near copies.  A term needs more toxic texts than chance
    could give any of the terms seen.  Rows with a null label are ignored.  If
    one of the labels is missing, the model scores every text near 0.
    """
    rows = labelled.select(text_or_empty(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    share = min(1.0, most_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    drawn = store(drawn.mapInPandas(_copy_key, "text string, toxic int, copy long").dropDuplicates(["copy", "toxic"]).drop("copy"), "labelled")
    n, toxic = drawn.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicityModel()

    counts = drawn.mapInPandas(_terms_of, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    rate = toxic / n
    share_toxic = F.col("t") / F.col("n")
    gain = F.col("t") * F.log(share_toxic / rate) + F.when(F.col("n") > F.col("t"), (F.col("n") - F.col("t")) * F.log((1 - share_toxic) / (1 - rate))).otherwise(0)
    strong = counts.where((F.col("t") >= 4) & (share_toxic >= 0.95) & (gain > F.log(F.lit(100.0 * n))))
    found = {r["term"] for r in strong.select("term").collect()}
    stems = {t[:-1] for t in found if t.endswith("*")}
    words = {t for t in found if not t.endswith("*")}
    # A beginning that only one term has says no more than the term.
    stems = {s for s in stems if sum(w.startswith(s) for w in words) != 1 and not any(s != o and s.startswith(o) for o in stems)}
    words = {w for w in words if not any(w.startswith(s) for s in stems)}

    def lookalikes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(words, stems, set())
        for batch in batches:
            near = {x.strip(EDGES) for t in batch["text"] for x in t.lower().split() if 0 < automaton[x] < 1}
            yield pd.DataFrame({"word": pd.Series(sorted(near), dtype=object)})

    ordinary = {r["word"] for r in drawn.where("toxic = 0").mapInPandas(lookalikes, "word string").distinct().collect()}
    model = ToxicityModel(words, stems, ordinary)
    features = store(_with_evidence(drawn, model).select(F.col("toxic").cast("double").alias("label"), array_to_vector(F.array("hits", "rate")).alias("features")), "evidence")
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(features)
    model.weights, model.intercept = tuple(map(float, fitted.coefficients)), float(fitted.intercept)
    return model


def _with_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts`` without its text but with ``hits`` and ``rate``."""
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(model.terms, model.stems, model.ordinary)
        for batch in batches:
            found = np.array([evidence(t, automaton) for t in batch["text"]]).reshape(-1, 2)
            yield batch.drop(columns="text").assign(hits=found[:, 0], rate=found[:, 1])

    return texts.mapInPandas(run, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["hits double", "rate double"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the toxicity ``score`` (0 to 1) of every row; null and empty texts score as texts without a hit."""
    found = _with_evidence(docs.select(F.col(id_col), text_or_empty(text_col).alias("text")), model)
    logit = F.col("hits") * model.weights[0] + F.col("rate") * model.weights[1] + model.intercept
    return found.select(id_col, (1 / (1 + F.exp(-logit))).alias("score"))
