"""Finding secrets in texts through a trigram index, with Spark's own functions only.

Each rule is a regular expression.  From its syntax follow trigrams that every
match contains; the index lists, for each such trigram, the texts that hold it.
Intersecting and uniting these postings leaves the texts that can match, and
only those are searched.  A rule without such trigrams searches every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_or_empty

#: A run of pattern parts with more than so many possible strings ends there.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a match (or one group of it) has to be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments of credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Tokens of code hosts and chat services, signed web tokens and private key blocks.
MORE_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(parts) -> set[str] | None:
    """All lower-cased strings that the parsed parts can match, or None if they are too many."""
    found = {""}
    for what, value in parts:
        name = str(what)
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(w) == "LITERAL" for w, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            options = _strings(value[-1])
        elif name == "BRANCH":
            branches = [_strings(b) for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[1] != syntax.MAXREPEAT and value[1] <= 4:
            one = _strings(value[2])
            options = None if one is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)}
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a match must contain: of every item, all trigrams of one of its sets.

    An empty list means that the pattern has no mandatory trigrams.
    """
    runs, current = [], {""}
    for part in syntax.parse(pattern):
        options = _strings([part])
        if options is None or len(current) * len(options) > MOST_STRINGS:
            runs.append(current)
            current = {""} if options is None else options
        else:
            current = {a + b for a in current for b in options}
    query = []
    for run in [*runs, current]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            query.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
    return query


def _postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row for each of ``trigrams`` and each text that holds it."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    return texts.select("key", F.lower("text").alias("lowered")).select("key", F.explode(held).alias("trigram"))


def _candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each text, the kinds whose Boolean trigram query its postings satisfy."""
    def satisfied(rule: Rule) -> Column:
        out = F.lit(True)
        for sets in trigram_query(rule.pattern):
            one = F.lit(False)
            for trigrams in sets:
                one = one | (F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), F.col("held"))) == 0)
            out = out & one
        return F.when(out, F.lit(rule.kind))

    indexed = [r for r in rules if trigram_query(r.pattern)]
    held = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    return held.select("key", F.array_compact(F.array(*map(satisfied, indexed))).alias("kinds")).where(F.size("kinds") > 0)


def _matches(rule: Rule, nth: int) -> Column:
    """Spans of the rule's leftmost non-overlapping matches in ``text``, in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)
    before = F.transform(F.split("text", rule.pattern, -1), F.length)

    def span(x: Column, i: Column) -> Column:
        total = lambda lengths, n: F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda a, b: a + b)
        start = total(before, i + 1) + total(whole, i)
        return F.struct(start.alias("start"), F.lit(nth).alias("nth"), (start + F.element_at(whole, i + 1)).alias("end"), F.lit(rule.kind).alias("kind"), x.alias("judged"))

    return F.filter(F.transform(judged, span), lambda s: s["judged"] >= rule.least)


def _searched(docs: DataFrame, id_col: str, text_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Every input row as ``row``, with its ``text`` and the ``spans`` found in it."""
    texts = docs.select(F.struct("*").alias("row"), text_or_empty(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    trigrams = sorted({t for r in rules for sets in trigram_query(r.pattern) for s in sets for t in s})
    none = F.array().cast("array<struct<start:int,nth:int,end:int,kind:string,judged:int>>")
    kinds = F.coalesce("kinds", F.array().cast("array<string>"))
    joined = texts.join(_candidates(_postings(texts, trigrams), rules), "key", "left") if trigrams else texts.withColumn("kinds", F.lit(None))
    found = []
    for nth, rule in enumerate(rules):
        possible = F.array_contains(kinds, rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(possible & F.col("text").rlike(rule.pattern), _matches(rule, nth)).otherwise(none))
    return joined.select("row", "text", F.array_sort(F.concat(*found)).alias("spans"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The id and ``spans`` of every row: an array of (start, nth, end, kind, judged) in order of start, then of rule.

    Texts that are null or empty have an empty array.  Rows with a null or
    repeated id are searched like all others.
    """
    return _searched(docs.select(id_col, text_col), id_col, text_col, rules).select(F.col("row")[id_col].alias(id_col), "spans")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
                 mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping spans get one mask."""
    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["end"] + 1, F.greatest(F.lit(0), span["start"] - done["end"]))
        out = F.when(span["start"] >= done["end"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["end"], span["end"]).alias("end"))

    masked = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("end")), cut,
                         lambda done: F.concat(done["out"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row")[text_col])
    found = _searched(docs, id_col, text_col, rules).select("row", text.alias("masked"))
    return found.select(*(F.col("masked").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
