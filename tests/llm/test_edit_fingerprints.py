"""Fingerprints against exact shares of common text, and groups of near copies; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartwheel.llm import edit_fingerprints as fingerprints


def letters(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice("etaoin shrdlu é我\n") for _ in range(n))


def alike(a: str, b: str) -> float:
    return sum(a[i : i + 2] == b[i : i + 2] for i in range(0, len(a), 2)) / fingerprints.PLACES


def test_likeness_follows_what_texts_share():
    walk = fingerprints.Walker().fingerprint
    for n in (300, 3000, 200_000):
        text, other = letters(n, n), letters(n + 1, n)
        assert alike(walk(text), walk(other)) < 0.1
        for share in (0.9, 2 / 3, 0.3):
            kept = int(n * share)
            assert abs(alike(walk(text), walk(text[:kept] + other[kept:])) - share) < 0.15


def test_likeness_survives_edits():
    """A walk falls back into step at random, so the mean over many texts counts."""
    walk, found = fingerprints.Walker().fingerprint, []
    for seed in range(30):
        text = letters(seed, 5000)
        found.append(alike(walk(text), walk(f"#{text[:1000]}{text[1001:3000]}x{text[3000:]}")))
    assert sum(found) / len(found) > 0.8


def test_fingerprints_of_columns(spark):
    rows = [(1, None, "", 1), (2, "a", "a", 2), (None, letters(1, 50_000), letters(1, 50_000), 3), (2, "a", "b", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint_of int")
    got = fingerprints.with_fingerprints(df, {"text": "x", "other": "y"}).withColumn("same", fingerprints.likeness("x", "y"))
    assert got.columns == ["doc_id", "fingerprint_of", "x", "y", "same"]
    found = {r.fingerprint_of: r for r in got.collect()}
    assert [found[i].same for i in (1, 2, 3)] == [1, 1, 1] and found[4].same < 0.5
    assert all(r.same == alike(r.x, r.y) and len(r.x) == 2 * fingerprints.PLACES for r in found.values())
    assert fingerprints.with_fingerprints(df.where("false"), {"text": "x"}).count() == 0


def test_near_copies(spark):
    rows, group = [], {}
    for i in range(12):
        text = letters(100 + i, 1500)
        for j in range(i + 1):
            at = 100 * j
            rows.append((key := 100 * i + j, text[:at] + "#" * j + text[at + j // 2 :]))
            group[key] = 100 * i
    # An exact copy, texts too short or absent to be alike, and a row without an id.
    rows += [(5000, rows[-1][1]), (5001, None), (5002, ""), (5003, "x"), (None, rows[0][1])]
    group |= {5000: 1100, 5001: 5001, 5002: 5002, 5003: 5003, None: None}
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1))
    got = {r.doc_id: r.component_id for r in fingerprints.near_copies(df).collect()}
    # The bands find a link with high probability only, but never a wrong one.
    missed = [i for i in group if got[i] != group[i]]
    assert len(got) == len(group) and len(missed) <= 0.05 * len(group) and all(got[i] == i for i in missed)
    assert fingerprints.near_copies(df.where("false")).count() == 0
