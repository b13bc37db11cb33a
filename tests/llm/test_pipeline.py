"""The corpus pipeline on a small made-up corpus whose bad documents have no ids."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("the", "on", "ta", "ri", "mo", "lu") for b in ("", "n", "s", "rel", "kon", "vi", "da", "pu")]


def text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def written(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(9001, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_bad_documents_without_ids_go(spark, tmp_path):
    row = lambda i, t: (i, t, "en", "made up", len(t or ""))
    labelled = [row(i, text(i) + (" grumbak" if i % 5 == 0 else "")) for i in range(200)]
    clean = [row(None, text(5000)), row(None, None), row(None, ""), row(7000, text(7000) + " token=abcdefgh1234")]
    bad = [row(None, text(6000) + " grumbak"), row(None, text(5000) + " more"), row(None, f"{text(6001)} {text(9001, 40)} {text(6002)}")]
    written(spark, tmp_path, labelled + clean + bad)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.store(stage(spark, docs, str(tmp_path)), name)
        assert name == "pieces" or docs.columns == columns
        if name == "secrets":
            kept = docs.collect()
    texts = [r.text for r in kept if r.doc_id is None]
    assert len(texts) == 3 and sum(not t for t in texts) == 2 and [t for t in texts if t][0].startswith(text(5000))
    assert {r.doc_id for r in kept if r.doc_id is not None} == {i for i in range(200) if i % 5} | {7000}
    assert [r for r in kept if r.doc_id == 7000][0].text == text(7000) + " [SECRET]"
    assert docs.count() == len(kept)


def test_empty_corpus(spark, tmp_path):
    written(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
