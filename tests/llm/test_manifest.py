"""The dataset manifest against trees built in plain Python; all rows are made up."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from cartwheel.llm import manifest

FANOUT = 3


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the concatenated siblings of each."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            run = range(at - at % FANOUT, min(len(nodes), at - at % FANOUT + FANOUT))
            for leaf in under[at]:
                proofs[leaf] += "".join(nodes[i] for i in run if i != at)
        cuts = range(0, len(nodes), FANOUT)
        under = [sum(under[i : i + FANOUT], []) for i in cuts]
        nodes = [digest(*nodes[i : i + FANOUT]) for i in cuts]
    return nodes[0], proofs


def signed(df):
    return df.withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 1, "": 2, "Z": 3, "a": 4, "é": 10, "hot": 100, "😀": 28}
    rows, key = [], 0
    for source, size in sizes.items():
        for i in range(size):
            rows.append((key := key + 1, source, [None, "", "é😀\nx", "long " * 5000][i % 4], "clash", 5))
    rows += [(None, "a", None, "clash", 5), (7, "hot", "x", "clash", 5), (7, "hot", "x", "clash", 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, `a.place` int").repartition(7)
    got = manifest.merkle_manifest(signed(df), "leaf", "source", "doc_id")
    assert got.columns == [*df.columns, "leaf", "subroot", "root", "siblings"]
    found = got.select("leaf", "subroot", "root", manifest.proof_text("siblings"), manifest.folded("leaf", "siblings"), "tree").collect()

    subroots, expected = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [row_digest(*r[:3]) for r in sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, row_digest(*r[:3])))]
        subroot, proofs = grown(leaves)
        subroots.append(subroot)
        expected.append(list(zip(leaves, proofs)))
    root, above = grown(subroots)
    want = [(leaf, subroot, root, proof + higher, root, "clash") for subroot, higher, pairs in zip(subroots, above, expected) for leaf, proof in pairs]
    assert sorted(map(tuple, found)) == sorted(want)


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.createDataFrame([(i, f"s{i % 3}", f"text {i}\n") for i in range(20)], "doc_id long, source string, text string")
    proven = manifest.merkle_manifest(signed(df), "leaf", "source", "doc_id")
    changed = proven.withColumn("now", manifest.row_digest("doc_id", "source", F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))))
    wrong = changed.where(manifest.folded("now", "siblings") != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_small_tables(spark):
    df = signed(spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string"))
    one = manifest.merkle_manifest(df, "leaf", "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root == row_digest(1, None, None) and one.siblings == []
    assert manifest.merkle_manifest(df.where("false"), "leaf", "source", "doc_id").count() == 0
