"""Aligned tokens against plain comparisons of all byte ranges; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from cartwheel.llm import token_alignment

TEXTS = [None, "", "one", " ", "\n\n  x", "Привет, мир 😀 ok", "<|endoftext|></s> <0x41>", "holds ▁ itself", "tabs\tand  spaces  ", "antidisestablishmentarianism " * 40,
         "Das Wetter ist heute schön; it's 12345 degrees.", "Das Wetter ist heute schön; it's 12345 degrees.", "=" * 700, "的一是在不了有和人这" * 30]


@pytest.fixture(scope="module")
def files():
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found


def plain_rows(files):
    """Each text's figures by comparing the ranges of all its tokens, encoded by the original libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    rows, count = [], Counter()
    for text in TEXTS:
        whole, sides = b" " + (text or "").encode(), []
        encoded = first.encode(f" {text}", add_special_tokens=False)
        raw = [bytes(letters[c] for c in first.id_to_token(i)) for i in encoded.ids]
        sides.append(list(zip(encoded.ids, raw)))
        ids = second.encode(text or "")
        sides.append([(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in ids])
        ranges = []
        for tokens in sides:
            at, spans = 0, []
            for i, piece in tokens:
                spans.append((i, at, at := at + len(piece)))
            ranges.append(spans if text and b"".join(p for _, p in tokens) == whole else [])
        if not all(ranges):
            ranges = [[], []]
        links = [(a, b) for a, s, e in ranges[0] for b, t, u in ranges[1] if s < u and t < e]
        count.update(links)
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in ranges) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(ranges[0]), len(ranges[1]), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*row[:3], len(row[3]), sum(count[p] == highest[p[1]] for p in row[3]), sum(count[p] for p in row[3]), row[4]) for row in rows]


@pytest.mark.parametrize("frequent", [10, 1_000_000])
def test_alignment_equals_comparing_all_ranges(spark, files, frequent):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    got = token_alignment.align_tokens(df, *files, frequent=frequent)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == plain_rows(files)


def test_rows_without_ids_and_empty_tables(spark, files):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = sorted(tuple(r)[1:6] for r in token_alignment.align_tokens(df, *files).collect())
    assert got == [(0, 0, 0, 0, 0), (2, 2, 2, 2, 2), (2, 2, 2, 2, 2)]
    assert token_alignment.align_tokens(df.where("false"), *files).count() == 0
    assert token_alignment.align_tokens(df.where("text IS NULL"), *files).count() == 1


def test_linking_needs_only_the_sizes_of_tokens():
    """So tasks that look up counts load no tokenizer."""
    found = [np.array([0, 1])], [np.array([1])]
    _, _, pairs, cuts = token_alignment.links(found, [np.array([1, 2]), np.array([1, 3])])
    assert pairs.tolist() == [1, 3] and cuts.tolist() == [0, 2]
