"""Token alignment against a direct computation with the tokenisers themselves. Texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import token_alignment, vocabularies


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["the ", "thing", " ", "  ", "\n", "É", "ß", "日本", "𝄞", "<s>", "<|endoftext|>", "<0x41>", "12,5", "can't", "\t", "A", "\r\n", "x" * 50]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "a", "▁", "a ▁b", "\u0000", *made, *made[:40], *["the same text"] * 200, "word " * 30_000, " " * 400_000]


def direct(texts: list) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = vocabularies._byte_letters()

    def ranges(pieces):
        at, out = 0, []
        for i, data in pieces:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    aligned = {}
    for text in {t for t in texts if t}:
        encoded = a_tokens.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()) for i in b_tokens.encode(text) for p in [b_tokens.id_to_piece(i)]]
        if not b"".join(d for _, d in a) == b"".join(d for _, d in b) == f" {text}".encode():
            continue
        a, b = ranges(a), ranges(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, links, i, j = [], [], 0, 0
        for end in ends:
            sides = []
            for side, k in ((a, i), (b, j)):
                n = k
                while n < len(side) and side[n][2] <= end:
                    n += 1
                sides.append(side[k:n])
            i, j = i + len(sides[0]), j + len(sides[1])
            groups.append("|".join(",".join(str(t[0]) for t in s) for s in sides))
            if len(sides[0]) * len(sides[1]) < 1e6:
                links += [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
        aligned[text] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    counts = Counter()
    for text in texts:
        counts.update(aligned[text][3] if text in aligned else [])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for i, text in enumerate(texts):
        n_a, n_b, n_groups, links, digest = aligned.get(text, (0, 0, 0, [], ""))
        rows.append((i, n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return rows


@pytest.mark.parametrize("block_links", [1 << 20, 50])
def test_alignment_equals_the_direct_computation(spark, texts, block_links):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).withColumns({"block": F.lit("x"), "text_sha256": F.lit(1), "n_a": F.lit(2)})
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    got = sorted(map(tuple, token_alignment.align_documents(rows, *map(vocabularies.read_vocabulary, names), block_links).collect()))
    for mine, right in zip(got, direct(texts), strict=True):
        assert mine == right, (texts[right[0]] or "")[:80]


def test_empty_table(spark):
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(empty, *map(vocabularies.read_vocabulary, names)).count() == 0


def test_both_encoders_give_the_same_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = vocabularies.byte_bpe_encoder(vocabularies.read_vocabulary("byte_bpe_50k.json"), special=True)
    for text in ["", "a b  c", "x<|endoftext|> y", "a" + " " * 1_000_000 + "b", "<|endoftext|>" + "\n" * 120_000, "word " * 300_000]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
