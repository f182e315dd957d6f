"""Packed sequences hold every id of the tokenizer library once, with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import packing, tokenizer

ODD = [None, "", " \n", "É", "a<|endoftext|>b", "Don't  STOP\n\n  now", "日本語 Текст ΣΑΣ", "straße it's 12½ µ²", "é a\x1cb\xa0c\x85d",
       "x" * 9000, "of the " * 9000, "same", "same", "İstanbul’s “quote” — ½"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer.tokenizer_file("word_bpe_49k.json")


def encoded(path, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_library(vocabulary, name):
    path = tokenizer.tokenizer_file(name)
    encoder = tokenizer.WordEncoder(tokenizer.load(path))
    rng = random.Random(2)
    signs = [chr(c) for c in range(1, 0x250)] + list("  \n'’“—½日Σς́̈") + ["'s", "'ll", "<|endoftext|>", "word"]
    texts = ODD + ["".join(rng.choices(signs, k=40)) for _ in range(500)]
    for text, ids in zip(texts, encoded(path, texts)):
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids, repr(text)


def test_every_id_lies_in_one_piece(spark, vocabulary):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["one", "two", "three"], k=rng.randrange(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids").repartition(2)
    rows = packing.pack(docs, vocabulary, end_id=2, with_ids=True).collect()
    want = [[*ids, 2] for ids in encoded(vocabulary, texts)]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids"] == want[r["doc_id"]][r["start"]:r["start"] + r["length"]] and r["length"] == len(r["ids"]) > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["doc_tokens"] == len(want[r["doc_id"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
    for parts, end in [*((p, None) for p in sequences.values()), *((pieces[i], len(w)) for i, w in enumerate(want))]:
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert end is None or sum(n for _, n in parts) == end
    sizes = [sum(n for _, n in p) for p in sequences.values()]
    assert max(sizes) <= 4096 and sum(4096 - n for n in sizes if n & (n - 1)) < 0.02 * sum(sizes)


def test_an_empty_table_packs_into_nothing(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary, end_id=2).collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60))
def test_blocks_are_packed_whole(tokens):
    sequences = packing.pack_block(tokens, capacity=128)
    held = defaultdict(list)
    for sequence in sequences:
        assert 0 < sum(n for _, _, n in sequence) <= 128 and min(n for _, _, n in sequence) > 0
        for doc, start, n in sequence:
            held[doc] += range(start, start + n)
    assert {doc: sorted(at) for doc, at in held.items()} == {doc: list(range(n)) for doc, n in enumerate(tokens)}


def test_differencing_balances_windows():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 900) for _ in range(600)]
    groups = packing.difference(sizes, 64)
    assert sorted(i for g in groups for i in g) == list(range(600))
    totals = [sum(sizes[i] for i in g) for g in groups]
    assert max(totals) - min(totals) < 0.02 * sum(sizes) / 64
