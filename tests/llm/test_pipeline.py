"""The corpus pipeline from documents to stored tokens."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from marquee.session import run_dir


def test_pipeline_drops_copies_passages_and_texts_without_letters(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    sounds = {"aa": ["ka", "ro", "mi", "ta"], "bb": ["sch", "ung", "ein", "er"]}
    make = lambda s: " ".join("".join(rng.choices(sounds[s], k=3)) for _ in range(60))
    texts = [(make(k), k) for k in ["aa", "aa", "bb"] * 8]
    item = make("aa")
    texts += [(texts[0][0], "aa"), (f"{make('aa')} {item}", None), ("12 + 7 !", "aa"), (None, "bb"), (make("bb"), None)]
    base = run_dir(spark, "made-up-corpus")
    (spark.createDataFrame([(i, t, k, "web", len(t or "")) for i, (t, k) in enumerate(texts)],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{base}/documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, base).collect()}
    assert len(kept & {0, 24}) == 1
    assert kept | {0, 24} == set(range(25)) | {28}
