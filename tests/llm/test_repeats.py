"""Duplicate removal against a brute-force version that lists every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from marquee.llm import substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_words(rows):
    places = defaultdict(int)
    cut = [WORD.findall(t or "") for _, t in rows]
    for words in cut:
        for i in range(len(words) - 34):
            places[tuple(words[i:i + 35])] += 1
    out = []
    for (doc, _), words in zip(rows, cut):
        gone = set()
        for i in range(len(words) - 34):
            if places[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def brute_bytes(rows):
    first = {}
    raw = [(doc, (t or "").encode()) for doc, t in rows]
    for doc, b in raw:
        for i in range(len(b) - 49):
            first[b[i:i + 50]] = min(doc, first.get(b[i:i + 50], doc))
    out = []
    for doc, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((doc, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts that share passages of all lengths around the limits."""
    rng = random.Random(seed)
    vocab = ["a", "of", "é", "wörd", "x" * 40] + ["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(60)]
    words = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    shared = [words(n) for n in (8, 20, 34, 35, 36, 50, 56, 90)]
    rows = [(i * 3, rng.choice([" ", "\n", "\t "]).join([words(rng.randint(0, 40)), rng.choice(shared), words(rng.randint(0, 9)),
                                                     rng.choice(shared)])) for i in range(60)]
    rows += [(1000, rows[4][1]), (1, rows[4][1]), (1001, None), (1002, ""), (1003, "   \n"), (1004, "z" * 300),
             (1005, "z" * 300), (1006, "one"), (1007, words(4000)), (1008, " ".join(["so"] * 80))]
    rows += [(1009, f"{words(30)} {shared[-1]} {words(30)}")] * 2  # a repeated row with a passage of earlier documents
    return rows


def test_removed_words_equal_brute_force(spark):
    rows = corpus(1)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS chunk", "'x' AS ids")
    got = substring_dedup.remove_repeats(df.repartition(5)).drop("kept").collect()
    assert sorted(map(tuple, got), key=repr) == brute_words(rows)


def test_removed_bytes_equal_brute_force(spark):
    rows = corpus(2)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS size", "'x' AS offsets")
    got = suffix_dedup.remove_repeats(df.repartition(5)).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_bytes(rows)


def test_small_chunks_give_the_same_result(spark, monkeypatch):
    """With a chunk for almost every document, all comparisons go through the buckets."""
    from marquee.llm import repeats

    rows = corpus(3)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        words, strings = substring_dedup.remove_repeats(df).drop("kept").collect(), suffix_dedup.remove_repeats(df).drop("kept").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, words), key=repr) == brute_words(rows)
    assert sorted(map(tuple, strings)) == brute_bytes(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    twice = spark.createDataFrame([(7, text), (7, text), (None, text)], "doc_id long, text string")
    assert {r["n_removed"] for r in substring_dedup.remove_repeats(twice).collect()} == {60}
    removed = sorted((r["doc_id"] or -1, r["n_removed"]) for r in suffix_dedup.remove_repeats(twice).collect())
    assert removed == [(-1, 0), (7, len(text)), (7, len(text))]  # a null id counts as the smallest
