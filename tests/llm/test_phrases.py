"""Phrases against counting every run of words by hand."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import phrases


def brute(rows, minimum, percent, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= minimum}
        best = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            covered = any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                          for q, b in candidates.items())
            if not covered:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1, 3000, phrases.SHARD_BYTES])
def test_phrases_equal_counting_by_hand(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rng = random.Random(7)
    vocabulary = ["Éa", "an", "AN", "the", "of", "x y", "zu", "q\x1c"]
    weights = [1, 5, 2, 8, 4, 1, 1, 1]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, weights, k=60) + ["new", "york", "city"] * (i % 3)
        rows.append((["en", "de", None, "und", ""][i % 5], "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words)))
    rows += [("en", None), ("en", ""), ("fr", " \t\n.. "), ("de", "an an an an an an an")] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS words", "2 AS shard", "'x' AS phrase").repartition(3)
    got = phrases.collocations(docs, minimum=4, percent=80, top=25).collect()
    assert sorted(map(tuple, got)) == brute(rows, 4, 80, 25)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "one two three")], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_an_index_is_searched_in_little_memory():
    """Phrases of one length are dropped before the next, so they take less than 100 bytes a word."""
    ids = np.random.default_rng(3).integers(0, 5000, 300_000).astype(np.int32)
    transform = ids[phrases.sort_suffixes(ids, phrases.LONGEST) - 1]
    hashes = np.arange(1, 5001, dtype=np.uint64)
    tracemalloc.start()
    found = sum(int(p.count.sum()) for p in phrases.extend(transform, hashes))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 4 * 299_000 and most < 100 * len(ids)
