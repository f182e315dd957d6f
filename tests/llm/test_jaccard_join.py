"""The similarity join against all pairs of a small corpus."""

from __future__ import annotations

import random

from marquee.llm import jaccard_join


def brute(rows):
    def grams(text):
        words = (text or "").split()
        return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4)) or (frozenset([tuple(words)]) if words else frozenset())

    sets = {doc: grams(text) for doc, text in rows}
    linked = {a: {b for b in sets if b != a and sets[a] and sets[b] and
                  len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    out = {}
    for a in sets:
        seen, todo = {a}, [a]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out[a] = (min(seen), len(linked[a]))
    return out


def corpus(groups: int, size: int) -> list[tuple[int, str | None]]:
    """Made-up texts in groups of near copies that differ in up to six words, all with one shared passage."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    rows = []
    for g in range(groups):
        base = [word() for _ in range(120)] + passage
        for k in range(size):
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = word()
            rows.append((g * 1000 + k, " ".join(text)))
    return rows + [(90_001, None), (90_002, ""), (90_003, "two words"), (90_004, "two words"), (90_005, rows[0][1])]


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS label", "0 AS bucket")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.join_similar(df.repartition(4)).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    found, there = sum(n for _, n in got.values()), sum(n for _, n in want.values())
    assert all(got[k][1] <= want[k][1] for k in want)
    assert found >= 0.99 * there
    assert sum(got[k][0] == want[k][0] for k in want) >= 0.99 * len(want)


def test_links_and_classes_equal_brute_force(spark):
    check(spark, corpus(30, 6))


def test_a_large_group_is_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 20)
    monkeypatch.setattr(jaccard_join, "SMALL", 8)
    check(spark, corpus(3, 70))


def test_empty_table(spark):
    assert jaccard_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_recall_bound():
    assert jaccard_join.recall() > 0.99
