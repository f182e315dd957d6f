"""Per-document operators: exact against the tokenizer library, brute force or labels of made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, language, mixing, token_counts, token_table, tokenizer, toxicity, winnowing
from marquee.session import run_dir

ODD = [None, "", " \n", "é", "a<|endoftext|>b", "don't  stop\n\n  now", "日本語 текст", "x" * 3000, "of the " * 3000, "same", "same"]


def frame(spark, texts):
    """The texts as rows with further columns whose names the operators use themselves."""
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS n_tokens", "'x' AS score", "1 AS ids")


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer.tokenizer_file("byte_bpe_50k.json")


def encoded(path, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_table_round_trip(spark, vocabulary):
    path = run_dir(spark, "tokens")
    token_table.write_token_table(frame(spark, ODD).repartition(3), path, vocabulary)
    want = [[*ids, 0] for ids in encoded(vocabulary, ODD)]
    assert [r["ids"] for r in token_table.read_token_table(spark, path).orderBy("doc_id").collect()] == want
    assert token_table.read_token_table(spark, path, [8]).first()["ids"] == want[4]
    index = token_table.token_index(spark, path).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [(r["start"], r["n_tokens"]) for r in index] == list(zip(starts, map(len, want)))
    assert [r["ids_crc32"] for r in index] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


def test_token_counts_equal_the_library(spark, vocabulary):
    got = token_counts.count_tokens(frame(spark, ODD), vocabulary).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == list(map(len, encoded(vocabulary, ODD)))
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in ODD]
    assert [r["over_limit"] for r in got] == [r["n_tokens"] > 1024 for r in got]


def brute_winnow(text):
    """The runs of characters that are hashed, by looking at every position."""
    letters = "".join(text.split())
    return [letters[i:i + winnowing.GRAM] for i in range(len(letters) - winnowing.GRAM + 1)]


def test_fingerprints_keep_a_hash_of_every_window(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "pi"], k=200)) for _ in range(5)]
    rows = winnowing.fingerprint(frame(spark, texts).select("doc_id", "text"), "text", "kept").collect()
    last = (1 << winnowing.POSITION_BITS) - 1
    for row in rows:
        at = sorted(last - (v & last) for v in row["kept"])
        grams = brute_winnow(row["text"])
        assert at[0] < winnowing.WINDOW and at[-1] >= len(grams) - winnowing.WINDOW
        assert max(np.diff(at)) <= winnowing.WINDOW
        by_gram = {}
        for v in row["kept"]:
            assert by_gram.setdefault(grams[last - (v & last)], v >> winnowing.POSITION_BITS) == v >> winnowing.POSITION_BITS


def test_near_copies_of_any_length_are_alike(spark):
    rng = random.Random(5)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))

    sentence = " ".join(letters(6) for _ in range(60))[:405]
    solid = letters(3000)
    texts = [sentence[:395], sentence, solid, "q" + solid, letters(419 - 6) + " ab cd", "a short next text"]
    rows = winnowing.compare_with_edits(frame(spark, texts)).orderBy("doc_id").collect()
    assert len(texts[0]) == 395 and len(texts[1]) == 405
    assert rows[0]["near_next"] > 0.9 and rows[2]["near_next"] > 0.9
    assert min(r["near_edited"] for r in rows[:5]) > 0.4  # the fifth one falls below 400 characters when edited


def test_edited_texts_and_neighbours(spark):
    import hashlib

    got = winnowing.compare_with_edits(frame(spark, ODD).repartition(4)).orderBy("doc_id").collect()
    texts = [t or "" for t in ODD]
    for i, row in enumerate(got):
        k, after = len(texts[i]) // 4, texts[(i + 1) % len(texts)]
        assert row["edited_sha256"] == hashlib.sha256((texts[i][:len(texts[i]) - k] + after[:k]).encode()).hexdigest()
        assert 0 <= row["near_next"] <= 1 and row["n_chars"] == len(texts[i])
    assert got[9]["fingerprint"] == got[10]["fingerprint"] and got[9]["near_next"] == 1


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "ro", "mi", "ta"], "bb": ["sch", "ung", "ein", "er"]}
    make = lambda s: " ".join("".join(rng.choices(s, k=3)) for _ in range(40))
    rows = [(i, make(sounds[k]), k) for i, k in enumerate(["aa", "bb"] * 20)] + [(99, None, "aa"), (98, "12 !", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(df.filter("doc_id < 20"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(df, profiles).collect()}
    assert all(got[i] == k for i, t, k in rows[:40]) and got[99] == got[98] == "und"
    kept = language.keep_identified(df.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang"))), profiles).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(i, k) for i, _, k in rows[:40]]
    assert language.keep_identified(df, {}).count() == 40
    mislabelled = language.keep_identified(df.withColumn("lang", F.lit("xx")), profiles).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in mislabelled) == [(i, k) for i, _, k in rows[:40]]
    assert {r["lang_pred"] for r in language.identify(df, {}).collect()} == {"und"}


def test_toxicity_learns_word_beginnings(spark):
    rng = random.Random(2)
    # Made-up insults: words that begin with "zorg" stand in toxic texts only.
    text = lambda bad: " ".join(rng.choice(["lamp", "river", "stone", "cloud"]) + "abcd"[rng.randrange(4)] for _ in range(30)) + (
        " zorg" + "abcd"[rng.randrange(4)] + " zorgon" if bad else "")
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(df, toxicity.learn_grammar(df.filter("doc_id < 300"))).collect()
    got = {r["doc_id"]: r["predicted"] for r in scores}
    assert all(got[i] == y for i, _, y in rows[300:400]) and got[900] == got[901] == 0
    assert toxicity.score_toxicity(df, toxicity.learn_grammar(df.limit(0))).count() == len(rows)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [" ".join(word() for _ in range(30)) for _ in range(8)]
    filler = lambda: " ".join(word() for _ in range(50))
    edited = items[1][:100] + "X" + items[1][101:]
    docs = [f"{filler()} {items[0]} {filler()}", f"{filler()} {edited.upper()}", filler(), None, "", f"{items[2][:90]} {filler()}"]
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "short")], "item_id long, text string")
    df = frame(spark, docs)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(df, bench).collect()}
    assert found == {(0, 0), (2, 1), (10, 2)}
    assert {r["doc_id"] for r in decontamination.without_passages(df, bench).collect()} == {4, 6, 8}
    assert decontamination.find_passages(df, bench.limit(0)).count() == 0


def test_every_excerpt_of_a_segment_is_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    item = " ".join(word() for _ in range(40))
    filler = lambda: " ".join(word() for _ in range(20))
    docs = [f"{filler()}x{item[at:at + decontamination.SEGMENT]}x{filler()}" for at in range(0, len(item) - decontamination.SEGMENT, 7)]
    far = [f"{filler()} {item[at:at + 40]} {filler()}" for at in range(0, 60, 7)]
    bench = spark.createDataFrame([(None, item)], "item_id long, text string")
    found = decontamination.find_passages(frame(spark, docs + far), bench).collect()
    assert sorted(r["doc_id"] // 2 for r in found) == list(range(len(docs)))
    assert all(r["item_id"] is None and decontamination.SEGMENT <= r["matched_bytes"] < 80 for r in found)
    assert decontamination.without_passages(frame(spark, docs + far), bench).count() == len(far)


def test_short_items_are_found_as_whole_words(spark):
    items = ["Two plus two?", "four", "é", "", "  ", "two plus"]
    docs = ["two PLUS two", "it's two  plus, two!", "twotwo plus two", "fourfour", "a four", "four", None, "", "né", "é", "two plus", "two"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"] // 2, r["item_id"]) for r in decontamination.find_passages(frame(spark, docs), bench).collect()}

    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in (text or "").lower()).split())

    assert found == {(d, i) for d, t in enumerate(docs) for i, x in enumerate(items) if plain(x) and f" {plain(x)} " in f" {plain(t)} "}


def test_domains_may_differ_in_case_only(spark):
    rows = [(i, f"{k} {k}{k}word " * 20, {"x": "en", "y": "EN"}[k]) for i, k in enumerate("xxxy" * 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r["doc_id"], r["domain"]) for r in mixing.mix(df).collect()} == {(i, k) for i, _, k in rows}


def test_repeated_rows_stay_within_the_total(spark):
    docs = frame(spark, ["a"] * 100)
    rates = spark.createDataFrame([(2 * i, [1.0, 1e-4, 0.0, 3.0][i % 4]) for i in range(99)], "doc_id long, rate double")
    kept = mixing.apply_rates(docs, rates)
    times = {r["doc_id"] // 2: r["count"] for r in kept.groupBy("doc_id").count().collect()}
    assert kept.columns == docs.columns and kept.count() <= 100 * (mixing.GROWTH + 1)
    assert set(times) == {i for i in range(100) if i % 4 != 2 or i == 99}
    assert times[3] >= 2.5 * times[0] and times[1] == 1
    even = spark.createDataFrame([(0, 0.5), (2, 1.0)], "doc_id long, rate double")
    assert mixing.apply_rates(docs.filter("doc_id < 4"), even).count() == 3


def test_rates_meet_the_targets(spark):
    rows = [(i, f"{k} {k}word " * 20, k if i % 2 else None) for i, k in enumerate("aaaaaaaabbbc" * 10)] + [(900, None, "a"), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix(df, shares={"a": 1.0, "b": 1.0, "c": 2.0}).collect()
    total = {d: sum(r["n_tokens"] * r["rate"] * r["posteriors"][d] for r in mixed) for d in "abc"}
    everything = sum(r["n_tokens"] for r in mixed)
    assert total == pytest.approx({"a": everything / 4, "b": everything / 4, "c": everything / 2}, rel=1e-3)
    assert len(mixed) == len(rows) and min(r["rate"] for r in mixed) >= 0
    assert mixing.mix(df.limit(0)).count() == 0
