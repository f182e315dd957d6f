"""The manifest against a hash tree built by hand."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up as (before, after)."""
    nodes, paths = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(x for x, _ in run[:i]), "".join(x for x, _ in run[i + 1:])))
            above.append((sha(*[x for x, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    """Result by (doc_id, leaf) for rows of doc_id, source, lang, n_chars and text."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            steps = path + top
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            node = leaf((*row[:4], "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[4]))) if tampered else leaf(row)
            for left, right in steps:
                node = sha(left, node, right)
            out.append((row[0], leaf(row), subroot, root, sha(*[a + b for a, b in steps]), node, node == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("n", [1, 8, 9, 150])
def test_manifest_equals_a_tree_built_by_hand(spark, tmp_path, n):
    langs = ["en"] * 9 + ["de", None, "", "é", "a1", "a2", "a3", "a4", "a5", "a6"]
    rows = [(i * 3, None if i % 5 == 0 else f"s{i % 3}", langs[i % len(langs)], i, [f"Text Ä {i}", None, "", "all small"][i % 4]) for i in range(n)]
    if n > 100:  # repeated rows, repeated and missing ids
        rows += [rows[3], rows[3], (9, "x", "en", 1, "Other"), (None, None, None, None, None), (None, "s", "en", 2, "No Id")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr(
        "*", "1 AS total", "'x' AS tree", "2 AS digest", "3 AS low").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, manifest.manifest_job(spark, str(tmp_path)).collect()), key=repr)
    assert got == expected(rows)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.verify_edits(docs, F.col("text"), F.lit(True)).collect() == []
