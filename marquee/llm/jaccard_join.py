"""Similarity join of documents on their word 5-grams, by chosen paths.

Two texts are linked if the Jaccard similarity of their sets of 5-grams is ``THRESHOLD`` or more.
In each run every set follows a path: at each level it samples one of its tokens by a
hash that all sets share, so two sets make the same choice with a probability equal to their
similarity.  Sets on the same path stay in one bucket; buckets that are small enough are compared
by brute force, larger ones split on the next token.  ``RUNS`` independent runs bring the chance of
finding a pair to ``recall()``.  Groups of near copies never split, so buckets that are still
large at the last level are compared in tiles, spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import run_dir

SHINGLE = 5
THRESHOLD = 0.8
RUNS, LEVELS = 9, 3
SMALL = 64          # sets that a bucket may hold without being split further
TILE = 512          # sets on each side of a tile of a bucket that can't be split
ROWS_TOGETHER = 2000  # about so many small-bucket members make one call


def recall(similarity: float = THRESHOLD, runs: int = RUNS, levels: int = LEVELS) -> float:
    """Chance that a pair of this similarity meets in a bucket, if every bucket on its way is split."""
    return 1 - (1 - similarity ** levels) ** runs


def shingles(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct 5-gram hashes of each text; a text of one to four words has one, of all its words."""
    starts, ends, first = texts.word_bounds(raw, offsets)
    words = texts.word_hashes(raw, starts, ends)
    grams = texts.window_hashes(words, SHINGLE)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        whole = grams[a:b - SHINGLE + 1] if b - a >= SHINGLE else texts.window_hashes(words[a:b], b - a) if b > a else grams[:0]
        out.append(np.unique(whole))
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` and two digests of its set, and the token chosen in each run at each level."""
    seeds = texts.mix64(np.arange(1, RUNS * LEVELS + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in texts.slices(whole)):
            ids, sets = batch.column(0), shingles(*texts.string_buffers(batch.column(1)))
            kept = np.flatnonzero([len(s) > 0 for s in sets])
            if not len(kept):
                continue
            size = np.array([len(sets[i]) for i in kept])
            tokens, cuts = np.concatenate([sets[i] for i in kept]), np.cumsum(size) - size
            chosen = np.stack([np.minimum.reduceat((tokens ^ seed) * texts.MIX, cuts) for seed in seeds], 1)
            digest = [np.add.reduceat(texts.mix64(tokens + np.uint64(i)), cuts).view(np.int64) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(kept)), pa.array(size, pa.int64()), *map(pa.array, digest),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * len(seeds)),
                                          pa.array(chosen.ravel().view(np.int64)))],
                ["doc_id", "size", "digest", "digest2", "chosen"])

    return texts.id_and_text(docs).filter("doc_id IS NOT NULL").mapInArrow(
        sketch, "doc_id bigint, size bigint, digest bigint, digest2 bigint, chosen array<bigint>")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``bucket`` and its number of sets ``n``, for buckets of two sets and more.

    Runs often end in buckets with the same members; only one of these is kept.
    """
    rows = sets.select("doc_id", "chosen", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run"))
    open_ = rows.select("doc_id", F.slice("chosen", F.col("run") * LEVELS + 1, LEVELS).alias("path"), F.col("run").cast("bigint").alias("bucket"))
    done = []
    for level in range(LEVELS):
        open_ = open_.withColumn("bucket", F.xxhash64("bucket", F.col("path")[level]))
        sizes = open_.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"))
        split = stored(open_.join(sizes.filter("n > 1"), "bucket"), "buckets")
        done.append(split if level == LEVELS - 1 else split.filter(F.col("n") <= SMALL))
        open_ = split.filter(F.col("n") > SMALL).select("doc_id", "path", "bucket")
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    found = stored(found.select("doc_id", "bucket", "n", "members"), "buckets")
    one = found.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    return found.join(one, "bucket", "left_semi").select("doc_id", "bucket", "n")


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a symmetric matrix; the diagonal is False."""
    n, size = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        common[1] = common[0][::-1]
    else:
        tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), size)
        several = count > 1
        column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((n, n), np.float32)
        width = 4096
        for low in range(0, int(several.sum()), width):
            a, b = np.searchsorted(column, [low, low + width])
            block = np.zeros((n, width), np.float32)
            block[row[a:b], column[a:b] - low] = 1
            common += block @ block.T
    found = common >= THRESHOLD * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(found, False)
    return found


def components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label, len(linked)).min(1))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def compare(docs: DataFrame, members: DataFrame) -> DataFrame:
    """For every bucket or tile, its linked documents: ``doc_id``, ``texts`` and ``docs`` linked to it, and ``root``.

    A pair that shares several buckets is counted in the first one only.  ``root`` is the
    smallest document that it is connected to within the bucket.
    """
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), tiles).cast("int")
    together = max(1, members.count() // ROWS_TOGETHER)
    pair: Column = F.transform(F.sequence(F.lit(0), tiles - 1), lambda i: F.struct(
        F.col("bucket").alias("bucket"), F.least(own, i).alias("a"), F.greatest(own, i).alias("b"), own.alias("own"),
        F.when(F.col("n") <= TILE, F.pmod("bucket", F.lit(together))).otherwise(
            F.xxhash64("bucket", F.least(own, i), F.greatest(own, i))).alias("call")))
    places = members.groupBy("doc_id").agg(F.array_sort(F.collect_set("bucket")).alias("buckets"),
                                           F.flatten(F.collect_list(pair)).alias("places"), F.first("copies").alias("copies"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in texts.slices(whole)):
            sets = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in shingles(*texts.string_buffers(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]],
                                             ["doc_id", "tokens", "buckets", "places", "copies"])

    # The sets of the few documents that share a bucket are cut again rather than stored for all.
    one = texts.id_and_text(docs).join(places, "doc_id").select("doc_id", "text", "buckets", "places", "copies")
    kind = places.schema
    sets = one.mapInArrow(cut, f"doc_id bigint, tokens binary, buckets array<bigint>, places {kind['places'].dataType.simpleString()}, copies bigint")
    rows = sets.select("doc_id", "tokens", "buckets", "copies", F.explode("places").alias("place")).select(
        "doc_id", "tokens", "buckets", "copies", "place.*")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("a", "ascending"), ("b", "ascending"), ("doc_id", "ascending")])
        ids, bucket, a, b, own, copies = (table.column(c).to_numpy() for c in ("doc_id", "bucket", "a", "b", "own", "copies"))
        tokens, paths = table.column("tokens"), table.column("buckets")
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0), [True]]))
        out = []
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if high - low < 2:
                continue
            part = slice(low, high)
            # Repeated rows of one id are one document.
            keep = np.flatnonzero(np.diff(ids[part], prepend=ids[low] - 1)) + low
            linked = similar([np.unique(np.frombuffer(tokens[i].as_buffer(), np.uint32)) for i in keep.tolist()])
            if a[low] != b[low]:
                linked &= own[keep][:, None] != own[keep]
            if not linked.any():
                continue
            root = components(linked)
            x, y = np.nonzero(linked)
            seen = [set(paths[int(i)].as_py()) for i in keep]
            first = np.array([min(seen[i] & seen[j]) == bucket[low] for i, j in zip(x.tolist(), y.tolist())]) \
                if max(map(len, seen)) > 1 else np.ones(len(x), bool)
            texts_, docs_ = np.bincount(x[first], minlength=len(keep)), np.bincount(x[first], copies[keep][y[first]], len(keep))
            some = linked.any(1)
            out.append((ids[keep][some], texts_[some], docs_[some].astype(np.int64), ids[keep][root][some]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["doc_id", "texts", "docs", "root"], map(pa.array, columns))))

    return rows.groupBy("call").applyInArrow(link, "doc_id bigint, texts bigint, docs bigint, root bigint")


def connected(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``, the smallest id of its connected component, from edges ``doc_id`` to ``root``."""
    both = stored(edges.select("doc_id", "root").union(edges.select("root", "doc_id")).distinct(), "edges")
    labels = both.groupBy("doc_id").agg(F.least("doc_id", F.min("root")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        of = labels.select(F.col("doc_id").alias("root"), F.col("label").alias("via"))
        near = both.join(of, "root").groupBy("doc_id").agg(F.min("via").alias("near"))
        jump = of.select(F.col("root").alias("label"), F.col("via").alias("far"))
        step = labels.join(near, "doc_id").join(jump, "label").select(
            "doc_id", F.least("label", "near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved"))
        step = stored(step, "labels")
        labels = step.select("doc_id", "label")
        if step.filter("moved").isEmpty():
            return labels


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``n_linked_texts`` and ``n_copies``, one row for each id.

    ``n_links`` counts the other documents whose similarity reaches the threshold, ``n_linked_texts``
    their different sets of 5-grams, apart from its own, and ``n_copies`` the documents with its own.
    ``class_id`` is the smallest id of all documents that links connect it to.  Texts without
    words have no links and a class of their own; null ids are left out; rows of one id count as one document.
    """
    docs = texts.id_and_text(docs).filter("doc_id IS NOT NULL")
    sets = stored(sketches(docs), "sketches").dropDuplicates(["doc_id"])
    same = sets.groupBy("size", "digest", "digest2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = sets.join(same, ["size", "digest", "digest2"])
    firsts = stored(firsts.select("doc_id", "first", "copies", F.when(F.col("doc_id") == F.col("first"), F.col("chosen")).alias("chosen")), "sets")
    distinct = firsts.filter("chosen IS NOT NULL")
    members = stored(buckets(distinct).join(distinct.select("doc_id", "copies"), "doc_id"), "members")
    found = stored(compare(docs, members), "links")
    links = found.groupBy("doc_id").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    links = links.join(connected(found), "doc_id").withColumnRenamed("doc_id", "first")
    classes = firsts.select("doc_id", "first", "copies").join(links, "first", "left")
    return docs.select("doc_id").distinct().join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("label", "first", "doc_id").alias("class_id"),
        (F.coalesce("docs", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"), F.coalesce("copies", F.lit(1)).alias("n_copies"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, without those that are near copies of another one.

    The document with the smallest id of each class stays, once.  Rows with a null id stay unless they are
    the same text.
    """
    others = join_similar(docs).filter("doc_id <> class_id").select("doc_id")
    rows = docs.join(others, "doc_id", "left_anti").withColumn("_text", F.when(F.col("doc_id").isNull(), F.col("text")))
    return rows.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def jaccard_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of near copies in the whole document table."""
    return join_similar(texts.documents(spark, base_dir))
