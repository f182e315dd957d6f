"""Phrases whose words occur together far more often than their parts explain.

The texts of each language are cut into shards, and each shard is stored once as an FM-index over word ids: its
Burrows-Wheeler transform and its vocabulary.  As phrases have a few words only, suffixes are sorted no further than
that.  All phrases of a shard are found by extending intervals of the index, first those of single words, then those
with one more word to the left; the interval that a longer phrase lies in belongs to its first words, so
both extensions are known.  Counts are summed over the shards by a hash of each phrase, and only
phrases that reach the minimum are spelled out.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import run_dir

LONGEST = 4                # words in a phrase
SHARD_BYTES = 8 << 20      # text in a shard; a longer text makes a shard of its own
HELD_BYTES = 64 << 20      # text of unfinished shards that a task holds at once
SENT_PHRASES = 1 << 19     # phrases, about, that a task hands over at once
BUCKET_WORDS = 1 << 20     # words of the corpus for which there is one bucket of hashes
SHARD = "shard bigint, lang string, words bigint, vocabulary binary, n bigint, transform binary"
# What ends a piece becomes a line feed, a tab becomes a space, A to Z lower case.
FOLDED = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def sort_suffixes(ids: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``ids`` in the order of the ``depth`` values from each on, as if the end were followed by the start."""
    rank, known = ids, 1
    while known < depth:
        step = min(known, depth - known)  # overlapping halves order the same values
        pair = rank.astype(np.int64) * (int(rank.max()) + 1) + np.roll(rank, -step)
        known += step
        if known < depth:
            rank = np.unique(pair, return_inverse=True)[1]
        else:
            rank = pair
    return np.argsort(rank, kind="stable")


def index_shard(folded: bytes) -> tuple[list[bytes], np.ndarray]:
    """Vocabulary and Burrows-Wheeler transform of a folded text; id 0 stands between pieces, id i for word i - 1."""
    words = pc.split_pattern(pa.array([folded.replace(b"\n", b" \n ")], pa.large_binary()), " ").flatten().dictionary_encode()
    vocabulary, ids = words.dictionary.to_pylist(), words.indices.to_numpy()
    new, kept = np.zeros(len(vocabulary), np.int32), []
    for i, word in enumerate(vocabulary):
        if word == b"":
            new[i] = -1
        elif word != b"\n":
            kept.append(word)
            new[i] = len(kept)
    ids = new[ids]
    ids = np.concatenate([[0], ids[ids >= 0]]).astype(np.int32)
    ids = ids[(ids > 0) | (np.roll(ids, 1) > 0)] if len(kept) else ids[:1]
    if ids[0] > 0 and ids[-1] > 0:  # the end is followed by the start, which must not make a phrase
        ids = np.concatenate([[0], ids]).astype(np.int32)
    return kept, ids[sort_suffixes(ids, LONGEST) - 1]


@dataclass
class Phrases:
    """Distinct phrases of one length: first word, the phrase without it, the count, a hash."""

    first: np.ndarray
    rest: np.ndarray
    count: np.ndarray
    hashes: np.ndarray


def extend(transform: np.ndarray, word_hashes: np.ndarray) -> Iterator[Phrases]:
    """All phrases of 1, 2, ... ``LONGEST`` words of an index, by extending their intervals to the left.

    ``word_hashes`` has one hash for each id.  Row i of the index is the suffix that follows word ``transform[i]``.
    """
    size = len(transform)
    leads = np.empty(size, np.int32)  # where the suffix stands that has one word more to the left
    leads[np.argsort(transform, kind="stable")] = np.arange(size)
    first = np.repeat(np.arange(len(word_hashes), dtype=np.int32), np.bincount(transform, minlength=len(word_hashes)))
    label = first - 1  # the interval that each row lies in; none for suffixes that start between pieces
    yield Phrases(np.arange(1, len(word_hashes)), np.zeros(0, np.int32), np.bincount(transform, minlength=len(word_hashes))[1:].astype(np.int32),
                  word_hashes[1:])
    hashes = word_hashes[1:]
    for _ in range(LONGEST - 1):
        inside = (label >= 0) & (transform > 0)
        rest = np.full(size, -1, np.int32)
        rest[leads[inside]] = label[inside]
        begins = rest >= 0
        begins[1:] &= (rest[1:] != rest[:-1]) | (first[1:] != first[:-1])
        label = np.where(rest >= 0, np.cumsum(begins, dtype=np.int32) - 1, -1)
        at = np.flatnonzero(begins)
        hashes = texts.mix64(word_hashes[first[at]] * texts.MIX + hashes[rest[at]])
        yield Phrases(first[at], rest[at], np.bincount(label[label >= 0], minlength=len(at)).astype(np.int32), hashes)


def store_shards(docs: DataFrame) -> DataFrame:
    """Index the texts of each language shard by shard and return the stored shards.

    Null texts are empty, a null language is ``und``.  Shards hold whole texts as they come, so nothing is shuffled.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, defaultdict(list), defaultdict(int)

        def row(lang: str) -> pa.RecordBatch:
            nonlocal number
            vocabulary, transform = index_shard(b"\n".join(parts.pop(lang)))
            size.pop(lang)
            number += 1
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([number], pa.int64()), "lang": [lang], "words": pa.array([int((transform > 0).sum())], pa.int64()),
                "vocabulary": pa.array([b"\n".join(vocabulary)], pa.binary()), "n": pa.array([len(transform)], pa.int64()),
                "transform": pa.array([pa.compress(transform.tobytes(), "zstd", asbytes=True)], pa.binary())})

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py().encode().translate(FOLDED)
                parts[lang].append(text)
                size[lang] += len(text)
                if size[lang] >= SHARD_BYTES:
                    yield row(lang)
                if sum(size.values()) >= HELD_BYTES:
                    yield row(max(size, key=size.get))
        for lang in list(parts):
            yield row(lang)

    path = run_dir(docs.sparkSession, "phrase-shards")
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows.mapInArrow(shards, SHARD).write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(SHARD).parquet(path)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes], Iterator[Phrases]]]:
    """Each stored shard with its vocabulary and its phrases, which are found length by length as they are asked for."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            words = row["vocabulary"].split(b"\n") if row["vocabulary"] else []
            transform = np.frombuffer(pa.decompress(row["transform"], 4 * row["n"], "zstd"), np.int32)
            key = row["lang"].encode()[:64]
            digests = b"".join([hashlib.blake2b(w, digest_size=8, key=key).digest() for w in [b"", *words]])
            yield row, words, extend(transform, np.frombuffer(digests, np.uint64))


def _by_byte(values: np.ndarray, a: int, b: int) -> bytes:
    """Values a to b byte by byte from the highest: sorted hashes and small counts leave long runs, which the shuffle compresses."""
    return values[a:b].byteswap().view(np.uint8).reshape(b - a, values.itemsize).T.tobytes()


def _from_bytes(parts: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    return [np.frombuffer(p.as_buffer(), np.uint8).reshape(width, -1).T.copy().view(kind)[:, 0].byteswap() for p in parts]


def frequent_phrases(shards: DataFrame, minimum: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``f`` of every phrase that occurs at least ``minimum`` times.

    Buckets sum the counts of all shards by 64-bit hashes.  Of the shards that hold a frequent phrase one is told its
    total and spells it out, a different one in every bucket, so each phrase is written once.
    """
    spark = shards.sparkSession
    buckets = 1 + (shards.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS
    starts = np.array([-(-(b << 32) // buckets) << 32 for b in range(buckets)], np.uint64)  # lowest hash of each bucket

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, phrases in _opened(batches):
            # Only hashes and counts are kept of each length.
            hashes, counts = map(np.concatenate, zip(*((p.hashes, p.count) for p in phrases)))
            order = np.argsort(hashes, kind="stable")
            hashes, counts = hashes[order], counts[order].astype(np.uint32)
            del order
            # Buckets are ranges of the hash, so the sorted hashes of one lie side by side.
            cuts = np.searchsorted(hashes, starts)
            filled = np.flatnonzero(np.diff(cuts, append=len(hashes)))
            spans = list(zip(filled, cuts[filled], [*cuts[filled][1:], len(hashes)]))
            step = 1 + len(spans) * SENT_PHRASES // max(1, len(hashes))
            for some in (spans[i:i + step] for i in range(0, len(spans), step)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in some], pa.int64()), pa.array([row["shard"]] * len(some), pa.int64()),
                     pa.array([_by_byte(hashes, a, b) for _, a, b in some], pa.binary()),
                     pa.array([_by_byte(counts, a, b) for _, a, b in some], pa.binary())], ["bucket", "shard", "hashes", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        numbers = table.column("bucket").to_numpy() + table.column("shard").to_numpy() * (1 << 20)
        table = table.take(np.argsort(texts.mix64(numbers.astype(np.uint64))))
        parts = _from_bytes(table.column("hashes"), np.uint64)
        ends = np.cumsum([0, *map(len, parts)])
        _, first, group = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.bincount(group, np.concatenate(_from_bytes(table.column("counts"), np.uint32))).astype(np.int64)
        told = np.zeros(ends[-1], np.int64)
        told[first] = np.where(totals >= minimum, totals, 0)
        told = [told[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({"bucket": table.column("bucket"), "shard": table.column("shard"), "n": pa.array(np.diff(ends)),
                         "named": pa.array([np.packbits(t > 0).tobytes() for t in told], pa.binary()),
                         "totals": pa.array([t[t > 0].tobytes() for t in told], pa.binary())})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, phrases in _opened(batches):
            phrases = list(phrases)
            order = np.argsort(np.concatenate([p.hashes for p in phrases]), kind="stable")
            answers = sorted(row["answers"] or [], key=lambda a: a["bucket"])
            named = np.concatenate([np.unpackbits(np.frombuffer(a["named"], np.uint8), count=a["n"]) for a in answers] or [np.zeros(0, bool)])
            told = np.zeros(len(order), np.int64)
            told[order[named > 0]] = np.frombuffer(b"".join([a["totals"] for a in answers]), np.int64)
            words, begin = pa.array([b"", *words], pa.binary()).cast(pa.string()), 0
            for size, found in enumerate(phrases, 1):
                total = told[begin:begin + len(found.count)]
                begin += len(found.count)
                at, parts = np.flatnonzero(total), []
                total = total[at]
                for shorter in reversed(phrases[:size]):
                    parts.append(words.take(pa.array(shorter.first[at])))
                    at = shorter.rest[at] if len(shorter.rest) else at
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * len(total), pa.string()), pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0],
                     pa.array([size] * len(total), pa.int32()), pa.array(total)], ["lang", "phrase", "size", "f"])

    kind = "bucket bigint, shard bigint, n bigint, named binary, totals binary"
    path = run_dir(spark, "phrase-totals")
    sent = shards.mapInArrow(send, "bucket bigint, shard bigint, hashes binary, counts binary")
    sent.groupBy("bucket").applyInArrow(add_up, kind).write.parquet(path)
    answers = spark.read.schema(kind).parquet(path).groupBy("shard").agg(
        F.collect_list(F.struct("bucket", "n", "named", "totals")).alias("answers"))
    kind, path = "lang string, phrase string, size int, f bigint", run_dir(spark, "phrases")
    shards.join(answers, "shard", "left").mapInArrow(name, kind).write.parquet(path)
    return spark.read.schema(kind).parquet(path)


def _part(start: Column | int, length: Column | int) -> Column:
    """``length`` words of column ``phrase`` from word ``start`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_phrases(found: DataFrame) -> DataFrame:
    """Phrases of several words with their count ``a``, ``l`` and ``r`` of their weakest cut, and ``score``.

    Cutting a phrase in two gives the counts l and r of both parts and the score 2,000,000 * a / (l + r), rounded
    down; the lowest one counts, ties go to the shortest first part.
    """
    counts = found.select("lang", F.col("phrase").alias("part"), "f")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = found.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), cut.alias("k"))
    cuts = cuts.withColumn("first", _part(F.lit(1), F.col("k"))).withColumn("last", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    cuts = cuts.join(counts.withColumnsRenamed({"part": "first", "f": "l"}), ["lang", "first"])
    cuts = cuts.join(counts.withColumnsRenamed({"part": "last", "f": "r"}), ["lang", "last"])
    cuts = cuts.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "size")).alias("c"))
    return weakest.select("lang", "phrase", "c.size", "c.a", "c.l", "c.r", "c.score")


def without_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that stand in a longer one which occurs at least ``percent`` % as often."""
    places = F.expr("""flatten(transform(sequence(2, size - 1), n ->
                       transform(sequence(1, size - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    covers = scored.filter("size > 2").select("lang", F.explode(places).alias("phrase"), "a")
    covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left")
    return kept.filter(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, minimum: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that occur at least ``minimum`` times.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line breaks; words are what stands between blanks.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``, the best first; ties go to the more frequent phrase, then to the first in byte order.
    Repeated rows count each time.  Tables without texts or without frequent phrases give no rows.
    """
    shards = store_shards(docs)
    words = shards.groupBy("lang").agg(F.sum("words").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = without_fragments(score_phrases(frequent_phrases(shards, minimum)), percent)
    kept = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return kept.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the whole document table."""
    return collocations(texts.documents(spark, base_dir))
