"""Removing byte strings that an earlier document already holds.

Of all suffixes of the corpus only those are compared that can share ``WINDOW`` bytes with another
one.  Sampled suffixes, at least one in each window, are compared by their first ``ANCHOR``
bytes; those without a partner rule out every window around them.  The remaining
suffixes are merged with those that start around the same anchor by their first ``WINDOW`` bytes, and neighbours with equal prefixes
are repeats.  Samples are the smallest hashes of each window, so equal windows have the same samples
wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import repeats, texts
from marquee.session import run_dir

WINDOW = 50
ANCHOR = 20
SPREAD = WINDOW - ANCHOR + 1  # anchors that a window can hold
BLOCK = 4096  # surroundings that are hashed at once
AROUND = WINDOW + SPREAD - 1  # bytes of all windows that hold an anchor


def _left(chunk: repeats.Chunk) -> np.ndarray:
    """Bytes from each position to the end of its document."""
    return np.repeat(chunk.offsets[1:], np.diff(chunk.offsets)) - np.arange(len(chunk.raw))


def _ranks(chunk: repeats.Chunk) -> np.ndarray:
    """The place of each document in the order of ids; equal ids have equal ranks."""
    return np.searchsorted(chunk.ids, chunk.ids)


def _anchors(chunk: repeats.Chunk, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions, the hashes of the ``ANCHOR`` bytes from every position on, and the smallest one in each window."""
    grams = texts.window_hashes(chunk.raw.astype(np.uint64), ANCHOR)
    smallest = texts.sliding(grams, SPREAD, np.minimum)
    smallest[left[:len(smallest)] < WINDOW] = 0  # windows that would reach into the next document
    padded = np.concatenate([np.zeros(SPREAD - 1, np.uint64), smallest, np.zeros(SPREAD - 1, np.uint64)])
    at = np.flatnonzero(texts.sliding(padded, SPREAD, np.maximum)[:len(grams)] == grams)
    return at, grams, smallest


@dataclass
class Repeated:
    """What is known of a chunk once its anchors have been compared."""

    left: np.ndarray      # bytes from each position to the end of its document
    grams: np.ndarray     # hashes of the ``ANCHOR`` bytes from each position on
    smallest: np.ndarray  # the smallest of them in each window
    at: np.ndarray        # repeated anchors of texts that no smaller id has as well
    older: np.ndarray     # texts that a smaller id has as well; their windows would only repeat the ones of that id


def _repeated(chunk: repeats.Chunk, answer: tuple) -> Repeated:
    left = _left(chunk)
    at, grams, smallest = _anchors(chunk, left)
    own, n = chunk.text_hashes(), len(at)
    found, earlier = repeats.lookup(np.concatenate([grams[at], own]), answer)
    rank = _ranks(chunk)
    older = earlier[n:] | (repeats.local_repeats(own, rank)[1] < rank)  # rows of one id share a chunk
    again = found[:n] | repeats.local_repeats(grams[at], at)[0]
    return Repeated(left, grams, smallest, at[again & ~older[chunk.owner()[at]]], older)


def _windows(chunk: repeats.Chunk, known: Repeated) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows that hold a repeated anchor."""
    marked, grams = np.zeros(len(chunk.raw), bool), known.grams
    marked[known.at] = True
    start = np.flatnonzero(repeats.near(marked, SPREAD - 1) & (known.left >= WINDOW) & ~known.older[chunk.owner()])
    # An equal window has the same smallest anchor, so that very one must be repeated.
    start = start[np.isin(known.smallest[start], np.unique(grams[known.at]))]
    # Three anchors side by side, the last two overlapping, hold all bytes of a window.
    whole = grams[start] * texts.MIX + grams[start + ANCHOR]
    return start, texts.mix64(texts.mix64(whole) * texts.MIX + grams[start + WINDOW - ANCHOR])


def _surroundings(chunk: repeats.Chunk, known: Repeated) -> tuple[np.ndarray, np.ndarray]:
    """The distinct surroundings of repeated anchors as rows of bytes, and the row of each anchor.

    A row has the anchor's hash, the bytes of all windows that hold the anchor, and how many
    of them before and from the anchor belong to its document.
    """
    at, reach = known.at, SPREAD - 1
    before = np.minimum(at - chunk.offsets[:-1][chunk.owner()[at]], reach)
    after = np.minimum(known.left[at], WINDOW)
    rows = np.zeros((len(at), 8 + AROUND + 2), np.uint8)
    rows[:, :8] = known.grams[at].byteswap().view(np.uint8).reshape(-1, 8)
    padded = np.concatenate([np.zeros(reach, np.uint8), chunk.raw, np.zeros(WINDOW, np.uint8)])
    rows[:, 8:-2] = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at]
    place = np.arange(AROUND) - reach
    rows[:, 8:-2][(place < -before[:, None]) | (place >= after[:, None])] = 0
    rows[:, -2], rows[:, -1] = before, after
    distinct, which = np.unique(rows.view(f"V{rows.shape[1]}")[:, 0], return_inverse=True)
    return distinct.view(np.uint8).reshape(-1, rows.shape[1]), which


def _anchor_hashes(chunk: repeats.Chunk, _: list) -> np.ndarray:
    at, grams, _ = _anchors(chunk, _left(chunk))
    return np.concatenate([grams[at], chunk.text_hashes()])


def _held_earlier(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each surrounding and each window in it, whether an ``owner`` with a smaller number has the window as well."""
    earlier = np.zeros((len(rows), SPREAD), bool)
    hashes = np.empty((SPREAD, len(rows)), np.uint64)
    for a in range(0, len(rows), BLOCK):
        part = rows[a:a + BLOCK, :AROUND]
        found = texts.window_hashes(part.reshape(-1).astype(np.uint64), WINDOW)
        hashes[:, a:a + len(part)] = found[np.arange(SPREAD)[:, None] + AROUND * np.arange(len(part))]
    for j in range(SPREAD):
        at = np.flatnonzero((rows[:, -2] >= SPREAD - 1 - j) & (rows[:, -1] >= ANCHOR + j))
        _, first, group = np.unique(hashes[j, at], return_index=True, return_inverse=True)
        earlier[at, j] = owner[at[first]][group] < owner[at]
    return earlier


def _compare_surroundings(chunks: DataFrame) -> DataFrame:
    """Add column ``windows`` to ``chunks``: which windows around repeated anchors an earlier chunk has as well.

    The bytes around an anchor are sent once for all windows that hold it, a third of what a hash for each window takes.
    """
    spark = chunks.sparkSession
    buckets = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // (repeats.BUCKET_BYTES // 4)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk, (anchors,) in repeats.unpacked(batches):
            rows, _ = _surroundings(chunk, _repeated(chunk, anchors))
            high = np.ascontiguousarray(rows[:, :4]).view(">u4")[:, 0].astype(np.int64)
            bucket = high * buckets >> 32  # rows are sorted by hash, so those of a bucket lie side by side
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = [pa.compress(rows[a:b, 8:].tobytes(), "zstd", asbytes=True) for a, b in zip(cuts, [*cuts[1:], len(rows)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts]), pa.array([number] * len(cuts), pa.int64()),
                 pa.array(np.diff([*cuts, len(rows)])), pa.array(parts, pa.binary())], ["bucket", "chunk", "n", "rows"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        n = table.column("n").to_numpy()
        rows = b"".join(pa.decompress(part.as_buffer(), int(k) * (AROUND + 2), "zstd", asbytes=True) for part, k in zip(table.column("rows"), n))
        earlier = _held_earlier(np.frombuffer(rows, np.uint8).reshape(-1, AROUND + 2), np.repeat(np.arange(len(n)), n))
        ends = np.cumsum([0, *n])
        return pa.table({"bucket": table.column("bucket"), "chunk": table.column("chunk"), "n": table.column("n"), "earlier": pa.array(
            [np.packbits(earlier[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    kind, path = "bucket bigint, chunk bigint, n bigint, earlier binary", run_dir(spark, "answers")
    sent = chunks.mapInArrow(send, "bucket bigint, chunk bigint, n bigint, rows binary")
    sent.groupBy("bucket").applyInArrow(compare, kind).write.parquet(path)
    answers = spark.read.schema(kind).parquet(path).groupBy("chunk").agg(
        F.collect_list(F.struct("bucket", (F.col("n") * SPREAD).alias("n"), F.col("earlier").alias("found"), "earlier")).alias("windows"))
    return chunks.join(answers, "chunk", "left")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` for each row of ``docs``.

    A byte goes if a string of ``WINDOW`` bytes over it also starts in a document with a smaller id; the
    first document keeps it, and repeats within one document stay.  ``n_spans`` counts the removed
    stretches, ``kept`` (binary, as a cut may fall inside a character) joins what is left.
    Null texts count as empty; rows of one id don't remove anything from each other.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk, (anchors, windows) in repeats.unpacked(batches):
            n, owner = np.diff(chunk.offsets), chunk.owner()
            known = _repeated(chunk, anchors)
            start, hashes = _windows(chunk, known)
            by = _ranks(chunk)[owner[start]]
            again = np.zeros(len(chunk.raw) + 1, bool)
            again[start[repeats.local_repeats(hashes, by)[1] < by]] = True
            held, which = windows[1].reshape(-1, SPREAD), _surroundings(chunk, known)[1]
            for j in range(SPREAD):
                again[known.at[held[which, j]] + j - (SPREAD - 1)] = True
            whole = known.older & (n >= WINDOW)
            gone = repeats.covered(np.flatnonzero(again), WINDOW, len(chunk.raw)) | whole[owner]
            first = gone.copy()
            first[1:] &= ~gone[:-1] | (owner[1:] != owner[:-1])
            left = chunk.raw[~gone]
            cuts = np.concatenate([[0], np.cumsum(~gone)])[chunk.offsets]
            kept = [left[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            ids = pa.array(chunk.ids, pa.int64(), mask=chunk.ids == np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n), pa.array(np.bincount(owner[gone], minlength=len(n)).astype(np.int64)),
                 pa.array(np.bincount(owner[first], minlength=len(n)).astype(np.int64)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    chunks = repeats.ask(repeats.pack(docs), _anchor_hashes, "anchors")
    return _compare_surroundings(chunks).mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def suffix_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings of 50 bytes that earlier documents of the whole table hold."""
    return remove_repeats(texts.documents(spark, base_dir)).drop("kept")
