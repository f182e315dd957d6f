"""Finding passages that occur more than once in a corpus, exactly and without all pairs.

Documents are packed, in ascending id order, into chunks of a few MB that are
stored once in the session's shared folder.  To ask which hashes of a chunk also occur
elsewhere, every chunk sends its distinct hashes to buckets by hash value, a bucket
compares what it gets, and each chunk gets back two bits for every hash: whether any other chunk
has it, and whether an earlier one does.  A passage that a third of all documents share thus reaches its bucket once for each chunk.
Both kinds of duplicate removal ask twice: first with sparse anchors, then with the
full-length windows around anchors that were found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import run_dir

CHUNK_BYTES = 4 << 20    # text in a chunk; a longer text makes a chunk of its own
BUCKET_BYTES = 8 << 20   # text for which there is one bucket of hashes
CHUNK = "chunk bigint, size bigint, ids binary, offsets binary, text binary"


@dataclass
class Chunk:
    """Documents of a chunk: their ids, the offsets of their texts (one more than ids), and all bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    raw: np.ndarray

    def owner(self) -> np.ndarray:
        """The document that each byte belongs to."""
        return np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))

    def text_hashes(self) -> np.ndarray:
        """One hash for each whole text."""
        digests = [hashlib.blake2b(self.raw[a:b].tobytes(), digest_size=8, key=b"text").digest()
                   for a, b in zip(self.offsets[:-1], self.offsets[1:])]
        return np.frombuffer(b"".join(digests), np.uint64)


def pack(docs: DataFrame) -> DataFrame:
    """Store ``docs`` as chunks and return them; all rows of one id share a chunk."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, parts, ends, size = TaskContext.get().partitionId() << 32, [], [], [0], 0

        def row() -> pa.RecordBatch:
            raw = b"".join(parts)
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([number], pa.int64()), "size": pa.array([len(raw)], pa.int64()),
                "ids": [np.array(ids, np.int64).tobytes()], "offsets": [np.array(ends, np.int64).tobytes()],
                "text": [pa.compress(raw, "zstd", asbytes=True)]})

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, text = doc.as_py(), text.as_py().encode()
                doc = np.iinfo(np.int64).min if doc is None else doc
                if ids and size + len(text) > CHUNK_BYTES and ids[-1] != doc:
                    yield row()
                    number, ids, parts, ends, size = number + 1, [], [], [0], 0
                ids.append(doc)
                parts.append(text)
                size += len(text)
                ends.append(size)
        if ids:
            yield row()

    path = run_dir(docs.sparkSession, "chunks")
    ordered = texts.id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, CHUNK).write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(CHUNK).parquet(path)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Chunk, list[tuple[np.ndarray, np.ndarray]]]]:
    """Number and content of each chunk, and the answers it got, to be read with ``lookup``."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, size, ids, offsets, text, *answers = (batch.column(j)[i] for j in range(batch.num_columns))
            raw = np.frombuffer(pa.decompress(text.as_buffer(), size.as_py(), "zstd"), np.uint8)
            got = []
            for answer in answers:
                parts = sorted(answer.as_py() or [], key=lambda p: p["bucket"])
                got.append(tuple(np.concatenate([np.unpackbits(np.frombuffer(p[k], np.uint8), count=p["n"]) for p in parts]
                                                or [np.zeros(0, np.uint8)]).astype(bool) for k in ("found", "earlier")))
            yield number.as_py(), Chunk(np.frombuffer(ids.as_py(), np.int64), np.frombuffer(offsets.as_py(), np.int64), raw), got


def lookup(values: np.ndarray, answer: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each hash that was asked for, whether another chunk has it, and whether an earlier one does.

    ``values`` must be all hashes of the question, in any order: the answer has no hashes of its own.
    """
    _, group = np.unique(values, return_inverse=True)
    return answer[0][group], answer[1][group]


def ask(chunks: DataFrame, hashes_of: Callable[[Chunk, list], np.ndarray], answer: str) -> DataFrame:
    """Add column ``answer`` to ``chunks``: which hashes of each chunk other chunks have as well."""
    spark = chunks.sparkSession
    buckets = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk, got in unpacked(batches):
            hashes = np.unique(hashes_of(chunk, got))
            # Buckets are ranges of the hash, so the sorted hashes of one lie side by side.
            bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            # Byte by byte, sorted values leave long runs in their high bytes, which the shuffle compresses.
            parts = [hashes[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(cuts, [*cuts[1:], len(hashes)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts]), pa.array([number] * len(cuts), pa.int64()), pa.array(parts, pa.binary())],
                ["bucket", "chunk", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]
                 for x in table.column("hashes")]
        ends = np.cumsum([0, *map(len, parts)])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")  # equal hashes stay in the order of their chunks
        same = np.diff(hashes[order]) == 0
        found, earlier = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        earlier[order[1:]] = same
        found[order[:-1]] = same
        found |= earlier
        bits = [[np.packbits(x[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])] for x in (found, earlier)]
        return pa.table({"bucket": table.column("bucket"), "chunk": table.column("chunk"), "n": pa.array(np.diff(ends)),
                         "found": pa.array(bits[0], pa.binary()), "earlier": pa.array(bits[1], pa.binary())})

    kind = "bucket bigint, chunk bigint, n bigint, found binary, earlier binary"
    path = run_dir(spark, "answers")
    sent = chunks.mapInArrow(send, "bucket bigint, chunk bigint, hashes binary")
    sent.groupBy("bucket").applyInArrow(compare, kind).write.parquet(path)
    found = spark.read.schema(kind).parquet(path).groupBy("chunk").agg(
        F.collect_list(F.struct("bucket", "n", "found", "earlier")).alias(answer))
    return chunks.join(found, "chunk", "left")


def local_repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it occurs again in the chunk, and the smallest ``owner`` it has there."""
    if not len(values):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    distinct, group, count = np.unique(values, return_inverse=True, return_counts=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, group, owner)
    return count[group] > 1, first[group]


def near(marked: np.ndarray, ahead: int) -> np.ndarray:
    """For each position p, whether ``marked`` holds anywhere in p ... p + ahead."""
    seen = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    at = np.arange(len(marked))
    return seen[np.minimum(at + ahead + 1, len(marked))] > seen[at]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``width`` that begins at one of ``starts``, each given once."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def copies(own: np.ndarray, elsewhere: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the hashes of whole texts and their answer: whether an equal text exists, and whether one stands before it."""
    again, first = local_repeats(own, np.arange(len(own)))
    return again | elsewhere, earlier | (first < np.arange(len(own)))
