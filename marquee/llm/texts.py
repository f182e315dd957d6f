"""Shared helpers: reading the document table and cutting texts with numpy.

Texts are handled in batches.  ``TextBatch`` joins all texts of an Arrow batch
into one byte array, so that hashing and searching run as a few numpy calls per
batch rather than per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the polynomial hashes
U = np.uint64


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as bigint and ``text`` with null as the empty text; other columns go."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and its n+1 offsets from 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: int = 1, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that a task's memory doesn't grow with long texts.

    A text is never cut; one that is longer has a part of its own.
    """
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(length) // size
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits of the result can pick a bucket."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    return x


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word of a batch, and the first word of each text (n+1 values).

    A word is a longest run of bytes other than space and 0x09 to 0x0D within one text.
    """
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    first[cuts] = inside[cuts]  # a text starts a new word even if the text before ended in one
    starts = np.flatnonzero(first)
    after = np.zeros(len(raw) + 1, bool)
    after[1:] = inside[:-1] & (~inside[1:] | first[1:])
    return starts, np.flatnonzero(after), np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from its bytes in blocks of eight."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    lanes = np.lib.stride_tricks.as_strided(padded, (len(raw) + 1, 8), (1, 1))
    length = ends - starts
    h = mix64(length.astype(U) + MIX)
    todo, at = np.arange(len(starts)), starts
    left = length
    while len(todo):
        block = np.ascontiguousarray(lanes[at]).view(U)[:, 0]
        bits = (U(8) * (U(8) - np.minimum(left, 8).astype(U)))
        block = (block << bits) >> bits if len(block) else block
        h[todo] = mix64(h[todo] * MIX + block)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return h


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values: a polynomial in ``MIX``, built by doubling.

    Result i covers ``h[i:i + width]``; fewer values than ``width`` give none.
    """
    if len(h) < width:
        return np.zeros(0, U)
    out, power, span, rest = None, h, 1, width
    factor = int(MIX)
    done = 0
    while True:
        if rest & 1:  # the runs so far, followed by the next ``span`` values
            if out is None:
                out = power.copy()
            else:
                n = len(power) - done
                out = out[:n] * U(factor) + power[done:]
            done += span
        rest >>= 1
        if not rest:
            return mix64(out)
        power = power[:-span] * U(factor) + power[span:]
        factor = factor * factor % (1 << 64)
        span *= 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values; fewer values than that give none."""
    if len(values) < width:
        return values[:0]
    out, span = values, 1
    while 2 * span <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return pick(out[:len(out) - (width - span)], out[width - span:]) if width > span else out
