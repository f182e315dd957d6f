"""Token-id tables: documents encoded once and stored as ORC for training readers.

File format: one row per document, ``doc_id`` and ``ids`` (its token ids with an
end id after the last), in ascending ``doc_id`` order within and across the
files.  ORC stores the ids with its integer run-length encoding, keeps minimum,
maximum and a Bloom filter of ``doc_id`` for each row group, and lets tasks read
separate stripes in parallel.  A lookup by id therefore skips every stripe and row
group that cannot hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts, tokenizer
from marquee.session import run_dir

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text and write the table to ``path``, which must not exist yet.

    A null or empty text becomes a row with the end id alone.  Repeated rows are
    kept as repeated rows; a null ``doc_id`` sorts first.  An empty table gives an
    empty ORC table.  Texts are sorted before they are encoded, because they are
    smaller than their ids in a shuffle.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer.load(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer.encoder(content.value)
        for batch in batches:
            for part in texts.slices(batch):
                ids = [np.array([*enc.encode(t), end_id], np.int32) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "ids"])

    ordered = texts.id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, "doc_id bigint, ids array<int>")
            .write.options(**ORC_OPTIONS).orc(path))


def read_token_table(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The stored rows, or those of ``doc_ids`` alone; the filter reaches the stripe and row-group indexes."""
    table = spark.read.schema("doc_id bigint, ids array<int>").orc(path)
    return table if doc_ids is None else table.filter(F.col("doc_id").isin([int(i) for i in doc_ids]))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers), from the files.

    Each file holds one range of ids, so the running total needs the sum of each
    file and a window within each file, never a sort of all rows in one task.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            flat = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<u4")
            at = ids.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64()), batch.column(2)],
                ["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = read_token_table(spark, path).select("doc_id", "ids", F.input_file_name().alias("file")).mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, file string")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.col("low").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = (Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "ids_crc32", "n_tokens")
              .rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(files, "file").select(
        "doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def write_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Store ``docs`` as a token table in a new shared folder and return its index, read back from the files."""
    path = run_dir(spark, "token-table")
    write_token_table(docs, path, tokenizer_path)
    return token_index(spark, path)


def token_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole document table as token ids, and the index of the stored files."""
    return write_documents(spark, texts.documents(spark, base_dir), tokenizer.tokenizer_file("byte_bpe_50k.json"))
