"""Packing token ids into training sequences by multiway differencing.

Tasks pack the documents of their partition block by block, about ``BLOCK`` tokens each, so nothing is shuffled
and memory stays bounded.  Within a block the documents are spread over as many windows as their
tokens fill.  Karmarkar-Karp differencing does the spreading: every document starts as a partial partition of its own, the two
partial partitions with the largest imbalance are merged, full windows of one meeting empty windows
of the other, until one partition is left, whose windows are nearly equal.
What exceeds the capacity of a window is cut off, and the number of windows rises to hold it.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts, tokenizer

CAPACITY = 4096
BLOCK = 1 << 19      # tokens that are packed together
SHORTEST = 64        # room in a window, in tokens, that is worth cutting a document for

Piece = tuple[int, int, int]  # document in the block, first token, number of tokens


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` groups of nearly equal total size; returns the items of each group."""
    if not sizes:
        return [[] for _ in range(windows)]
    empty = [(0, [])] * (windows - 1)
    heap = [(-size, i, [(size, [i]), *empty]) for i, size in enumerate(sizes)]  # windows from full to empty
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = [(a + b, i + j if j else i) for (a, i), (b, j) in zip(one, reversed(other))]
        merged.sort(key=lambda w: -w[0])
        low = merged[-1][0]
        if low:
            merged = [(size - low, items) for size, items in merged]
        heapq.heappush(heap, (-merged[0][0], tie, merged))
    return [items for _, items in heap[0][2]]


def _take(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """Cut ``tokens`` tokens off the ends of the longest pieces; returns them and what is left."""
    heap = [(-n, doc, start) for doc, start, n in pieces]
    heapq.heapify(heap)
    taken = []
    while tokens:
        n, doc, start = heapq.heappop(heap)
        cut = min(tokens, -n)
        taken.append((doc, start - n - cut, cut))
        tokens -= cut
        if cut < -n:
            heapq.heappush(heap, (n + cut, doc, start))
    return taken, [(doc, start, -n) for n, doc, start in heap]


def _tokens(pieces: list[Piece]) -> int:
    return sum(n for _, _, n in pieces)


def _short_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences whose sizes are powers of two, so that they need no padding, from all tokens of ``pieces``."""
    total, sequences = _tokens(pieces), []
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            taken, pieces = _take(pieces, 1 << bit)
            sequences.append(taken)
    return sequences


def pack_block(tokens: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` tokens that hold every token of documents with the given numbers of tokens.

    A document longer than a sequence fills sequences of its own and only its rest is packed.  The tokens that
    would leave a window half empty, and those by which windows exceed the capacity, go to windows with room for
    ``SHORTEST`` of them or to further sequences whose sizes are powers of two.
    """
    sequences = [[(doc, start, capacity)] for doc, n in enumerate(tokens) for start in range(0, n - capacity + 1, capacity)]
    pieces = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(tokens) if n % capacity]
    windows, spare = divmod(_tokens(pieces), capacity)
    if not windows:
        return sequences + _short_sequences(pieces)
    over, pieces = _take(pieces, -(-spare // SHORTEST) * SHORTEST)
    packed = [[pieces[i] for i in group] for group in difference([n for _, _, n in pieces], windows)]
    for i, window in enumerate(packed):
        if _tokens(window) > capacity:
            taken, packed[i] = _take(window, _tokens(window) - capacity)
            over += taken
    for window in packed:
        room = capacity - _tokens(window)
        if room >= SHORTEST and over:
            taken, over = _take(over, min(room, _tokens(over)))
            window += taken
    return sequences + [w for w in packed if w] + _short_sequences(over)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of all texts, each followed by ``end_id``, into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit integers), ``doc_tokens``, the
    ``sequence_id`` it lies in and its ``offset`` there, and with ``with_ids`` the ``ids`` themselves.
    Null and empty texts consist of the end id; repeated rows and null ids are packed like all others.
    An empty table gives no rows.  Sequences are numbered by partition, so ``docs`` should be a stored table.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer.load(tokenizer_path))
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer.word_encoder(content.value)
        number = TaskContext.get().partitionId() << 33
        doc_ids, ids, size = [], [], 0

        def rows() -> pa.RecordBatch:
            nonlocal number
            found = []
            for sequence in pack_block([len(x) // 4 for x in ids], capacity):
                offset = 0
                for doc, start, n in sequence:
                    part = memoryview(ids[doc])[4 * start:4 * (start + n)]
                    found.append((doc_ids[doc], start, n, zlib.crc32(part), len(ids[doc]) // 4, number, offset, part))
                    offset += n
                number += 1
            *columns, parts = zip(*found)
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                at = [0]
                for part in parts:
                    at.append(at[-1] + len(part) // 4)
                flat = pa.Array.from_buffers(pa.int32(), at[-1], [None, pa.py_buffer(b"".join(parts))])
                arrays.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), flat))
            return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc.as_py())
                ids.append(enc.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK:
                    yield rows()
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield rows()

    kind = ", ".join(f"`{n}` bigint" for n in names) + ", ids array<int>" * with_ids
    return texts.id_and_text(docs).mapInArrow(packed, kind)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole document table packed into sequences of 4096 ids of the lower-casing word vocabulary."""
    return pack(texts.documents(spark, base_dir), tokenizer.tokenizer_file("word_bpe_49k.json"), end_id=2)
