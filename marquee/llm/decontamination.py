"""Finding benchmark passages in documents, edits included.

Every run of ``SEGMENT`` bytes of a benchmark item is a segment.  If a segment occurs in a text with
at most ``k`` edits, the two share at least ``length + 1 - q - k*q`` runs of ``q`` characters
(the q-gram lemma), all of them near one diagonal.  Stretches of text with too few
known runs are ruled out first; what is left is counted in overlapping diagonal
bands of each item.  In bands that reach the bound, every segment with enough of the shared runs is verified by an
edit-distance alignment within the band.  Items too short for that are looked for as exact whole words.

Texts and items are compared in lower case, with every run of blanks and ASCII
punctuation as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.tables import read_table

Q = 8
SEGMENT = 64                # bytes
EDIT_SHARE = 0.05           # edits allowed for each byte of a segment
SHORTEST = 20               # items with fewer bytes have too few q-grams for any edit; they are matched exactly
BLOCK_BYTES = 8 << 20       # benchmark text that one pass over the documents looks for; its index takes 16 times as much
TABLE_BITS = 21

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32


def normalise(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of a batch of texts, and their new offsets."""
    folded = _FOLD[raw]
    blank = folded == 32
    keep = np.ones(len(raw), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    starts = offsets[:-1]
    keep[starts[starts < len(raw)]] = True
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def gram_codes(raw: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each position on as one number; the last positions are filled up with zeros."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    return np.ndarray((len(raw),), "<u8", padded, strides=(1,)).copy()


def slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * texts.MIX) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def bound(length: int) -> tuple[int, int]:
    """Edits allowed in a segment, and q-grams it must then share."""
    k = int(length * EDIT_SHARE)
    return k, max(1, length + 1 - Q - k * Q)


def edits_within(segment: bytes, text: bytes) -> int:
    """Fewest edits that turn ``segment`` into some part of ``text`` (bit-parallel, one step for each byte of text)."""
    if segment in text:
        return 0
    m, masks = len(segment), {}
    for i, c in enumerate(segment):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    up, down, now = full, 0, m
    best = m
    for c in text:
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal
        now += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = (falls | ~(diagonal | rises)) & full, rises & diagonal
        best = min(best, now)
    return best


@dataclass
class Index:
    """The q-grams of a block of benchmark items and where they stand."""

    ids: list[int | None]
    items: list[bytes]
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        long = [t if len(t) >= SHORTEST else b"" for t in self.items]
        codes = [gram_codes(np.frombuffer(t, np.uint8))[:max(len(t) - Q + 1, 0)] for t in long]
        self.codes = np.concatenate(codes or [np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])
        self.at = np.concatenate([np.arange(len(c), dtype=np.int32) for c in codes] or [np.zeros(0, np.int32)])
        order = np.argsort(self.codes, kind="stable")
        self.codes, self.item, self.at = self.codes[order], self.item[order], self.at[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[slots(self.codes)] = True
        self.lengths = sorted({min(len(t), SEGMENT) for t in long if t})
        self.short: dict[int, list[int]] = {}  # short items by length, in the order of their text
        for i in sorted((i for i, t in enumerate(self.items) if len(t) < SHORTEST), key=lambda i: self.items[i]):
            self.short.setdefault(len(self.items[i]), []).append(i)

    def stretches(self, codes: np.ndarray) -> np.ndarray:
        """Positions of known q-grams in stretches dense enough to hold a whole segment."""
        known = self.table[slots(codes)]
        near = np.zeros(len(codes), bool)
        seen = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
        for length in self.lengths:
            k, least = bound(length)
            width = min(length - Q + 1 + k, len(codes))
            dense = seen[width:] - seen[:len(seen) - width] >= least
            if dense.any():
                ends = np.concatenate([[0], np.cumsum(dense, dtype=np.int64)])
                x = np.arange(len(codes))
                near |= ends[np.minimum(x + 1, len(dense))] > ends[np.maximum(x + 1 - width, 0).clip(max=len(dense))]
        return np.flatnonzero(known & near)

    def find_short(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """The same as ``find``, for the short items."""
        edge = np.ones(len(raw) + 1, bool)  # whether a word may start or end here
        edge[1:-1] = (raw[1:] == 32) | (raw[:-1] == 32)
        edge[offsets] = True
        for length, items in self.short.items():
            if len(raw) < length:
                continue
            starts = np.flatnonzero(edge[:len(raw) - length + 1] & edge[length:])
            text = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + length <= offsets[text + 1]
            starts, text = starts[inside], text[inside]
            words = np.lib.stride_tricks.sliding_window_view(raw, length)[starts].reshape(-1).view(f"S{length}")
            known = np.array([self.items[i] for i in items])
            low, high = np.searchsorted(known, words, "left"), np.searchsorted(known, words, "right")
            hits = high > low
            for t, a, z in set(zip(text[hits].tolist(), low[hits].tolist(), high[hits].tolist())):
                for i in items[a:z]:
                    yield t, self.ids[i], length, 0

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, matched bytes of the item, fewest edits of a segment) for each item found in a batch."""
        yield from self.find_short(raw, offsets)
        if not self.lengths:
            return
        codes = gram_codes(raw)
        x = self.stretches(codes)
        low = np.searchsorted(self.codes, codes[x], "left")
        n = np.searchsorted(self.codes, codes[x], "right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        x, item, gram = np.repeat(x, n), self.item[entry], self.at[entry]
        text = np.searchsorted(offsets, x, "right") - 1
        width = 2 * (int(SEGMENT * EDIT_SHARE) + 1)
        band = (x - gram) // width
        lowest = int(band.min()) if len(band) else 0
        bands = int(band.max()) - lowest + 2 if len(band) else 1
        key = (text * len(self.items) + item) * bands + band - lowest
        key = np.concatenate([key, key + 1])
        order = np.argsort(key, kind="stable")
        found, begin, count = np.unique(key[order], return_index=True, return_counts=True)
        enough = count >= min(bound(length)[1] for length in self.lengths)
        results: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
        for f, c, o in zip(found[enough].tolist(), count[enough].tolist(), begin[enough].tolist()):
            pair, b = f // bands, f % bands + lowest
            t, i = divmod(pair, len(self.items))
            whole = self.items[i]
            length = min(len(whole), SEGMENT)
            k, least = bound(length)
            if c < least:
                continue
            # Segments that share enough runs with this band of the text.
            shared = np.bincount(gram[order[o:o + c] % len(gram)] + 1, minlength=len(whole) - Q + 2).cumsum()
            starts = np.flatnonzero(shared[length - Q + 1:] - shared[:len(whole) - length + 1] >= least)
            first = (b - 1) * width  # the band's diagonals: from here to 2 * width further
            covered, fewest = results.get((t, i), (np.zeros(len(whole) - length + 1, bool), length))
            for at in starts[~covered[starts]].tolist():
                a, z = max(first + at - k, int(offsets[t])), min(first + 2 * width + at + length + k, int(offsets[t + 1]))
                if z - a >= length - k:
                    edits = edits_within(whole[at:at + length], raw[a:z].tobytes())
                    if edits <= k:
                        covered[at] = True
                        fewest = min(fewest, edits)
            if covered.any():
                results[t, i] = covered, fewest
        for (t, i), (covered, fewest) in results.items():
            length = min(len(self.items[i]), SEGMENT)
            yield t, self.ids[i], int(np.count_nonzero(np.convolve(covered, np.ones(length, np.int64)))), fewest


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Index]:
    """The items in blocks of about ``BLOCK_BYTES``, each small enough to send to every task."""
    items = benchmark.filter("text IS NOT NULL").select(
        F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    for b in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == b).distinct().orderBy("item_id", "text").collect()
        folded = []
        for r in rows:
            raw = np.frombuffer(r["text"].encode(), np.uint8)
            folded.append(normalise(raw, np.array([0, len(raw)]))[0].tobytes().strip())
        kept = [(r["item_id"], t) for r, t in zip(rows, folded) if t]
        if kept:
            yield Index([i for i, _ in kept], [t for _, t in kept])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item of which it holds a passage: ``doc_id``, ``item_id``, ``matched_bytes``, ``edits``.

    A passage is a segment of ``SEGMENT`` bytes of the item (the whole item if it is shorter) with
    at most one edit for every 20 bytes.  ``matched_bytes`` counts the item's bytes in such segments,
    ``edits`` is that of the best one.  Items under ``SHORTEST`` bytes must occur exactly, as whole words; leave those out
    of ``benchmark`` that are ordinary words.  Items with a null id are found like others.  Null and empty texts hold nothing; rows of one ``doc_id``
    count as one document; an empty benchmark gives no rows.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, matched_bytes int, edits int"
    rows, parts = texts.id_and_text(docs), []
    for index in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in texts.slices(whole)):
                raw, offsets = normalise(*texts.string_buffers(batch.column(1)))
                ids = batch.column(0)
                found = list(shared.value.find(raw, offsets))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found], pa.int32())],
                    ["doc_id", "item_id", "matched_bytes", "edits"])

        parts.append(rows.mapInArrow(search, schema))
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_bytes").alias("matched_bytes"), F.min("edits").alias("edits"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, whose text holds no passage of a benchmark item."""
    at = docs.columns.index("text")
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in texts.slices(whole, at)):
                raw, offsets = normalise(*texts.string_buffers(batch.column(at).fill_null("")))
                clean = np.ones(batch.num_rows, bool)
                clean[[f[0] for f in shared.value.find(raw, offsets)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def decontamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the whole document table."""
    return find_passages(texts.documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
