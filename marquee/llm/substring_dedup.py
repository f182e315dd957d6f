"""Removing long passages of words that occur anywhere else in the corpus.

Word positions of each document are sampled by a difference cover: ``COVER`` holds, for every
distance modulo ``PERIOD``, two residues that far apart.  Two occurrences of a window of
``WINDOW`` words therefore have sampled positions at the same place inside the window, whatever their
positions in their documents.  Only the runs of ``ANCHOR`` words from sampled positions are looked
up corpus-wide; then the windows that contain a repeated anchor are extended to full length
and looked up in turn, which settles each window exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm import repeats, texts

WINDOW = 35
PERIOD, COVER = 21, (0, 1, 4, 14, 16)  # every distance modulo 21 is a difference of two of these
ANCHOR = WINDOW - PERIOD + 1


class Words:
    """The words of a chunk: where they stand, their hashes, and the document of each."""

    def __init__(self, chunk: repeats.Chunk):
        self.starts, self.ends, self.first = texts.word_bounds(chunk.raw, chunk.offsets)
        self.hashes = texts.word_hashes(chunk.raw, self.starts, self.ends)
        self.owner = np.repeat(np.arange(len(chunk.ids)), np.diff(self.first))
        at = np.arange(len(self.starts))
        self.place = at - self.first[self.owner]
        self.left = self.first[self.owner + 1] - at  # words from here to the end of the document

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions sampled by the cover, and the hashes of the runs that start there."""
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR))
        return at, texts.window_hashes(self.hashes, ANCHOR)[at]

    def windows(self, chunk: repeats.Chunk, answer: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions and hashes of the windows that hold a repeated anchor, and which texts have an exact copy.

        Of equal texts only the first one has windows; the others would only repeat them.
        """
        at, hashes = self.anchors()
        own, n = chunk.text_hashes(), len(hashes)
        found, earlier = repeats.lookup(np.concatenate([hashes, own]), answer)
        copied, older = repeats.copies(own, found[n:], earlier[n:])
        marked = np.zeros(len(self.starts), bool)
        marked[at[found[:n] | repeats.local_repeats(hashes, at)[0]]] = True
        start = np.flatnonzero(repeats.near(marked, PERIOD - 1) & (self.left >= WINDOW) & ~older[self.owner])
        return start, texts.window_hashes(self.hashes, WINDOW)[start], copied


def _anchor_hashes(chunk: repeats.Chunk, _: list) -> np.ndarray:
    return np.concatenate([Words(chunk).anchors()[1], chunk.text_hashes()])


def _window_hashes(chunk: repeats.Chunk, got: list) -> np.ndarray:
    return Words(chunk).windows(chunk, got[0])[1]


def _kept_text(chunk: repeats.Chunk, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of all documents, each followed by a space, and where each document begins."""
    starts, length = words.starts[keep], (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(length)
    source = np.repeat(starts - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
    out = np.concatenate([chunk.raw, [np.uint8(32)]])[source]
    out[ends - 1] = 32
    before = np.concatenate([[0], ends])
    return out, before[np.concatenate([[0], np.cumsum(keep)])[words.first]]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` for each row of ``docs``.

    A word goes if any window of ``WINDOW`` words over it also starts somewhere else, in the same document
    included; all occurrences go, judged on the input.  ``kept`` joins the other words by one space.
    Words are runs of characters other than space and U+0009 to U+000D.  Null and empty texts
    have no words; repeated rows are repeats of each other.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk, (anchors, windows) in repeats.unpacked(batches):
            words = Words(chunk)
            start, hashes, copied = words.windows(chunk, anchors)
            again = repeats.lookup(hashes, windows)[0] | repeats.local_repeats(hashes, start)[0]
            n = np.diff(words.first)
            gone = repeats.covered(start[again], WINDOW, len(words.starts)) | (copied & (n >= WINDOW))[words.owner]
            out, cuts = _kept_text(chunk, words, ~gone)
            kept = [out[a:max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            removed = np.bincount(words.owner[gone], minlength=len(n))
            ids = pa.array(chunk.ids, pa.int64(), mask=chunk.ids == np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n.astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    chunks = repeats.ask(repeats.pack(docs), _anchor_hashes, "anchors")
    return repeats.ask(chunks, _window_hashes, "windows").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")


def substring_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of 35 words in the whole document table."""
    return remove_repeats(texts.documents(spark, base_dir)).drop("kept")
