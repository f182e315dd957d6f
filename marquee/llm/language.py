"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent n-grams (one to three
letters, word ends included), most frequent first.  A text gets the language whose
profile is nearest by out-of-place distance: the sum, over the text's own most
frequent n-grams, of how far each one's rank lies from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts

PROFILE = 400          # n-grams of a profile
SAMPLE_ROWS = 20_000   # labelled documents, about, that the profiles are learned from
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text as 63-bit codes, and how often each occurs; none without letters.

    Runs of other characters count as one word end, written 1; an n-gram of fewer
    than three characters is filled up with 0.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate([[1], np.where(letter, points, 1), [1]])
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 1) | (points[:-1] != 1)
    p = points[keep]
    two = (p[:-1] << 42) | (p[1:] << 21)
    return np.unique(np.concatenate([p[p != 1] << 42, two, two[:-1] | p[2:]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most frequent n-grams, most frequent first, ties by code."""
    return grams[np.lexsort((grams, -counts))[:n]]


def training_part(doc_id: str = "doc_id"):
    """Whether a document may be learned from: two of three ids, by CRC-32 of the id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) != 1


def bounded_sample(rows: DataFrame, bound: int, key: str = "doc_id") -> DataFrame:
    """All ``rows`` if there are at most ``bound``, else about as many, picked by a hash of ``key``."""
    n = rows.count()
    if n <= bound:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(bound / n * (1 << 30)))


def learn_profiles(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of each language in ``docs`` (``text``, ``lang``, ``doc_id``), from about ``sample_rows`` rows.

    Rows with a null text or language teach nothing.  What reaches the driver is
    ``size`` codes for each language.
    """
    rows = bounded_sample(docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()), sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text))
            for lang, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(n)],
                    ["lang", "gram", "n"])

    counts = (rows.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Profiles as one table: for each known n-gram its rank in every language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.array(profiles[k], np.int64) for k in self.names]
                                              or [np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for j, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), j] = np.arange(len(profiles[name]))

    def predict(self, text: str) -> tuple[str, float]:
        """Nearest language and how clearly it wins, 0 to 1: its distance against the next one's."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = most_frequent(grams, counts, self.size)
        at = np.searchsorted(self.grams, own)
        at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(0) / self.size
        order = np.argsort(away, kind="stable")
        next_one = away[order[1]] if len(order) > 1 else float(len(own))
        return self.names[order[0]], float(1 - away[order[0]] / next_one) if next_one else 0.0


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, from its whole text.

    A text that is null or has no letter gets ``und`` and 0, as does every text if
    no language was learned.  Ties go to the first name in alphabetical order.
    """
    model = Profiles(profiles, size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return texts.id_and_text(docs).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, all columns included, with the language of each text as ``lang``.

    Every text is identified, also where ``lang`` was given, as given ones may be wrong.  If no language was
    learned, they stay as they are.
    """
    model = Profiles(profiles, size)
    at, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, given = batch.column(at).to_pylist(), batch.column(lang).to_pylist()
            known = [any(map(str.isalpha, t or "")) for t in contents]
            if model.names:
                given = [model.predict(t)[0] if k else g for t, k, g in zip(contents, known, given)]
            filled = batch.set_column(lang, batch.schema.field(lang), pa.array(given, batch.schema.field(lang).type))
            yield filled.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the training part of the labelled ones."""
    docs = texts.documents(spark, base_dir)
    found = identify(docs, learn_profiles(docs.filter(training_part())))
    return found.select("doc_id", (~training_part()).alias("held_out"), "lang_pred", "score")
