"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters of a text is hashed, blanks left out, and from each window of
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost one on ties, together
with its position.  Two texts of any lengths that share a run of ``WINDOW + GRAM - 1``
characters therefore share a kept hash, and an edit changes only the hashes around it.  Everything is
built from Spark's own array functions; minima of longer windows come from shifting an
array against itself and doubling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.ordering import with_neighbours

GRAM = 5               # characters in a run
WINDOW_DOUBLINGS = 3   # windows of 8 hashes
WINDOW = 1 << WINDOW_DOUBLINGS
POSITION_BITS = 23     # a kept value holds 40 bits of hash above 23 bits of position


def _pairwise(name: str, shift: int, combine) -> Column:
    """``combine`` of each value of array column ``name`` and the one ``shift`` further; shorter by ``shift``."""
    a = F.col(name)
    left = F.greatest(F.size(a) - shift, F.lit(0))
    return F.zip_with(F.slice(a, F.lit(1), left), F.slice(a, F.lit(shift + 1), left), combine)


def fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add array column ``out``: the kept values of text column ``text``, in order of position.

    Texts of fewer characters than a run get the hash of all they have.  Texts with fewer runs than a
    window keep the smallest hash of all.  Positions count characters other than blanks, up to 2^23, and stay there.
    """
    letters = F.regexp_replace(text, r"\s+", "")
    runs = F.regexp_extract_all(letters, F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    df = df.withColumn(out, runs).withColumn(out, F.when(F.size(out) > 0, F.col(out)).otherwise(F.array(letters)))
    last = (1 << POSITION_BITS) - 1
    df = df.withColumn(out, F.transform(out, lambda run, i: F.shiftrightunsigned(F.xxhash64(run), 1).bitwiseOR(
        F.lit(last).cast("bigint")) - F.least(i, F.lit(last))))
    for i in range(WINDOW_DOUBLINGS):
        wider = _pairwise(out, 1 << i, lambda a, b: F.least(a, b))
        df = df.withColumn(out, F.when(F.size(out) > 1 << i, wider).otherwise(F.array(F.array_min(out))))
    return df.withColumn(out, F.array_distinct(out))


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftrightunsigned(v, POSITION_BITS)))


def as_string(kept: Column) -> Column:
    """A fingerprint as text: ``hash@position``, hashes in hex, separated by spaces."""
    last = (1 << POSITION_BITS) - 1
    return F.array_join(F.transform(kept, lambda v: F.concat(
        F.hex(F.shiftrightunsigned(v, POSITION_BITS)), F.lit("@"),
        (F.lit(last) - v.bitwiseAND(F.lit(last))).cast("string"))), " ")


def likeness(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out``: the share of all hashes of sets ``a`` and ``b`` that are in both, 0 to 1."""
    df = df.withColumn(out, F.size(F.array_intersect(a, b)))
    return df.withColumn(out, F.col(out) / (F.size(a) + F.size(b) - F.col(out)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, and how alike it is to an edited version and to the next document.

    The edited text has its last quarter (rounded down, in characters) replaced by the first as
    many characters of the next document in ascending ``doc_id``; the first one follows the last.
    Null texts count as empty, null ids come first, rows of one id go by text.
    """
    rows, order = with_neighbours(texts.id_and_text(docs), "doc_id", "text")
    n, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    rows = rows.withColumn("next", F.lead("text").over(order))
    rows = rows.withColumn("edited", F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 4)))"),
                                              F.coalesce(F.left("next", quarter), F.lit("")))).drop("next")
    rows = rows.withColumn("n_chars", n.cast("bigint")).withColumn("edited_sha256", F.sha2("edited", 256))
    rows = fingerprint(fingerprint(rows, "text", "kept"), "edited", "edited_kept").drop("edited")
    rows = rows.withColumn("own", hashes(F.col("kept"))).withColumn("changed", hashes(F.col("edited_kept")))
    rows = rows.withColumn("following", F.lead("own").over(order)).filter("_copy = 0")
    rows = likeness(likeness(rows, "own", "changed", "near_edited"), "own", "following", "near_next")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_string(F.col("kept")).alias("fingerprint"),
                       as_string(F.col("edited_kept")).alias("edited_fingerprint"), "near_edited", "near_next")


def fingerprints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the whole document table."""
    return compare_with_edits(texts.documents(spark, base_dir))
