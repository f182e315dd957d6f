"""Next rows across a whole table without sorting it in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def range_block(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``; looks at about twice the square root of their number."""
    step = max(1, math.isqrt(len(cuts)))
    every, coarse = F.array(*map(F.lit, cuts)) if cuts else None, cuts[step - 1::step]
    if not cuts:
        return F.lit(0)
    passed = F.size(F.filter(F.array(*map(F.lit, coarse)), lambda c: c <= key)) if coarse else F.lit(0)
    return passed * step + F.size(F.filter(F.slice(every, passed * step + 1, step), lambda c: c <= key))


def with_neighbours(df: DataFrame, key: str, tie: str) -> tuple[DataFrame, Window]:
    """``df`` cut into blocks of ascending ``key``, each ending in a copy of the row that follows it.

    Returns the rows with three more columns, ``_block``, ``_copy`` and ``_key``,
    and the window over which ``lead`` gives every row its next one, ties in ``key``
    by ``tie``; after the last row comes the first.  Filter ``_copy = 0`` afterwards.
    Cuts are quantiles of the key, so gaps and clusters in it don't make blocks uneven.
    The driver sees one number for each block.
    """
    spark = df.sparkSession
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(LOWEST)))
    marks = rows.select(F.percentile_approx("_key", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    cuts = sorted(set(marks or []))
    rows = rows.withColumn("_block", range_block(F.col("_key"), cuts))
    firsts = sorted((r[0], r[1]) for r in rows.groupBy("_block").agg(F.min("_key")).collect())
    copies = [(low, firsts[i - 1][0]) for i, (_, low) in enumerate(firsts)]  # for the first block: the last one
    follow = spark.createDataFrame(copies, "_first bigint, _before int")
    rows = rows.join(F.broadcast(follow), F.col("_key") == F.col("_first"), "left")
    places = F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_block").alias("b"), F.lit(0).alias("c")))).otherwise(
        F.array(F.struct(F.col("_block").alias("b"), F.lit(0).alias("c")),
                F.struct(F.col("_before").alias("b"), F.lit(1).alias("c"))))
    rows = (rows.withColumn("_place", F.explode(places))
            .withColumn("_block", F.col("_place.b")).withColumn("_copy", F.col("_place.c"))
            .drop("_place", "_first", "_before"))
    return rows, Window.partitionBy("_block").orderBy("_copy", "_key", tie)
