"""A Merkle manifest of a dataset: one hash for everything, and a proof for each row.

Rows are the leaves of a hash tree for each group, and the trees' roots are the leaves of a last tree.  Every node
carries the interval of leaf ranks that it covers.  At level k an interval lies within one bucket of ``ARITY ** k`` ranks,
so a node finds its parent by joining on level and bucket and comparing intervals, and the nodes in the
difference of both intervals are its siblings.  Whoever has a row and its siblings up to the root can
recompute the root without any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import run_dir

ARITY = 8
STEP = "struct<left: string, right: string>"  # joined digests of the siblings before and after a node


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; null as ``-``."""
    values = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in values])


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Store ``rows`` and return them with their ``rank`` (from 0) within ``group`` and the group's ``total``.

    A range sort places the rows, and each stored partition needs to know only how many rows of its groups
    earlier partitions hold, so even a group with most of the rows is never ranked in one task.
    """
    spark = rows.sparkSession
    path, keys = run_dir(spark, "leaves"), [F.col(c).asc_nulls_first() for c in (group, *order)]
    # Ids rise by one from row to row within a partition; the partition's number stands above bit 33.
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    everything = Window.partitionBy(group)
    before = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(group, "_part").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n")).select(
        group, "_part", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("_base"),
        F.sum("n").over(everything).alias("total"))
    return stored.join(parts, [group, "_part"]).withColumn("rank", F.col("_id") - F.col("_base")).drop("_id", "_part", "_base")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """Levels of the trees over ``leaves`` (``tree``, ``rank``, ``total``, ``digest`` and further columns), each stored.

    While a tree has several nodes, every ``ARITY`` neighbours get a parent, the last ones also if they are fewer; a lone
    node is passed on to the next level as it is.  The last level thus holds one node for each tree.  Nodes
    have ``low`` and ``high``, the ranks they cover, and above the leaves also their ``children``.
    """
    spark = leaves.sparkSession
    level = leaves.withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1).drop("rank")
    levels, span, most = [level], 1, leaves.agg(F.max("total")).first()[0] or 0
    while span < most:
        child = F.struct("low", "high", "digest")
        parents = levels[-1].groupBy("tree", F.expr(f"low div {span * ARITY}").alias("bucket")).agg(
            F.array_sort(F.collect_list(child)).alias("children"), F.first("total").alias("total"))
        joined = F.array_join(F.transform("children", lambda c: c.digest), "")
        parents = parents.select(
            "tree", "total", "children", F.col("children")[0].low.alias("low"), F.element_at("children", -1).high.alias("high"),
            F.when(F.col("total") > span, digest(joined)).otherwise(joined).alias("digest"))
        path = run_dir(spark, "nodes")
        parents.write.parquet(path)
        levels.append(spark.read.schema(parents.schema).parquet(path))
        span *= ARITY
    return levels


def with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``steps``, their siblings at each level from their own run up to what ``tops`` holds.

    ``tops`` has the columns of the last level, ``steps`` that go on from there, and any columns that all leaves of a tree shall get.
    """
    above = tops
    for k in reversed(range(len(levels) - 1)):
        span = ARITY ** k
        parents = above.select("tree", F.expr(f"low div {span * ARITY}").alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                               "children", F.col("steps").alias("further"), *[c for c in tops.columns if c.startswith("top_")])
        nodes = levels[k].withColumn("bucket", F.expr(f"low div {span * ARITY}"))
        if k:
            nodes = nodes.withColumnRenamed("children", "own")
        inside = (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to"))
        before = F.transform(F.filter("children", lambda c: c.high <= F.col("low")), lambda c: c.digest)
        after = F.transform(F.filter("children", lambda c: c.low >= F.col("high")), lambda c: c.digest)
        step = F.struct(F.array_join(before, "").alias("left"), F.array_join(after, "").alias("right"))
        above = nodes.join(parents, ["tree", "bucket"]).filter(inside).withColumn("steps", F.when(
            F.col("total") > span, F.concat(F.array(step), "further")).otherwise(F.col("further")))
        above = above.drop("bucket", "from", "to", "children", "further").withColumnRenamed("own", "children")
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s.left, node, s.right))


def build_manifest(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """Hash trees over ``leaves``, which has a ``digest`` for each row, and one root over all of them.

    Returns the leaves with ``top_subroot`` (root of the group's tree), ``top_root`` and ``steps`` (siblings from the
    leaf up to the root).  Leaves of a group ascend by ``order``, groups by name, null first; rows that are equal in ``order`` ascend
    by digest.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts like the group, without nulls
    levels = build_levels(ranked(leaves.withColumn("tree", tree), "tree", *order, "digest"))
    subroots = levels[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = build_levels(ranked(subroots, "tree", "name"))
    roots = upper[-1].withColumn("steps", F.array().cast(f"array<{STEP}>")).withColumn("top_root", F.col("digest"))
    tops = with_steps(upper, roots).select(F.col("name").alias("tree"), F.col("digest").alias("top_subroot"), "top_root", "steps")
    return with_steps(levels, levels[-1].join(tops, "tree")).drop("tree", "total", "low", "high", "children")


def verify_edits(docs: DataFrame, edited: Column, changed: Column) -> DataFrame:
    """Build the manifest of ``docs`` and test it against texts that were edited afterwards.

    Rows for which ``changed`` holds are read back with text ``edited``, all others as they are.  ``folded_root``
    is the root that follows from what was read and the original siblings, ``verified`` tells whether it
    equals the true one.  Null values are told from empty ones; repeated rows are leaves of their own.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    read_back = F.when(changed, row_digest(*map(F.col, fields), edited))
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, fields), F.col("text")).alias("digest"), read_back.alias("read"))
    proofs = build_manifest(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s.left, s.right)), "")
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top_subroot").alias("subroot"), F.col("top_root").alias("root"),
        digest(siblings).alias("proof_sha256"), fold(F.coalesce("read", "digest"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the whole document table; a third of all texts is lower-cased before it is verified."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return verify_edits(texts.documents(spark, base_dir), F.translate("text", capitals, capitals.lower()), third)
