"""Delivery-by-delivery jobs: landing, external-table refresh, incremental cleaning,
upserts into a current table and a versioned campaign history.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import cleaning
from marquee.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_CSV_SCHEMA, RAW_DATA_COLUMNS
from marquee.sources.csv import CSV_OPTIONS, read_csv
from marquee.sources.parts import PartTable
from marquee.sources.store import TableStore

DELIVERY = "source_file"


# --- landing -------------------------------------------------------------------------

def land_campaign_csv(spark: SparkSession, source: str, name: str, store: TableStore,
                      table: str | None = None) -> DataFrame:
    """Land CSV deliveries as Parquet under ``raw/<name>`` and expose them as a catalog table.

    ``source`` is a CSV file, folder or glob; ``name`` is the delivery name and
    must end in ``.csv``.  The files are read with the fixed raw schema (no
    inference), written as a new committed version of ``raw/<name>`` (the
    previous load stops being current) and the catalog table ``table`` is
    created over it or pointed at the new version and refreshed.
    """
    if not name.endswith(".csv"):
        raise ValueError(f"refusing to land {name!r}: a delivery must be a .csv file")
    # Quoted texts may hold line breaks, so a file is read by one task, and many files by many.
    landed = read_csv(spark, source, RAW_CSV_SCHEMA, {**CSV_OPTIONS, "multiLine": "true"})
    key = f"raw/{name[:-4]}"
    path = store.write(key, landed)
    if table:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return spark.table(table)
    return store.read(key)


def create_delivery_table(spark: SparkSession, table: str, location: str) -> None:
    """A catalog table over ``location`` with one partition folder per delivery."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_CSV_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, {DELIVERY} string) USING parquet "
              f"PARTITIONED BY ({DELIVERY}) LOCATION '{location}'")


def land_delivery(spark: SparkSession, rows: DataFrame, name: str, table: str, location: str) -> int:
    """Store one delivery in a folder of its own, make it visible and return its rows in the table.

    The table is not re-created and no other delivery is touched; only the new partition is registered and
    counted, so a landing costs the same however many came before it.  Landing a delivery again
    points its partition at the new folder, so its rows are there once.
    """
    folder = f"{location}/{quote(name)}/{uuid.uuid4().hex[:12]}"
    rows.select(*RAW_DATA_COLUMNS).write.parquet(folder)
    text = name.replace("\\", "\\\\").replace("'", "\\'")
    partition = f"PARTITION ({DELIVERY} = '{text}')"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).filter(F.col(DELIVERY) == name).count()


# --- stored tables that grow by one delivery at a time ------------------------------------------

RAW_COLUMNS = RAW_DATA_COLUMNS + [DELIVERY, "landed_at"]
RAW_SCHEMA = T.StructType([*RAW_CSV_SCHEMA.fields, T.StructField(DELIVERY, T.StringType()), T.StructField("landed_at", T.TimestampType())])


BACKLOG = "all up to "  # names the run that took in every delivery up to the one that follows
MERGED = "merged after "  # names a run that took in nothing new, with the one before it
MOST_FOLDERS = 16  # folders of a bucket before what was added is merged
TASKS_PER_BUCKET = 4  # tasks that sort the rows of a bucket when all of them are moved
FEW_CAMPAIGNS = 2_000_000  # ids that every task may hold


def rows_of_campaigns(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose campaign is among ``ids``, a single column that both have; if these are few, no row is moved."""
    name, = ids.columns
    ids = ids.distinct().withColumnRenamed(name, "_wanted")
    if ids.count() <= FEW_CAMPAIGNS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(name).eqNullSafe(F.col("_wanted")), "left_semi")


class DeliveredTable:
    """A stored table that takes in deliveries in the order in which they landed, each in a run of its own.

    Rows are stored in ``buckets`` of campaign ids, best of about a million rows.  A run adds the rows that its delivery brings or changes and leaves
    all others alone, so it costs as much as the delivery, not as the table.  From time to time and at the end
    ``merge`` replaces rows by their changed ones.  A run and its delivery's name are committed
    together, so a stopped one leaves nothing behind, and repeating it applies nothing twice.
    """

    schema: T.StructType
    id_column: str

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1):
        self.buckets = buckets
        self.table = PartTable(spark, root, self.schema, F.pmod(F.hash(self.id_column), F.lit(buckets)))

    def changes(self, rows: DataFrame) -> DataFrame:
        """What the delivery of ``rows`` adds to the table, changed rows included."""
        raise NotImplementedError

    def newest(self, rows: DataFrame) -> DataFrame:
        """The last state of ``rows``, of which some were stored again when they changed.  Those of a campaign are in one task."""
        raise NotImplementedError

    def by_campaign(self, rows: DataFrame, whole: bool = False) -> DataFrame:
        """``rows`` with those of a campaign in one task; a single bucket, which one task can hold, needs no shuffle.

        For ``whole`` buckets, the tasks grow in number with the table, so that each can sort its rows in memory.  They are
        dealt by the same hash as the buckets, so each task writes to one bucket.
        """
        if self.buckets == 1:
            return rows.coalesce(1)
        return rows.repartition(*[self.buckets * TASKS_PER_BUCKET] * whole, self.id_column)

    def stored(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the campaigns in the delivery ``rows``."""
        if not self.table.folders:
            return self.table.read()
        return rows_of_campaigns(self.table.read(), rows.select(F.col("Campaign_ID").cast("bigint").alias(self.id_column)))

    def apply(self, name: str, rows: DataFrame) -> None:
        """Take in ``rows`` as the run ``name``."""
        self.table.append(name, self.changes(rows))

    def current(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of the buckets ``parts`` or of the whole table, each in its last state only.

        Only campaigns of which rows were added can have older states; if these are few, the rows of all others are not moved.
        """
        rows = self.table.read(parts)
        added = self.table.read(parts, added=True).select(F.col(self.id_column).alias("_added")).distinct()
        if added.count() > FEW_CAMPAIGNS:
            return self.newest(self.by_campaign(rows, whole=True))
        added, same = F.broadcast(added), F.col(self.id_column).eqNullSafe(F.col("_added"))
        changed = self.newest(self.by_campaign(rows.join(added, same, "left_semi")))
        return rows.join(added, same, "left_anti").unionByName(changed)

    def merge(self, most: int = 1) -> None:
        """Store the buckets that consist of more than ``most`` folders anew, each row in its last state only.

        As many buckets are merged at once as tasks can run, so that a task has about one of them to sort.
        """
        parts = [part for part, folders in self.table.folders.items() if len(folders) > most]
        at_once = self.table.spark.sparkContext.defaultParallelism
        for i in range(0, len(parts), at_once):
            some = parts[i:i + at_once]
            self.table.replace(MERGED + self.table.runs[-1].removeprefix(MERGED), self.current(some), some)

    def pending(self, raw: DataFrame) -> list[str]:
        """Deliveries of ``raw`` that are not applied yet, in the order in which they landed."""
        landed = raw.groupBy(DELIVERY).agg(F.min("landed_at").alias("at")).orderBy("at", DELIVERY).collect()
        names, runs = [r[DELIVERY] for r in landed], set(self.table.runs)
        loaded = max((i for i, name in enumerate(names, 1) if BACKLOG + name in runs), default=0)
        return [name for name in names[loaded:] if name not in runs]

    def load_backlog(self, raw: DataFrame, but: int) -> None:
        """Fill a table that is still empty with all deliveries but the last few, in a single run."""
        names = self.pending(raw)
        if not self.table.runs and len(names) > but:
            later = names[len(names) - but:]
            self.apply(BACKLOG + names[len(names) - but - 1], raw.filter(~F.col(DELIVERY).isin(later)))

    def run(self, raw: DataFrame, most: int | None = None) -> int:
        """Take in the deliveries of ``raw`` that are not applied yet, at ``most`` so many; returns their number.

        ``raw`` is best stored by delivery, so that each run reads only its own rows.
        """
        todo = self.pending(raw)[:most]
        for name in todo:
            self.apply(name, raw.filter(F.col(DELIVERY) == name))
            self.merge(MOST_FOLDERS)
        return len(todo)

    def result(self) -> DataFrame:
        """The table after all runs so far."""
        return self.current() if any(len(folders) > 1 for folders in self.table.folders.values()) else self.table.read()


class IncrementalCleaner(DeliveredTable):
    """The clean campaign table; a delivery adds the clean rows that are not in it yet."""

    schema, id_column = CLEAN_SCHEMA, "campaign_id"

    def changes(self, rows: DataFrame) -> DataFrame:
        new = self.by_campaign(cleaning.clean_rows(rows), whole=not self.table.folders).dropDuplicates(CLEAN_COLUMNS)
        return new.subtract(self.by_campaign(self.stored(rows))) if self.table.folders else new

    def current(self, parts: list[str] | None = None) -> DataFrame:
        return self.table.read(parts)

    def merge(self, most: int = 1) -> None:
        """Clean rows never change, so there is nothing to merge."""


def latest_per_campaign(rows: DataFrame) -> DataFrame:
    """The row with the greatest ``landed_at`` of each Campaign_ID, all 18 columns."""
    return (rows.groupBy("Campaign_ID")
            .agg(F.max_by(F.struct(*RAW_COLUMNS), "landed_at").alias("r"))
            .select("r.*"))


class CurrentTable(DeliveredTable):
    """The latest delivered record of each campaign."""

    schema, id_column = RAW_SCHEMA, "Campaign_ID"

    def changes(self, rows: DataFrame) -> DataFrame:
        return self.newest(self.by_campaign(rows.select(*RAW_COLUMNS), whole=not self.table.folders))

    def newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_campaign(rows)


# --- versioned history -------------------------------------------------------------------------

HISTORY_COLUMNS = (["Campaign_ID", "version"] + RAW_DATA_COLUMNS[1:]
                   + ["valid_from", "valid_to", "is_current"])
HISTORY_SCHEMA = T.StructType([
    RAW_CSV_SCHEMA["Campaign_ID"], T.StructField("version", T.IntegerType()), *RAW_CSV_SCHEMA.fields[1:],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType())])


def _versions(rows: DataFrame) -> DataFrame:
    """Versions from rows with ``landed_at`` and an optional ``base_version`` seed row per id.

    Rows of one id are ordered by landing time (equal records side by side);
    a row equal in all 16 data columns to the one before it is not a new
    version.  Windows are partitioned by campaign id, which holds few rows.
    """
    data = F.struct(*[F.col(c) for c in RAW_DATA_COLUMNS])
    order = Window.partitionBy("Campaign_ID").orderBy(F.col("landed_at"), F.col("_seed").desc(),
                                                      F.col("_record"))
    marked = (rows.withColumn("_record", data)
              .withColumn("_prev", F.lag("_record").over(order)))
    kept = marked.filter(F.col("_prev").isNull() | ~F.col("_record").eqNullSafe(F.col("_prev")))
    numbered = Window.partitionBy("Campaign_ID").orderBy(F.col("landed_at"), F.col("_seed").desc(),
                                                         F.col("_record"))
    base = F.coalesce(F.first("base_version", ignorenulls=True).over(
        numbered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(1))
    out = (kept.withColumn("version", (base + F.row_number().over(numbered) - 1).cast("int"))
           .withColumn("valid_from", F.col("landed_at"))
           .withColumn("valid_to", F.lead("landed_at").over(numbered))
           .withColumn("is_current", F.col("valid_to").isNull()))
    return out.select(*HISTORY_COLUMNS)


def history_versions(raw: DataFrame) -> DataFrame:
    """Every version of each campaign with the span in which it was the delivered one."""
    rows = raw.select(*RAW_DATA_COLUMNS, "landed_at",
                      F.lit(False).alias("_seed"), F.lit(None).cast("int").alias("base_version"))
    return _versions(rows)


class History(DeliveredTable):
    """Every version of each campaign with the span in which it was the delivered one.

    A delivery closes current versions or lets them go on; closed ones stay as they are.
    """

    schema, id_column = HISTORY_SCHEMA, "Campaign_ID"

    def changes(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*RAW_DATA_COLUMNS, "landed_at", F.lit(False).alias("_seed"), F.lit(None).cast("int").alias("base_version"))
        if self.table.folders:
            seed = self.newest(self.by_campaign(self.stored(rows))).filter("is_current")
            rows = rows.unionByName(seed.select(*RAW_DATA_COLUMNS, F.col("valid_from").alias("landed_at"),
                                                F.lit(True).alias("_seed"), F.col("version").alias("base_version")))
        return _versions(self.by_campaign(rows, whole=not self.table.folders))

    def newest(self, rows: DataFrame) -> DataFrame:
        # A version is stored again when it is closed, or when an equal record turns up that landed earlier.
        last = F.struct(~F.col("is_current"), -F.unix_micros("valid_from"))
        return (rows.groupBy("Campaign_ID", "version")
                .agg(F.max_by(F.struct(*HISTORY_COLUMNS), last).alias("r")).select("r.*"))
