"""Taking a faulty delivery back out of the stored warehouse.

Raw rows are stored by the month in which they landed, clean and fact rows by the month of their date.  A
withdrawal works out which clean rows no other delivery brought, and rewrites only the months that held them.
The raw rows go last: as long as they are there, a withdrawal that was stopped can be repeated and finds the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.codebooks import CODE_BOOKS
from marquee.operators import cleaning, star
from marquee.plans.deliveries import DELIVERY, RAW_COLUMNS, RAW_SCHEMA, rows_of_campaigns
from marquee.schema import CLEAN_SCHEMA
from marquee.sources.parts import PartTable
from marquee.sources.store import TableStore


class DeliveredWarehouse:
    """Raw, clean, dimension and fact tables from which single deliveries can be withdrawn."""

    def __init__(self, spark: SparkSession, root: str):
        month = F.date_format("date", "yyyy-MM")
        fact = star.fact_marketing(spark.createDataFrame([], CLEAN_SCHEMA)).schema
        self.raw = PartTable(spark, f"{root}/raw", RAW_SCHEMA, F.date_format("landed_at", "yyyy-MM"))
        self.clean = PartTable(spark, f"{root}/clean", CLEAN_SCHEMA, month)
        self.fact = PartTable(spark, f"{root}/fact", fact, month)
        self.dimensions = TableStore(spark, f"{root}/dimensions")

    def load(self, rows: DataFrame) -> None:
        """Store ``rows`` and everything that is built from them in place of what was there."""
        self.raw.replace("load", rows.select(*RAW_COLUMNS), self.raw.folders)
        self.clean.replace("load", cleaning.clean_campaigns(self.raw.read()), self.clean.folders)
        self._rebuild("load", None)

    def _rebuild(self, run: str, months: list[str] | None) -> None:
        """Facts of ``months`` (of all, if None) and the dimensions, from the stored clean rows."""
        self.fact.replace(run, star.fact_marketing(self.clean.read(months)), self.fact.folders if months is None else months)
        self.dimensions.write("labels", star.distinct_labels(self.clean.read()))
        labels = self.dimensions.read("labels")
        for name, book in CODE_BOOKS.items():
            self.dimensions.write(name, star.dimension_of_labels(labels, book))

    def only_from(self, delivery: str, landed: list[str]) -> DataFrame:
        """Clean rows that ``delivery``, which lies in the months ``landed``, brought and no other one did."""
        own = self.raw.read(landed).filter(F.col(DELIVERY) == delivery)
        # Rows that clean to the same row have the same campaign id, so few others need to be cleaned.
        others = rows_of_campaigns(self.raw.read().filter(F.col(DELIVERY) != delivery), own.select("Campaign_ID"))
        return cleaning.clean_rows(own).subtract(cleaning.clean_rows(others))

    def withdraw(self, delivery: str) -> None:
        """Leave all tables as if ``delivery`` had never come; one that isn't there changes nothing."""
        landed = self.raw.parts_of(self.raw.read().filter(F.col(DELIVERY) == delivery))
        if not landed:
            return
        gone = self.only_from(delivery, landed)
        months = self.clean.parts_of(gone)
        if months:
            self.clean.replace(f"withdraw {delivery}", self.clean.read(months).subtract(gone), months)
            self._rebuild(f"withdraw {delivery}", months)
        self.raw.replace(f"withdraw {delivery}", self.raw.read(landed).filter(F.col(DELIVERY) != delivery), landed)
