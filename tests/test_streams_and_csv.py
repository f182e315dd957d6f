"""Streams over both forms of a stored table, replayed batches, and loss-free CSV."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marquee.session import run_dir
from marquee.sources import csv
from marquee.streaming import queries


def test_csv_keeps_every_text(spark):
    # Made-up values with everything that CSV files tend to lose.
    values = ["a\nb", "a\rb", "\r\n", "\\N", "\\n", "\\", "\\\\b", "", None, ' "quoted", ', "\t", "é"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    path = run_dir(spark, "csv")
    csv.write_csv(rows, path)
    assert dict(map(tuple, csv.read_csv(spark, path, rows.schema).collect())) == dict(enumerate(values))
    assert spark.read.text(path).count() == len(values) + spark.read.text(path).filter(F.col("value") == "i,t").count()


def test_a_late_message_joins_two_sessions(spark):
    def session(start, end, n):
        return (1, datetime(2024, 1, 1, 0, start), datetime(2024, 1, 1, 0, end), n)

    rows = [session(0, 20, 2), session(21, 40, 1), session(15, 25, 1), session(41, 51, 1)]
    frame = spark.createDataFrame(rows, "Campaign_ID long, session_start timestamp, session_end timestamp, messages long")
    got = sorted(map(tuple, queries.merge_sessions(frame, "10 minutes").collect()))
    assert got == [session(0, 40, 4), session(41, 51, 1)]
