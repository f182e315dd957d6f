"""Drivers of a metric against a direct solution, and the call plan against its rules."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import models
from marquee.session import run_dir
from marquee.sources import tables
from tests.conftest import data_root


def test_label_effects_equal_a_direct_solution(spark):
    # Made-up rows: two features that go together, a NULL label, a rare label, and metrics that are not finite.
    rng = np.random.default_rng(5)
    colour = [[None, "red", "blue"][i] for i in rng.integers(0, 3, 400)] + ["green"]
    shape = ["round" if c == "red" or r < 0.3 else "flat" for c, r in zip(colour, rng.random(401))]
    y = [float(3.0 + 2 * (c == "red") - (s == "flat") + e) for c, s, e in zip(colour, shape, rng.normal(0, 1, 401))]
    odd = [("red", "flat", float("nan")), ("red", "flat", float("inf")), ("white", "flat", None)]
    rows = spark.createDataFrame([*zip(colour, shape, y), *odd], "colour string, shape string, y double")
    got = {(r["feature"], r["label"]): r for r in models.label_effects(rows, "y", ["colour", "shape"]).collect()}

    names = [("colour", c) for c in (None, "blue", "green", "red")] + [("shape", s) for s in ("flat", "round")]
    x = np.array([[1.0] + [float((c if f == "colour" else s) == v) for f, v in names] for c, s in zip(colour, shape)])
    penalty = np.diag([0.0] + [1.0] * len(names))
    direct = np.linalg.solve(x.T @ x + penalty, x.T @ np.array(y))
    assert set(got) == {("base", None), *names}
    assert np.allclose([got[k]["effect"] for k in [("base", None), *names]], direct, atol=1e-9)
    assert abs(sum(got[k]["effect"] for k in names[:4])) < 1e-9
    assert got["base", None]["rows"] == 401 and got["colour", "green"]["rows"] == 1
    assert np.isclose(got["colour", "green"]["mean"], y[-1])


def test_label_effects_of_nothing_and_of_one_label(spark):
    rows = spark.createDataFrame([("a", 2.0), ("a", 4.0)], "f string, y double")
    assert models.label_effects(rows.filter("y > 9"), "y", ["f"]).count() == 0
    got = {r["feature"]: (r["rows"], r["effect"]) for r in models.label_effects(rows, "y", ["f"]).collect()}
    assert got == {"f": (2, 0.0), "base": (2, 3.0)}


def test_ranks_run_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("a"), "id").repartition(5)
    got = models.ranked(rows, [F.desc("a"), F.asc("id")], run_dir(spark, "ranked")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r["a"], r["id"]) for r in got] == sorted(((i % 7, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))


def test_call_plan_reaches_most_deposits_and_ignores_call_length(spark):
    contacts = tables.bank_contacts(spark, os.path.join(data_root(), "sf0.01"))
    plan, gains = models.deposit_call_plan(contacts, run_dir(spark, "plan"))
    got = plan.toPandas().sort_values("call_rank")
    n = contacts.select("client_id").distinct().count()
    assert got["call_rank"].tolist() == list(range(1, n + 1)) and got["client_id"].is_unique
    assert (got["call_group"] == np.ceil(10 * got["call_rank"] / n)).all() and got["score"].is_monotonic_decreasing
    reached = gains.orderBy("call_group").toPandas()
    assert reached["clients"].sum() == n and reached["deposits_reached"].iloc[-1] == 1
    assert reached["deposits_reached"].iloc[2] >= 0.4
    known = contacts.filter("y IS NOT NULL").select("client_id", "y").distinct().toPandas().merge(got, on="client_id")
    yes = (known["y"] == "yes").to_numpy()
    assert abs(known["score"].mean() - yes.mean()) <= 0.02
    ranks = known["score"].rank().to_numpy()
    assert (ranks[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum()) >= 0.6

    other = contacts.withColumn("duration", F.col("client_id") % 900)
    again, _ = models.deposit_call_plan(other, run_dir(spark, "plan"))
    both = got.merge(again.toPandas(), on="client_id")
    assert np.allclose(both["score_x"], both["score_y"], atol=1e-6)
