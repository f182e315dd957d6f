"""Models: campaign segments, drivers of a campaign metric, and the chance of a term deposit.

They train on the executors.  Only model parameters and sums over labels reach the driver:
five centroids of three numbers, a logistic model's coefficients, or the counts of label pairs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.bank import CATEGORICAL, NUMERIC, model_frame

SEGMENT_FEATURES = ["conversion_rate", "roi", "engagement_score"]
# Labels of a wide outcome row that may drive its results.
DRIVERS = ["campaign_type_name", "company_name", "audience_type", "channel_type", "language_type", "customer_segment_type"]
# Standard deviations by which a centroid may still move in the last round.
SETTLED = 1e-7
# Parts that clients are dealt into; each part is scored by a model of the others.
FOLDS = 3


def _standardised(clean: DataFrame, features: list[str]) -> DataFrame:
    stats = clean.agg(*[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
                      *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features]).first()
    cols = [F.col("campaign_id")]
    for f in features:
        sd = stats[f"s_{f}"] or 1.0
        cols.append(((F.col(f).cast("double") - F.lit(stats[f"m_{f}"])) / F.lit(sd)).alias(f"z_{f}"))
    return clean.select(*cols)


def _distances(centroids: list[list[float]], features: list[str]) -> list[Column]:
    return [F.sqrt(sum((F.col(f"z_{f}") - F.lit(c[j])) ** 2 for j, f in enumerate(features)))
            for c in centroids]


def _nearest(distances: list[Column]) -> Column:
    best = F.least(*distances)
    expr = None
    for i, d in enumerate(distances):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def kmeans_segments(clean: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 100,
                    features: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Cluster clean rows into ``k`` segments of standardised features; a Lloyd fixed point.

    Spark ML's k-means|| gives the start; Lloyd rounds then run as plain
    DataFrame aggregates until no centroid moves by more than ``SETTLED``.  Every
    centroid is exactly the mean of its rows, and no other one is nearer to a row than
    its own by more than twice that.  Each round is one pass over the features, which are
    computed once: assign under the current centroids and average per cluster.
    """
    z = _standardised(clean.select("campaign_id", *features).persist(), features)
    zcols = [f"z_{f}" for f in features]
    vectors = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="features").fit(vectors)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        stats = (z.groupBy(_nearest(_distances(centroids, features)).alias("cluster"))
                 .agg(*[F.avg(c).alias(c) for c in zcols])
                 .collect())
        new = [list(c) for c in centroids]
        for row in stats:
            new[row["cluster"]] = [float(row[c]) for c in zcols]
        previous, centroids = centroids, new
        if len(stats) == k and max(map(math.dist, previous, centroids)) <= SETTLED:
            break
    else:
        raise RuntimeError(f"no stable assignment to {k} non-empty segments after {max_rounds} rounds")
    result = z.withColumn("cluster", _nearest(_distances(previous, features)))  # the rows that the centroids are means of
    dist = _distances(centroids, features)
    own = None
    for i, d in enumerate(dist):
        own = F.when(F.col("cluster") == i, d) if own is None else own.when(F.col("cluster") == i, d)
    out = result.select("campaign_id", F.col("cluster").cast("int"), own.alias("distance"))
    return out


def propensity_pipeline(penalty: float = 0.0) -> Pipeline:
    """Indexing, encoding, imputation, scaling and a logistic regression; a ``penalty`` tames the effects of rare values."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    extra = [f"{c}_missing" for c in NUMERIC] + ["never_contacted", "log_duration"]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC + ["log_duration"], outputCols=imputed + ["log_duration_imp"],
                strategy="median"),
        VectorAssembler(inputCols=imputed + ["log_duration_imp"] + [e for e in extra if e != "log_duration"],
                        outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=encoded + ["numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, maxIter=200,
                           tol=1e-8),
    ])


def train_propensity(contacts: DataFrame, model_path: str, holdout_mod: int = 5):
    """Train on labelled clients whose id is not a multiple of ``holdout_mod``; score every client.

    Returns (scores, metrics): one score per distinct client, and held-out
    AUC of the model and of call duration alone.  The fitted pipeline is
    saved at ``model_path``.
    """
    frame = model_frame(contacts)
    labelled = frame.filter(F.col("y").isNotNull())
    train = labelled.filter(F.col("client_id") % holdout_mod != 0)
    test = labelled.filter(F.col("client_id") % holdout_mod == 0)
    model = propensity_pipeline().fit(train)
    model.write().save(model_path)
    scored = model.transform(frame).withColumn("score", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                              metricName="areaUnderROC")
    held_out = scored.filter(F.col("y").isNotNull() & (F.col("client_id") % holdout_mod == 0))
    metrics = {
        "held_out_auc": evaluator.evaluate(held_out),
        "duration_auc": evaluator.evaluate(test.withColumn("score", F.col("duration"))),
    }
    scores = scored.groupBy("client_id").agg(F.max("score").cast("double").alias("score"))
    return scores, metrics


def label_effects(rows: DataFrame, metric: str, features: list[str]) -> DataFrame:
    """What each label of each feature adds to ``metric`` when the other features stay equal.

    A base and one effect for each label are fitted by least squares over all rows with a finite metric,
    with the square of every effect as penalty.  NULL is a label of its own.  The fit needs only how many rows each
    pair of labels shares and the metric's sum for each label.  Those come from one aggregation over the rows, so
    the driver solves a system as large as the features' code books, whatever the number of rows.

    Returns ``feature``, ``label``, ``rows``, ``mean`` and ``effect``; the row of feature ``base`` has the overall
    figures.  No rows without any finite metric.
    """
    value = F.col(metric).cast("double")
    finite = rows.filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    cells = finite.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    own = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).alias("label")) for i, f in enumerate(features)])
    pairs = (cells.select("n", "total", own.alias("own")).withColumn("a", F.explode("own")).withColumn("b", F.explode("own"))
             .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    spark, schema = rows.sparkSession, "feature string, label string, rows bigint, mean double, effect double"
    if not pairs:
        return spark.createDataFrame([], schema)

    single = {tuple(p["a"]): p for p in pairs if p["a"] == p["b"]}
    labels = sorted(single, key=lambda x: (x[0], x[1] is not None, x[1] or ""))
    at = {label: i for i, label in enumerate(labels)}
    shared = np.zeros((len(labels), len(labels)))
    for p in pairs:
        shared[at[tuple(p["a"])], at[tuple(p["b"])]] = p["n"]
    n = np.diag(shared)
    first = [i for i, (f, _) in enumerate(labels) if f == 0]
    count = sum(single[labels[i]]["n"] for i in first)
    mean = sum(single[labels[i]]["total"] for i in first) / count
    above = np.array([single[x]["total"] for x in labels]) - mean * n

    # At the optimum the effects of a feature add up to 0.  Solving for what is free under that rule keeps
    # the system well conditioned for any number of rows.
    free = []
    for f in range(len(features)):
        mine = [i for i, x in enumerate(labels) if x[0] == f]
        for k in range(1, len(mine)):
            column = np.zeros(len(labels))
            column[mine[:k]], column[mine[k]] = 1, -k
            free.append(column / np.sqrt(k * (k + 1)))
    basis = np.array(free).reshape(len(free), len(labels)).T
    centred = shared - np.outer(n, n) / count
    effects = basis @ np.linalg.solve(basis.T @ centred @ basis + np.eye(len(free)), basis.T @ above)
    base = mean - float(n @ effects) / count
    found = [(features[f], label, single[f, label]["n"], single[f, label]["total"] / single[f, label]["n"], float(e))
             for (f, label), e in zip(labels, effects)]
    return spark.createDataFrame([*found, ("base", None, count, mean, base)], schema)


def score_before_call(contacts: DataFrame, folder: str, folds: int = FOLDS) -> DataFrame:
    """``client_id``, ``y`` and ``score``, the chance of a deposit by what is known before the next call.

    Clients are dealt into ``folds`` parts by a hash of their id, and each part is scored by a model that
    learned from the other parts only, so no client's own outcome is in their score.  The call's length is known
    only afterwards and is blanked out.  The models are stored in ``folder``.  Raises ValueError if
    a part has no labelled clients to learn from.
    """
    spark = contacts.sparkSession
    part = F.pmod(F.xxhash64("client_id"), F.lit(folds))
    model_frame(contacts.withColumn("duration", F.lit(0))).withColumn("part", part).write.parquet(f"{folder}/clients")
    clients = spark.read.parquet(f"{folder}/clients")
    scored = []
    for i in range(folds):
        known = clients.filter((F.col("part") != i) & F.col("y").isNotNull())
        if known.isEmpty():
            raise ValueError(f"no labelled clients outside part {i} of {folds}")
        model = propensity_pipeline(penalty=0.001).fit(known)
        model.write().save(f"{folder}/models/{i}")
        scored.append(model.transform(clients.filter(F.col("part") == i))
                      .select("client_id", "y", vector_to_array("probability")[1].alias("score")))
    every = scored[0]
    for one in scored[1:]:
        every = every.unionAll(one)
    return every.groupBy("client_id").agg(F.max("y").alias("y"), F.max("score").alias("score"))


def ranked(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with ``rank``, their place 1, 2, 3 ... by ``order`` across the whole table.

    The rows are sorted into ranges and stored in ``folder``.  A row's rank is its place in its range plus the size of
    the ranges before it, so no task sorts the whole table.
    """
    # The generated id holds the range in its upper bits and the place in it in the lower 33.
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder))
    placed = (rows.sparkSession.read.parquet(folder)
              .withColumn("_range", F.shiftright("_id", 33)).withColumn("_place", F.col("_id").bitwiseAND((1 << 33) - 1)))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(before, F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(starts), "_range")
            .withColumn("rank", F.col("_before") + F.col("_place") + 1).drop("_id", "_range", "_place", "_before"))


def deposit_call_plan(contacts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All clients in the order in which to call them, and what the plan would have reached.

    The plan has ``client_id``, ``score``, ``call_rank`` and ``call_group``, the tenth of all clients that the rank
    falls in.  The gains have, for each group, its ``clients`` and known ``deposits``, and ``deposits_reached``, the share
    of all known deposits that calls up to this group reach.
    """
    placed = ranked(score_before_call(contacts, folder), [F.desc("score"), F.asc("client_id")], f"{folder}/ranked")
    clients = placed.count()
    placed = placed.withColumn("call_group", F.expr(f"(10 * rank + {clients} - 1) div {max(clients, 1)}").cast("int"))
    groups = placed.groupBy("call_group").agg(F.count(F.lit(1)).alias("clients"), F.count_if(F.col("y") == "yes").alias("deposits"))
    so_far = Window.orderBy("call_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.orderBy("call_group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("deposits").over(everyone)
    gains = groups.withColumn("deposits_reached", F.when(total > 0, F.sum("deposits").over(so_far) / total))
    return placed.select("client_id", "score", F.col("rank").alias("call_rank"), "call_group"), gains
