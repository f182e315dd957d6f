"""Term-deposit analyses over the bank contact extract.

The extract has exact duplicate rows; every analysis keeps each row once.
Feature analyses unpivot the client features into (feature, value) pairs so
that all features are counted by one aggregate over one scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.star import month_start

# Categorical client and call features.
CATEGORICAL = ["job", "marital", "education", "credit", "housing", "loan", "contact", "day_of_week",
               "poutcome"]
# Numeric client, call and economic features.
NUMERIC = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
           "cons_conf_idx", "euribor3m", "nr_employed"]
# pdays value that means "never contacted before".
NEVER_CONTACTED = 999


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    """Each exact row once."""
    return contacts.dropDuplicates()


def is_yes(column: str = "y"):
    return F.coalesce(F.col(column) == "yes", F.lit(False))


def unpivot_features(df: DataFrame, features: list[str], extra: list[str]) -> DataFrame:
    """(feature, value, *extra) rows, one per input row and feature; values as text."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
    ])).alias("p")
    return df.select(pairs, *extra).select("p.*", *extra)


def deposit_feature_lift(contacts: DataFrame, features: list[str] = CATEGORICAL) -> DataFrame:
    """Deposit rate and lift over the overall rate for each value of each feature.

    Rows with a NULL outcome are left out; a NULL feature value is its own
    group.  The overall rate is a scalar subquery over the same rows.
    """
    labelled = distinct_contacts(contacts).filter(F.col("y").isNotNull())
    overall = labelled.select(F.avg(is_yes().cast("double"))).scalar()
    counts = (unpivot_features(labelled, features, ["y"])
              .groupBy("feature", "value")
              .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                   F.count_if(is_yes()).cast("bigint").alias("deposits")))
    rate = F.col("deposits") / F.col("contacts")
    return counts.select("feature", "value", "contacts", "deposits", rate.cast("double").alias("rate"),
                         (rate / overall).cast("double").alias("lift"))


def deposit_rate_by_month(contacts: DataFrame) -> DataFrame:
    """Contacts, labelled contacts, deposits, take-up rate and mean call length per month."""
    labelled = F.count(F.col("y"))
    deposits = F.count_if(is_yes())
    return (distinct_contacts(contacts)
            .groupBy(month_start("date").alias("month_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                 labelled.cast("bigint").alias("labelled"),
                 deposits.cast("bigint").alias("deposits"),
                 F.when(labelled > 0, deposits / labelled).cast("double").alias("rate"),
                 F.avg(F.col("duration").cast("double")).alias("mean_call_seconds")))


def profile(contacts: DataFrame) -> DataFrame:
    """Per column: NULLs, exact 'unknown' values and distinct non-NULL values; plus duplicates.

    The columns are unpivoted to (column_name, value-as-text) and reduced by
    (column, value) first, so each column's distinct count comes from one
    shuffle of already-reduced pairs instead of one distinct aggregate per
    column.  Text is compared as is; numbers and dates keep distinct text.
    """
    types = {f.name: f.dataType.simpleString() for f in contacts.schema.fields}
    text_columns = {c for c, t in types.items() if t == "string"}
    columns = contacts.columns

    def as_text(c: str):
        # Adding +0.0 folds -0.0 into 0.0, so equal numbers give equal text.
        value = F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c)
        return value.cast("string")

    pairs = contacts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"),
                 F.lit(c in text_columns).alias("is_text"))
        for c in columns])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    per_column = (per_value.groupBy("column_name")
                  .agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint")
                       .alias("nulls"),
                       F.sum(F.when(F.col("is_text") & (F.col("value") == "unknown"), F.col("n"))
                             .otherwise(0)).cast("bigint").alias("unknowns"),
                       F.count(F.col("value")).cast("bigint").alias("distinct_values")))
    rows = contacts.select(F.count(F.lit(1))).scalar()
    distinct_rows = contacts.distinct().select(F.count(F.lit(1))).scalar()
    whole = contacts.sparkSession.range(1).select(
        F.lit("*").alias("column_name"), (rows - distinct_rows).cast("bigint").alias("nulls"),
        F.lit(0).cast("bigint").alias("unknowns"), distinct_rows.cast("bigint").alias("distinct_values"))
    return per_column.unionByName(whole)


def model_frame(contacts: DataFrame) -> DataFrame:
    """Contacts with model inputs: categorical NULLs as their own level, numeric NULL flags."""
    cols = [F.col("client_id"), F.col("y")]
    cols += [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL]
    cols += [F.col(c).cast("double").alias(c) for c in NUMERIC]
    cols += [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    cols += [(F.col("pdays") == NEVER_CONTACTED).cast("double").alias("never_contacted"),
             F.log1p(F.greatest(F.col("duration").cast("double"), F.lit(0.0))).alias("log_duration"),
             is_yes().cast("double").alias("label")]
    return distinct_contacts(contacts).select(*cols)


def feature_importance(contacts: DataFrame, buckets: int = 10) -> DataFrame:
    """Rank every client and call feature by mutual information with the deposit outcome.

    Numeric features are cut into ``buckets`` quantile bins (NULL its own
    bin), categorical features use their values.  Mutual information and the
    information value are computed from (feature, bin, outcome) counts of one
    aggregate; no feature is collected to the driver.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    labelled = distinct_contacts(contacts).filter(F.col("y").isNotNull())
    numeric = [c for c in NUMERIC if c in labelled.columns]
    binned = labelled.select("y", *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in numeric])
    discretizer = QuantileDiscretizer(inputCols=numeric, outputCols=[f"{c}_bin" for c in numeric],
                                      numBuckets=buckets, handleInvalid="keep", relativeError=0.001)
    binned = discretizer.fit(binned).transform(binned)
    binned = binned.select("y", *CATEGORICAL,
                           *[F.when(F.col(c).isNull(), F.lit(None))
                             .otherwise(F.col(f"{c}_bin")).alias(c) for c in numeric])
    counts = (unpivot_features(binned, CATEGORICAL + numeric, ["y"])
              .groupBy("feature", "value")
              .agg(F.count_if(is_yes()).alias("yes"), F.count_if(~is_yes()).alias("no")))
    totals = labelled.agg(F.count_if(is_yes()).alias("t_yes"), F.count_if(~is_yes()).alias("t_no"))
    t = totals.first()
    t_yes, t_no = float(t["t_yes"]), float(t["t_no"])
    n = t_yes + t_no
    p_yes, p_no = t_yes / n, t_no / n
    p_v = (F.col("yes") + F.col("no")) / n
    joint_yes, joint_no = F.col("yes") / n, F.col("no") / n
    mi_term = (F.when(joint_yes > 0, joint_yes * F.log(joint_yes / (p_v * p_yes))).otherwise(0.0)
               + F.when(joint_no > 0, joint_no * F.log(joint_no / (p_v * p_no))).otherwise(0.0))
    smooth_yes = (F.col("yes") + 0.5) / (t_yes + 0.5)
    smooth_no = (F.col("no") + 0.5) / (t_no + 0.5)
    iv_term = (smooth_yes - smooth_no) * F.log(smooth_yes / smooth_no)
    per_feature = (counts.groupBy("feature")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("levels"),
                        F.sum(mi_term).alias("mutual_information"),
                        F.sum(iv_term).alias("information_value")))
    kind = F.when(F.col("feature").isin(numeric), F.lit("numeric")).otherwise(F.lit("categorical"))
    entropy_y = -(p_yes * math.log(p_yes) + p_no * math.log(p_no)) if 0 < p_yes < 1 else 0.0
    w = Window.orderBy(F.col("mutual_information").desc(), F.col("feature"))
    return (per_feature
            .withColumn("kind", kind)
            .withColumn("uncertainty_reduction",
                        F.col("mutual_information") / F.lit(entropy_y) if entropy_y > 0 else F.lit(None))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "feature", "kind", "levels", "mutual_information", "uncertainty_reduction",
                    "information_value"))

