"""Mixing documents so that the domains of a corpus reach target weights.

A table of word weights, learned from labelled documents, gives each document its
posterior probability of every domain.  Non-negative rates (how often a document is
used) are then fitted by projected-gradient least squares so that the expected
tokens of each domain, rate times tokens times posterior, match the targets while the
rates stay as near to 1 as they can.  At the optimum a document's rate depends only on its
posteriors, ``max(0, 1 + posteriors . theta)``, so a step needs one aggregation over the
corpus and the driver holds one number for each domain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.language import bounded_sample
from marquee.session import run_dir

SAMPLE_ROWS = 5_000    # labelled documents, about, that the word weights are learned from
WORDS = 3_000          # words with a weight: the most frequent ones of the sample
STEPS = 60
CLOSE = 1e-6           # relative distance from the targets at which the fit ends
GROWTH = 4             # rows that repeating documents may make of one, on average
EVENNESS = 0.7         # default targets: token shares to this power, which lifts small domains


def words(text: Column) -> Column:
    """Lower-case words of a text; two blanks in a row add an empty one, which has no weight."""
    return F.split(F.translate(F.lower(text), "\t\n\x0b\x0c\r", " " * 5), " ")


def word_table(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, size: int = WORDS) -> tuple[list[str], list[tuple]]:
    """Domains, and for each of the ``size`` most frequent words its log-probability in every domain.

    ``labelled`` has ``doc_id``, ``text`` and ``domain``; null ones teach nothing.  The
    entry with the null word holds the log-share of each domain among the documents.
    """
    rows = bounded_sample(labelled.filter("text IS NOT NULL AND domain IS NOT NULL"), sample_rows)
    shares = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains = sorted(shares)
    if not domains:
        return [], []
    one = rows.select("domain", F.explode(words(F.col("text"))).alias("word")).filter("word <> ''")
    # Columns are numbered, as names may differ in case only.
    counts = one.groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                     *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    top = counts.orderBy(F.desc("n"), "word").limit(size).collect()
    n = np.array([[r[f"n{i}"] for i in range(len(domains))] for r in top], float).reshape(len(top), len(domains)) + 0.5
    weights = np.log(n / n.sum(0))
    prior = np.log(np.array([shares[d] for d in domains], float) / sum(shares.values()))
    return domains, [(None, prior.tolist()), *((r["word"], w.tolist()) for r, w in zip(top, weights))]


def posteriors(docs: DataFrame, domains: list[str], table: list[tuple]) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``p``, the posterior of each domain, one row for each id.

    Rows of one id count as one document.  Texts without a known word, null
    and empty ones included, get the domains' shares.  The word table is broadcast;
    it has at most ``WORDS`` + 1 rows.
    """
    spark = docs.sparkSession
    # The last element, null, stands for the document itself: it brings the prior and the word count.
    cut = texts.id_and_text(docs).select("doc_id", words(F.col("text")).alias("words"))
    cut = cut.withColumn("n", F.size(F.array_remove("words", ""))).select(
        "doc_id", "n", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    known = spark.createDataFrame([(w, *v) for w, v in table],
                                  "known string, " + ", ".join(f"w{i} double" for i in range(len(domains))))
    sums = (cut.join(F.broadcast(known), F.col("word").eqNullSafe(F.col("known")))
            .groupBy("doc_id").agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("n_tokens"),
                                   *(F.sum(f"w{i}").alias(f"w{i}") for i in range(len(domains)))))
    best = F.greatest(*(F.col(f"w{i}") for i in range(len(domains))), F.lit(-1e300))
    parts = F.array(*(F.exp(F.col(f"w{i}") - best) for i in range(len(domains))))
    share = F.aggregate("parts", F.lit(0.0), lambda a, x: a + x)
    return sums.withColumn("parts", parts).select(
        "doc_id", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.transform("parts", lambda x: x / share).alias("p"))


def rate(theta: np.ndarray) -> Column:
    move = sum((F.col("p")[i] * float(t) for i, t in enumerate(theta)), F.lit(1.0))
    return F.greatest(move, F.lit(0.0))


def fit_rates(members: DataFrame, targets: np.ndarray) -> np.ndarray:
    """``theta`` whose rates bring the expected tokens of each domain to ``targets``.

    Each step follows the gradient of the squared distance, scaled by the domains' joint
    token weights among documents with a rate above 0, and is halved while it leads away.
    Raises if the targets aren't met, as for a domain that no document belongs to.
    """
    k = len(targets)
    sums = [F.sum(F.col("n_tokens") * F.col("r") * F.col("p")[i]).alias(f"e{i}") for i in range(k)]
    joint = [F.sum(F.when(F.col("r") > 0, F.col("n_tokens") * F.col("p")[i] * F.col("p")[j])).alias(f"g{i}_{j}")
             for i in range(k) for j in range(i, k)]

    def look(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = members.withColumn("r", rate(theta)).agg(*sums, *joint).first()
        g = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
        return np.array([row[f"e{i}"] or 0.0 for i in range(k)]), g

    theta, size = np.zeros(k), max(float(np.abs(targets).max()), 1.0)
    expected, g = look(theta)
    away = np.abs(expected - targets).max() / size
    for _ in range(STEPS):
        if away <= CLOSE:
            return theta
        step, part = np.linalg.lstsq(g, targets - expected, rcond=1e-12)[0], 1.0
        while part > 1e-3:
            new_expected, new_g = look(theta + part * step)
            new_away = np.abs(new_expected - targets).max() / size
            if new_away < away:
                break
            part /= 2
        else:
            break
        theta, expected, g, away = theta + part * step, new_expected, new_g, new_away
    if away > 1e-3:
        raise ValueError(f"the rates miss the targets by {away:.2%}: {targets.tolist()}")
    return theta


def mix(docs: DataFrame, domain: str = "lang", shares: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domain`` (likeliest), ``posteriors`` and ``rate``, one row for each id.

    ``domain`` names the column that labels some documents.  ``shares`` gives each domain's
    target share of the tokens; by default the present shares, evened out.  The total stays as it is.
    An empty table gives no rows; without labels every rate is 1.
    """
    labelled = docs.select("doc_id", "text", F.col(domain).cast("string").alias("domain"))
    domains, table = word_table(labelled)
    if not domains:
        domains, table = ["unknown"], [(None, [0.0])]
    path = run_dir(docs.sparkSession, "mixing")
    posteriors(docs, domains, table).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    have = members.agg(*(F.sum(F.col("n_tokens") * F.col("p")[i]) for i in range(len(domains)))).first()
    have = np.array([x or 0.0 for x in have])
    wanted = np.array([shares.get(d, 0.0) for d in domains]) if shares else have ** EVENNESS
    theta = fit_rates(members, wanted / max(wanted.sum(), 1e-300) * have.sum())
    names = F.array(*map(F.lit, domains))
    return members.select(
        "doc_id", "n_tokens", F.element_at(names, F.array_position("p", F.array_max("p")).cast("int")).alias("domain"),
        F.map_from_arrays(names, "p").alias("posteriors"), rate(theta).alias("rate"))


def apply_rates(docs: DataFrame, mixed: DataFrame, growth: float = GROWTH) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says, so that the token shares meet the targets.

    Rates are scaled so that the lowest one above 0 becomes 1: no document with a rate is lost,
    and documents of scarce domains repeat.  If that made more than ``growth`` rows of one on average, the rates are
    scaled to that total instead, and documents with lower rates stay once.  The fraction of a rate is settled by a
    hash of the id, the same in every run.  Rows with a null id stay as they are.
    """
    rates = mixed.agg(F.min(F.when(F.col("rate") > 0, F.col("rate"))).alias("lowest"), F.avg("rate").alias("mean")).first()
    once = max(rates["lowest"] or 1.0, (rates["mean"] or 0.0) / growth)
    share = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.greatest(F.floor(F.col("rate") / once + 1e-9 + share), (F.col("rate") > 0).cast("bigint"))
    times = mixed.select("doc_id", copies.cast("int").alias("_times"))
    rows = docs.join(times, "doc_id", "left").withColumn("_times", F.coalesce("_times", F.lit(1)))
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*docs.columns)


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates that even out the languages of the whole document table."""
    return mix(texts.documents(spark, base_dir))
