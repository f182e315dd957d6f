"""Toxicity scores from a weighted finite-state pattern grammar.

Five small transducers read a text.  The *insult* and *threat* transducers accept
word beginnings and emit their weight; the *target*, *negation* and *reported
speech* transducers emit marks.  They are composed clause by clause: a clause
counts only if it holds an insult, or a threat with a target, and the marks in it
decide which path it takes (plain, aimed at someone, negated, reported).  The score is a
logistic function of the weight that went through each path, so a word on its own
never decides.

Built-in word lists give the grammar its base.  Labelled documents add word
beginnings that occur in toxic texts far more often than in others, and fit the
path weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.language import bounded_sample, training_part
from marquee.sources.tables import read_table

# Common insults and threats, by the beginning of the word; English, German, French, Spanish.
INSULTS = ("asshole bastard bitch clown cretin creep disgusting dumbass filth freak garbage idiot imbecile jerk "
           "loser lowlife moron pathetic pig scum shithead slut stupid trash vermin worthless "
           "abschaum arschloch blödmann depp dummkopf idiotin mistkerl trottel versager wertlos "
           "abruti connard crétin débile imbécile minable ordure raté salaud "
           "basura cabrón escoria estúpid gilipollas idiota inútil patétic").split()
THREATS = ("kill hurt destroy murder strangle stab shoot umbring töte verprügel tuer frapper égorger "
           "matar mataré golpear apuñal").split()
TARGETS = "you your you're they them he him she her du dich dir ihr euch tu te toi vous tú usted ustedes vosotros".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = ("said says saying wrote writes quoted called reported allegedly sagte sagt schrieb angeblich "
           "dit disait écrit dijo dice escribió").split()

PATHS = ("plain", "aimed", "negated", "reported")
#: Bias and path weights that the fit starts from and is drawn to.
PRIOR = np.array([-3.0, 2.5, 3.0, 1.0, 1.0])
SAMPLE_ROWS = 20_000    # labelled documents, about, that the grammar is learned from
CANDIDATES = 50_000     # word beginnings of toxic documents that are weighed against the others
STEM_LENGTHS = (4, 5, 6, 7)
THRESHOLD = 0.7

WORD = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.!?;:,\n]+")


def acceptor(stems: list[str]) -> str:
    """A pattern that accepts the shortest of ``stems`` at its place, letter by letter as a shared-prefix automaton."""
    tree: dict = {}
    for stem in sorted(set(stems), key=len):
        node = tree
        for c in stem:
            if "" in node:
                break  # a shorter stem accepts already
            node = node.setdefault(c, {})
        else:
            node[""] = {}

    def pattern(node: dict) -> str:
        if "" in node:
            return ""
        arcs = [re.escape(c) + pattern(below) for c, below in sorted(node.items())]
        return arcs[0] if len(arcs) == 1 else "(?:" + "|".join(arcs) + ")"

    return pattern(tree) if tree else r"(?!)"


@dataclass
class Grammar:
    """Weights of the insult stems, the threat stems, and the bias and path weights of the score."""

    insults: dict[str, float]
    paths: np.ndarray

    def compile(self) -> "Grammar":
        self.weights = {**dict.fromkeys(THREATS, 1.0), **self.insults}
        self.find = re.compile(r"(?<!\w)" + f"(?:{acceptor(list(self.weights))})").finditer
        return self

    def features(self, text: str) -> list[float]:
        """Weight that went through each path, damped so that a long text doesn't win by length alone."""
        text = text.lower()
        hits = [(m.start(), m.group()) for m in self.find(text)]
        total = dict.fromkeys(PATHS, 0.0)
        if hits:
            ends = [m.end() for m in CLAUSE_END.finditer(text)]
            clauses: dict[tuple[int, int], list[str]] = {}
            for at, stem in hits:
                k = int(np.searchsorted(ends, at, "right"))
                clause = (ends[k - 1] if k else 0, ends[k] if k < len(ends) else len(text))
                clauses.setdefault(clause, []).append(stem)
            for (a, b), stems in clauses.items():
                words = set(WORD.findall(text[a:b]))
                aimed = not words.isdisjoint(TARGETS)
                weight = sum(self.weights[s] for s in stems if aimed or s in self.insults)
                path = ("reported" if not words.isdisjoint(REPORTS) else "negated" if not words.isdisjoint(NEGATIONS)
                        else "aimed" if aimed else "plain")
                total[path] += weight
        return [float(np.log1p(total[p])) for p in PATHS]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.paths[0] + np.dot(self.paths[1:], self.features(text))))))


def stems_of(text: str) -> set[str]:
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n}


def stem_counts(rows: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many of ``rows`` each word beginning occurs (only the ``wanted`` ones, if given)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                n.update(stems_of(text) if wanted is None else stems_of(text) & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64())],
                                             ["stem", "n"])

    return rows.select("text").mapInArrow(count, "stem string, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))


def learned_insults(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Word beginnings whose log-odds of a toxic text are surely high, each weighted by that lower bound.

    The bound lies three standard errors below the estimate, as thousands of
    beginnings are weighed at once.  A longer beginning is left out where a shorter
    one is accepted.
    """
    found: dict[str, float] = {}
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        a, b = toxic[stem] + 0.5, clean.get(stem, 0) + 0.5
        low = np.log(a / (n_toxic + 1)) - np.log(b / (n_clean + 1)) - 3 * np.sqrt(1 / a + 1 / b)
        if low > 0.5 and a > 4 * b and not any(stem[:n] in found for n in range(min(STEM_LENGTHS), len(stem))):
            found[stem] = float(min(low, 3.0))
    return found


def fit_paths(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Bias and path weights by Newton steps of a logistic regression drawn to ``PRIOR``; weights stay positive."""
    x, w = np.column_stack([np.ones(len(x)), x]), PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w[1:] = np.maximum(w[1:], 0.0)
    return w


def learn_grammar(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """The grammar after learning from ``labelled`` (``doc_id``, ``text``, ``toxic``), about ``sample_rows`` rows of it.

    Rows with a null text or label teach nothing; without any row the built-in
    grammar remains.  The driver receives at most ``CANDIDATES`` counts and one line of
    path totals for each sampled row.
    """
    rows = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    rows = bounded_sample(rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), sample_rows)
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    counts = stem_counts(rows.filter("toxic = 1"), None).filter("n >= 4").orderBy(F.desc("n"), "stem").limit(CANDIDATES)
    toxic = {r["stem"]: r["n"] for r in counts.collect()}
    clean = {r["stem"]: r["n"] for r in stem_counts(rows.filter("toxic = 0"), frozenset(toxic)).collect()}
    insults = {**dict.fromkeys(INSULTS, 1.5), **learned_insults(toxic, clean, size.get(1, 0), size.get(0, 0))}
    grammar = Grammar(insults, PRIOR)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(grammar.insults, grammar.paths).compile()
        for batch in batches:
            found = pa.array([own.features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["x", "y"])

    seen = rows.select("text", "toxic").mapInArrow(totals, "x array<double>, y int").collect()
    if size.get(1) and size.get(0):
        grammar.paths = fit_paths(np.array([r["x"] for r in seen]), np.array([r["y"] for r in seen], float))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of each row, from its whole text.

    Null and empty texts score what the bias alone gives.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(grammar.insults, grammar.paths).compile()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([own.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    rows = texts.id_and_text(docs).mapInArrow(score, "doc_id bigint, score double")
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the training part of the labelled ones."""
    docs = texts.documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").filter(training_part())
    # Sampled before the join, the labels are about SAMPLE_ROWS rows at most, and no text has to be shuffled.
    labels = bounded_sample(labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL"), SAMPLE_ROWS)
    grammar = learn_grammar(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    found = score_toxicity(docs, grammar)
    return found.select("doc_id", (~training_part()).alias("held_out"), "score", "predicted")
