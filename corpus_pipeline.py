"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is stored
before the next stage reads it, so a lost executor costs a part of one stage.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, jaccard_join, language, mixing, token_table, tokenizer
from marquee.session import run_dir
from marquee.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Identify the language of every text and drop those without a letter, which have none."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard_join.one_of_each_class(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, base_dir, "benchmark"))


def even_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the token shares meet their targets."""
    return mixing.apply_rates(docs, mixing.mix(docs))


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Store the token ids of all documents and return the index of the stored table."""
    return token_table.write_documents(spark, docs, tokenizer.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", near_copies),
    ("benchmark decontamination", benchmark_free),
    ("language mixing", even_languages),
    ("token table", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
