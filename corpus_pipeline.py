"""From raw documents to a training mix, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next one reads it.  All but the last return the columns of
`documents`; the last returns each document as often as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattflow.llm import decontaminate, language, lines, mixture, near_duplicates
from wattflow.sources.storage import write_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language can be found."""
    return language.drop_unknown_languages(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that later documents repeat; n_chars follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as their source's target weight asks for."""
    return mixture.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", free_of_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), spark, f"corpus-{name}")
    return docs
