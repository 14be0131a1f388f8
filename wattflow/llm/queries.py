"""Corpus jobs over the tables of one folder, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattflow.llm import clusters, decontaminate, fingerprints, language, lines, mixture, near_duplicates, passages, phrases, quality, sanitise, search, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that passages of benchmark items cover."""
    return decontaminate.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets overlap by 80 percent or more."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"), shingle=2)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that other documents repeat, and what is left without them."""
    return lines.repeated_line_report(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixture.mixing_report(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, before and after replacing half of it."""
    return fingerprints.fingerprint_report(_table(spark, tables_dir, "documents"))


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in 13-word phrases that an earlier document has, and what is left without them."""
    return phrases.repeated_phrase_report(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of each document and its share of the text."""
    return language.language_report(_table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the passages and the class of documents that have each."""
    return passages.shared_passage_report(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the words that reveal it."""
    return sanitise.personal_data_report(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by text and by page metadata."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages as read back from WARC archives in which equal payloads are stored once."""
    return warc.archive_report(_table(spark, tables_dir, "pages"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding and how far it lies from the centroid."""
    return clusters.cluster_report(_table(spark, tables_dir, "embeddings"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
