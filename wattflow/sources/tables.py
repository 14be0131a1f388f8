"""Reading the feed and rule tables by name.

A tables folder holds one Parquet dataset per table, named `<table>.parquet`.
Only the columns and rows an operator uses are read: projections and filters
written after `read_table` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "contract_events",
    "periodic_readings",
    "billed_energy",
    "network_invoice_lines",
    "case_milestones",
    "erp_orders",
    "erp_invoice_lines",
    "tariff_grid",
    "tax_rates",
    "feed_archives",
    "feed_documents",
    "other_documents",
    "archive_files",
    "archive_keys",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed or rule table by name; an unknown name raises."""
    if name not in FEED_TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(FEED_TABLES)}")
    return spark.read.parquet(table_path(tables_dir, name))
