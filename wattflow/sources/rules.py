"""Rule tables from CSV: the network tariff grid and tax-rate histories.

Rule files are small versioned tables with effective dates.  They are read
with an explicit schema (never inferred), option codes are trimmed, numbers
cast, and dates read as civil (Paris) midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_midnight
from wattflow.functions.codes import REGISTERS

GRID_NUMBERS = ["cg", "cc", "b", "b_hph", "b_hch", "b_hpb", "b_hcb", *[f"c_{r}" for r in REGISTERS], "cmdps"]


def _civil_day(c: str) -> F.Column:
    return civil_midnight(F.try_to_date(F.trim(F.col(c))))


def read_tariff_grid(spark: SparkSession, path: str) -> DataFrame:
    """Tariff grid CSV (header) to the grid layout: trimmed option, civil start/end, doubles."""
    cols = ["Formule_Tarifaire_Acheminement", "start", "end", *GRID_NUMBERS, "reference"]
    raw = spark.read.csv(path, header=True, schema=", ".join(f"{c} string" for c in cols))
    return raw.select(
        F.trim("Formule_Tarifaire_Acheminement").alias("formule_tarifaire_acheminement"),
        _civil_day("start").alias("start"),
        _civil_day("end").alias("end"),
        *[F.trim(F.col(c)).try_cast("double").alias(c) for c in GRID_NUMBERS],
        F.trim("reference").alias("reference"),
    )


def read_rate_history(spark: SparkSession, path: str, tax: str, rate_column: str) -> DataFrame:
    """Rate-history CSV (start, <rate_column>, reference) to the tax_rates layout."""
    raw = spark.read.csv(path, header=True, schema=f"start string, {rate_column} string, reference string")
    return raw.select(
        F.lit(tax).alias("tax"),
        _civil_day("start").alias("start"),
        F.trim(F.col(rate_column)).try_cast("double").alias("rate"),
        F.trim("reference").alias("reference"),
    )
