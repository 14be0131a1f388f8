"""Rebuild the feed tables and marts from landed documents in one run.

Documents are landed (latest delivery per file name), flattened per feed,
conformed to the contract-events and periodic-readings layouts and fed to the
same billing run as the stored tables.  Every table is written to the work
folder; the result lists them with their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_datetime_text
from wattflow.functions.codes import REGISTERS
from wattflow.operators import audit
from wattflow.plans.context import BillingRun
from wattflow.sources import documents
from wattflow.sources.storage import write_table

INDEXES = [f"index_{r}_kwh" for r in REGISTERS]


def daily_readings(landed: DataFrame) -> DataFrame:
    """R151 flattened rows in the periodic-readings layout."""
    return documents.flatten_r151(landed).join(
        landed.select(F.col("file_name").alias("_f"), "modification_date"),
        F.split_part(F.col("occurrence_id"), F.lit("#"), F.lit(1)) == F.col("_f"),
    ).select(
        "occurrence_id", F.col("_f").alias("file_name"), "modification_date", F.lit("R151").alias("flux"), "pdl",
        "date_releve", F.lit(None).cast("string").alias("type_releve"), F.lit(None).cast("string").alias("statut_releve"),
        "id_calendrier_distributeur", "id_calendrier_fournisseur", F.lit("kWh").alias("unite"), *INDEXES,
    )


def readings_from_documents(landed: DataFrame) -> DataFrame:
    """R151 and R64 flattened rows in the periodic-readings layout."""
    r64 = documents.flatten_r64(landed).join(
        landed.select(F.col("file_name").alias("_f"), "modification_date"), F.col("file_name") == F.col("_f")
    ).select(
        F.concat_ws("#", "file_name", "pdl", "type_releve", civil_datetime_text("date_releve")).alias("occurrence_id"),
        "file_name", "modification_date", F.lit("R64").alias("flux"), "pdl", "date_releve", "type_releve",
        F.lit(None).cast("string").alias("statut_releve"), "id_calendrier_distributeur",
        F.lit(None).cast("string").alias("id_calendrier_fournisseur"), F.lit("kWh").alias("unite"), *INDEXES,
    )
    return daily_readings(landed).unionByName(r64)


def rebuild_from_documents(spark: SparkSession, docs: DataFrame, bound: str) -> DataFrame:
    """Write landed documents, flattened feeds and marts; one row per table with its row count."""
    landed = write_table(documents.land_documents(docs), spark, "landed_documents")
    written = {
        "landed_documents": landed,
        "flux_c15": write_table(documents.flatten_c15(landed), spark, "flux_c15"),
        "flux_periodiques": write_table(readings_from_documents(landed), spark, "flux_periodiques"),
        "flux_affaires": write_table(documents.flatten_cases(landed, "flux_X12"), spark, "flux_affaires"),
        "flux_affaires_recues": write_table(documents.flatten_cases(landed, "flux_X13"), spark, "flux_affaires_recues"),
        "flux_contrats_c2_c4": write_table(documents.flatten_c12(landed), spark, "flux_contrats_c2_c4"),
        "flux_releves_cycliques": write_table(documents.flatten_r15(landed), spark, "flux_releves_cycliques"),
        "flux_energie_facturee": write_table(documents.flatten_r67(landed), spark, "flux_energie_facturee"),
        "flux_factures": write_table(documents.flatten_invoices(landed), spark, "flux_factures"),
    }
    written["anomalies_evenements"] = write_table(audit.audit_contract_events(written["flux_c15"]), spark, "anomalies_evenements")
    written["documents_par_flux"] = write_table(documents.parse_report(landed), spark, "documents_par_flux")
    run = BillingRun(
        spark, None, bound, tables={"contract_events": written["flux_c15"], "periodic_readings": written["flux_periodiques"]}
    )
    written["spine_contrat"] = run.spine
    written["releves"] = run.readings
    written["chronologie_releves"] = run.timeline
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, nb_lignes long")
