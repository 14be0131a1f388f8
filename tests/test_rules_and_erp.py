"""Rule CSVs and ERP exports read from small files written here (made-up rates and records)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from wattflow.sources import erp_export, rules


def test_tariff_grid_csv_is_trimmed_and_civil(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "grid.csv")
    cols = ["Formule_Tarifaire_Acheminement", "start", "end", *rules.GRID_NUMBERS, "reference"]
    with open(path, "w") as fh:
        fh.write(",".join(cols) + "\n")
        fh.write(",".join([" BTINFCUST ", "2025-08-01", "", "17.17", "22.05", "9.65"] + [""] * 12 + ["made-up"]) + "\n")
    row = rules.read_tariff_grid(spark, path).first()
    assert row["formule_tarifaire_acheminement"] == "BTINFCUST" and row["end"] is None and row["b"] == 9.65
    start = row["start"].replace(tzinfo=None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    assert zone == "UTC" and start == dt.datetime(2025, 7, 31, 22, 0)


def test_erp_walk_and_normalisation(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "orders.json"), "w") as fh:
        fh.write(json.dumps({"id": 1, "name": "S1", "x_pdl": "false", "partner_id": [7, "Made-up client"], "invoice_ids": [10, 11]}) + "\n")
    orders = spark.read.json(folder, schema="id long, name string, x_pdl string, partner_id array<string>, invoice_ids array<long>")
    norm = erp_export.normalize_erp_export(orders, "sale.order", many_to_one=["partner_id"])
    row = norm.first()
    assert row["sale_order_id"] == 1 and row["x_pdl"] is None and row["partner_id"] == 7
    invoices = spark.createDataFrame([(10, "F1"), (12, "F3")], "id long, name string")
    assert erp_export.follow(orders, "invoice_ids", invoices, suffix="facture").count() == 1
    enriched = erp_export.enrich(orders, "invoice_ids", invoices, suffix="facture")
    assert enriched.count() == 2 and enriched.where(F.col("name_facture").isNull()).count() == 1
