"""Billing jobs write and shuffle only the readings that can bound an energy period."""

from __future__ import annotations

import datetime as dt

import pytest

from wattflow.plans import context, jobs

POINT = "12345678901234"
ENTRY = dt.datetime(2025, 1, 10, 9)
TABLES = ("contract_events", "periodic_readings", "tariff_grid", "erp_orders", "erp_invoice_lines")


def _rows():
    """One contract with a reading a day, made up for the test."""
    entry = {
        "occurrence_id": "entry", "file_name": "f", "modification_date": ENTRY, "pdl": POINT, "rsc": "R1", "date_evenement": ENTRY,
        "evenement_declencheur": "MES", "type_evenement": "t", "unite": "kWh", "apres_index_base_kwh": 0, "formule_tarifaire_acheminement": "BTINFCUST",
    }
    midnight = dt.datetime(2025, 1, 11, 23)
    daily = [
        {"occurrence_id": f"d{i}", "file_name": "f", "modification_date": ENTRY, "flux": "R151", "pdl": POINT, "unite": "kWh",
         "date_releve": midnight + dt.timedelta(days=i), "id_calendrier_distributeur": "DI000001", "index_base_kwh": 10 * i}
        for i in range(70)
    ]
    return {"contract_events": [entry], "periodic_readings": daily}


@pytest.mark.parametrize("job", ["billing_summary", "communication_anomalies", "find_unbilled_months"])
def test_daily_readings_within_a_month_are_not_written(spark, data_root, tmp_path, monkeypatch, job):
    rows = _rows()
    for table in TABLES:
        schema = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").schema
        values = [tuple(r.get(c) for c in schema.names) for r in rows.get(table, [])]
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    written = {}

    def write_table(df, spark, name, **how):
        out = table_writer(df, spark, name, **how)
        written[name] = out.count()
        return out

    table_writer = context.write_table
    monkeypatch.setattr(context, "write_table", write_table)
    getattr(jobs, job)(spark, str(tmp_path)).collect()
    assert written["reading_timeline"] > 2
    assert max(written.values()) < 30
    found = context.BillingRun(spark, str(tmp_path), jobs.BOUND).timeline.where("source = 'flux_R151'").orderBy("date_releve")
    assert [r.index_base_kwh for r in found.collect()] == [200, 480]
