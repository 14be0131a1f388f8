"""Properties that hold on the shipped tables: zone independence, conservation, strictness."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattflow.operators import erp
from wattflow.plans import jobs
from wattflow.plans.context import BillingRun


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("zone", ["Europe/Paris", "America/New_York"])
def test_monthly_billing_ignores_session_zone(spark, data_root, zone):
    tables = os.path.join(data_root, "sf0.001")
    base = _rows(jobs.monthly_billing(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = _rows(jobs.monthly_billing(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_monthly_billing_ignores_partition_count(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    base = _rows(jobs.monthly_billing(spark, tables))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _rows(jobs.monthly_billing(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_subscription_periods_are_contiguous(spark, data_root):
    p = jobs.subscription_periods(spark, os.path.join(data_root, "sf0.01"))
    from pyspark.sql import Window

    w = Window.partitionBy("rsc").orderBy("debut")
    gaps = p.withColumn("_prev_fin", F.lag("fin").over(w)).where(
        F.col("_prev_fin").isNotNull() & (F.col("_prev_fin") > F.col("debut"))
    )
    assert gaps.count() == 0


def test_monthly_aggregation_conserves_days_and_money(spark, data_root):
    run = BillingRun(spark, os.path.join(data_root, "sf0.01"), "2026-01-01")
    detail = run.fixed_charge.agg(F.sum("nb_jours"), F.sum(F.col("turpe_fixe_eur").cast("decimal(20,2)"))).first()
    monthly = run.monthly_subscriptions.agg(F.sum("nb_jours"), F.sum(F.col("turpe_fixe_eur").cast("decimal(20,2)"))).first()
    assert tuple(detail) == tuple(monthly)


def test_strict_reconciliation_fails_on_missing_contract(spark, data_root):
    run = BillingRun(spark, os.path.join(data_root, "sf0.01"), "2026-01-01")
    lines = erp.month_invoice_lines(run.table("erp_orders"), run.table("erp_invoice_lines"), "2025-12")
    assert lines.where(F.col("rsc").isNull() & F.col("categorie_produit").isin(*erp.RECONCILED_CATEGORIES)).count() > 0
    with pytest.raises(Exception, match="rsc"):
        erp.reconcile_invoice_lines(lines, run.monthly, run.spine, "2025-12", strict=True).collect()


def test_reconciliation_keeps_line_count(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = jobs.month_invoice_lines(spark, tables).where(F.col("categorie_produit").isin(*erp.RECONCILED_CATEGORIES))
    assert jobs.reconcile_invoice_lines(spark, tables).count() == lines.count()


def test_first_excise_month_precedes_first_rate(spark, data_root):
    with pytest.raises(Exception, match="rate"):
        jobs.monthly_excise(spark, os.path.join(data_root, "sf0.01"), quarter=None).collect()


def test_scoped_run_equals_full_run_restricted(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    full = BillingRun(spark, tables, "2026-01-01").monthly
    some = full.select("pdl", "rsc").where(F.col("pdl").isNotNull()).orderBy("rsc").first()
    scoped = BillingRun(spark, tables, "2026-01-01", pdl=some["pdl"]).monthly
    assert _rows(scoped) == _rows(full.where(F.col("pdl") == some["pdl"]))
    by_contract = BillingRun(spark, tables, "2026-01-01", rsc=some["rsc"]).monthly
    assert _rows(by_contract) == _rows(full.where(F.col("rsc") == some["rsc"]))


def test_reading_trace_equals_plain_range_join(spark, data_root):
    from wattflow.operators import export

    run = BillingRun(spark, os.path.join(data_root, "sf0.01"), "2026-01-01")
    m, t = run.monthly, run.timeline.where("releve_id is not null")
    pairs = m.alias("m").join(
        t.alias("t"),
        (F.col("m.rsc") == F.col("t.rsc")) & (F.col("t.date_releve") >= F.col("m.debut")) & (F.col("t.date_releve") <= F.col("m.fin")),
    ).where(F.col("m.qualite").isin("réelle", "estimée"))
    want = {tuple(r) for r in pairs.groupBy("m.rsc", "m.mois_annee").agg(F.count(F.lit(1))).collect()}
    got = {(r["rsc"], r["mois_annee"], len(r["releves_utilises"])) for r in export.reading_trace(m, run.timeline).collect()
           if r["releves_utilises"]}
    assert got == want
