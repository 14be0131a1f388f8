"""Hand-computed answers on small inputs built here (made-up points and contracts)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattflow.functions.hashing import content_reference, reading_id
from wattflow.operators import contracts, periods, portfolio, tariffs
from wattflow.plans.context import BillingRun

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An instant from ISO text with an offset."""
    return dt.datetime.fromisoformat(text).astimezone(UTC)


GRID_SCHEMA = (
    "formule_tarifaire_acheminement string, start timestamp, end timestamp, cg double, cc double, b double, "
    "b_hph double, b_hch double, b_hpb double, b_hcb double, c_base double, c_hp double, c_hc double, "
    "c_hph double, c_hch double, c_hpb double, c_hcb double, cmdps double, reference string"
)


def grid(spark, rows):
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_fixed_charge_single_power(spark):
    g = grid(spark, [("BTINFCUST", ts("2024-08-01T00:00:00+02:00"), None, 15.48, 19.92, 9.96,
                      None, None, None, None, 4.37, None, None, None, None, None, None, None, "r")])
    p = spark.createDataFrame(
        [("R1", "P1", ts("2025-01-01T00:00:00+01:00"), ts("2025-02-01T00:00:00+01:00"), 31, "2025-01", "BTINFCUST", 6.0)],
        "rsc string, pdl string, debut timestamp, fin timestamp, nb_jours int, mois_annee string, fta string, "
        "puissance_souscrite_kva double",
    )
    assert tariffs.add_fixed_charge(p, g).collect()[0]["turpe_fixe_eur"] == 8.08


def test_fixed_charge_four_powers(spark):
    g = grid(spark, [("BTSUPCU", ts("2024-08-01T00:00:00+02:00"), None, 217.8, 283.27, 17.61,
                      17.61, 15.96, 14.56, 11.98, None, None, None, None, None, None, None, None, "r")])
    p = spark.createDataFrame(
        [("R1", "P1", ts("2025-04-01T00:00:00+02:00"), ts("2025-05-01T00:00:00+02:00"), 30, "2025-04", "BTSUPCU",
          40.0, 40.0, 50.0, 60.0, 70.0)],
        "rsc string, pdl string, debut timestamp, fin timestamp, nb_jours int, mois_annee string, fta string, "
        "puissance_souscrite_kva double, puissance_souscrite_hph_kva double, puissance_souscrite_hch_kva double, "
        "puissance_souscrite_hpb_kva double, puissance_souscrite_hcb_kva double",
    )
    assert tariffs.add_fixed_charge(p, g).collect()[0]["turpe_fixe_eur"] == 134.01


def test_unknown_option_and_uncovered_date_are_dropped(spark):
    g = grid(spark, [("BTINFCUST", ts("2024-08-01T00:00:00+02:00"), ts("2025-08-01T00:00:00+02:00"), 15.48, 19.92,
                      9.96, None, None, None, None, 4.37, None, None, None, None, None, None, None, "r")])
    p = spark.createDataFrame(
        [("R1", "P1", ts("2025-01-01T00:00:00+01:00"), ts("2025-02-01T00:00:00+01:00"), 31, "2025-01", "XX", 6.0),
         ("R2", "P2", ts("2025-09-01T00:00:00+02:00"), ts("2025-10-01T00:00:00+02:00"), 30, "2025-09", "BTINFCUST", 6.0)],
        "rsc string, pdl string, debut timestamp, fin timestamp, nb_jours int, mois_annee string, fta string, "
        "puissance_souscrite_kva double",
    )
    assert tariffs.add_fixed_charge(p, g).count() == 0


def test_variable_charge_and_priced_lines(spark):
    g = grid(spark, [("BTINFCUST", ts("2024-08-01T00:00:00+02:00"), None, 15.48, 19.92, 9.96,
                      None, None, None, None, 4.37, None, None, None, None, None, None, None, "r")])
    cols = "rsc string, pdl string, debut timestamp, fta string, " + ", ".join(
        f"energie_{r}_kwh double" for r in ("base", "hp", "hc", "hph", "hch", "hpb", "hcb"))
    e = spark.createDataFrame(
        [("R1", "P1", ts("2025-01-01T00:00:00+01:00"), "BTINFCUST", 200.0, None, None, None, None, None, None),
         ("R3", "P1", ts("2024-01-01T00:00:00+01:00"), "BTINFCUST", 200.0, None, None, None, None, None, None),
         ("R2", "P2", ts("2025-01-01T00:00:00+01:00"), "NOPE", 200.0, None, None, None, None, None, None)], cols)
    assert tariffs.add_variable_charge(e.limit(1), g).collect()[0]["turpe_variable_eur"] == 8.74
    priced = {r["rsc"]: r for r in tariffs.price_energy_lines(e, g).collect()}
    assert len(priced) == 3
    assert priced["R1"]["turpe_variable_eur"] == 8.74 and priced["R1"]["erreur"] is None
    assert priced["R3"]["turpe_variable_eur"] is None and priced["R3"]["erreur"]
    assert priced["R2"]["erreur"].startswith("fta inconnue")


def rates(spark):
    return spark.createDataFrame(
        [("cta", ts("2021-08-01T00:00:00+02:00"), 21.93, "a"), ("accise", ts("2024-01-02T00:00:00+01:00"), 21.0, "b")],
        "tax string, start timestamp, rate double, reference string",
    )


def erp_frames(spark, invoice_date: dt.date):
    orders = spark.createDataFrame(
        [(1, "S1", "sale", " 12345678901234 ", [10])],
        "id long, name string, state string, x_pdl string, invoice_ids array<long>",
    )
    lines = spark.createDataFrame(
        [(100, 10, invoice_date, "Base", 2500.0)],
        "id long, move_id long, invoice_date date, categ_name string, quantity double",
    )
    return orders, lines


def test_reading_id_and_content_reference(spark):
    df = spark.createDataFrame([("flux_R151", "99740456235087", "2024-04-04", "false")], "s string, p string, t string, g string")
    assert df.select(reading_id(F.col("s"), F.col("p"), F.col("t"), F.col("g"))).first()[0] == "6ea5c7b6519070d5"
    h = spark.createDataFrame(
        [(10.2, ts("2025-03-01T00:00:00+01:00"), None, {"b": 2, "a": 1})],
        "x double, t timestamp, n string, m map<string,int>",
    )
    assert h.select(content_reference(h, ["x", "t", "n", "m"])).first()[0] == "cafa70cdd2f3c3d8"


EVENT_SCHEMA = (
    "occurrence_id string, modification_date timestamp, pdl string, rsc string, date_evenement timestamp, "
    "evenement_declencheur string, type_evenement string, segment_clientele string, etat_contractuel string, "
    "puissance_souscrite_kva double, formule_tarifaire_acheminement string, type_compteur string, num_compteur string, "
    "categorie string, ref_demandeur string, id_affaire string, niveau_ouverture_services string, "
    "date_changement_niveau_ouverture_services date"
)


def event(occ, rsc, when, code, power=6.0, fta="BTINFCUST", state="EN SERVICE"):
    return (occ, ts("2025-06-01T00:00:00+02:00"), "12345678901234", rsc, ts(when), code, "CONTRAT", "C5", state,
            power, fta, "CCB", "M1", "RES", None, None, "2", None)


def spine_of(spark, rows, bound="2026-01-01T00:00:00+01:00"):
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    return contracts.contract_spine(ev, F.lit(ts(bound)))


def test_month_grid_between_entry_and_exit(spark):
    s = spine_of(spark, [event("f#1", "R1", "2024-01-15T10:00:00+01:00", "MES"),
                         event("f#2", "R1", "2024-04-20T10:00:00+02:00", "RES", state="RESILIE")])
    bounds = sorted(r["date_evenement"] for r in s.where("is_boundary").collect())
    assert [b.replace(tzinfo=UTC) for b in bounds] == [
        ts("2024-02-01T00:00:00+01:00"), ts("2024-03-01T00:00:00+01:00"), ts("2024-04-01T00:00:00+02:00")]


def test_entry_and_exit_in_one_month_have_no_boundary(spark):
    s = spine_of(spark, [event("f#1", "R1", "2024-03-02T10:00:00+01:00", "MES"),
                         event("f#2", "R1", "2024-03-20T10:00:00+01:00", "RES", state="RESILIE")])
    assert s.where("is_boundary").count() == 0


def test_first_period_ends_at_month_start(spark):
    s = spine_of(spark, [event("f#1", "R1", "2024-01-01T09:00:00+01:00", "MES")], bound="2024-03-01T00:00:00+01:00")
    h = contracts.change_points(s, F.lit(ts("2024-03-01T00:00:00+01:00")))
    first = periods.subscription_periods(h).orderBy("debut").first()
    assert first["fin"].replace(tzinfo=UTC) == ts("2024-02-01T00:00:00+01:00") and first["nb_jours"] == 31


def test_power_change_summary_and_memo(spark):
    from wattflow.operators import billing

    s = spine_of(spark, [event("f#1", "R1", "2025-02-20T00:01:00+01:00", "MES"),
                         event("f#2", "R1", "2025-03-15T00:00:00+01:00", "MCT", power=9.0)],
                 bound="2025-04-01T00:00:00+02:00")
    h = contracts.change_points(s, F.lit(ts("2025-04-01T00:00:00+02:00")))
    change = h.where("evenement_declencheur = 'MCT'").first()
    assert change["resume_modification"] == "P: 6.0 → 9.0" and change["impacte_abonnement"]
    p = periods.subscription_periods(h).withColumn("turpe_fixe_eur", F.lit(1.0))
    march = billing.monthly_subscriptions(p).where("mois_annee = '2025-03'").first()
    assert march["memo_puissance"] == "14 jours à 6kVA, puis le 15/03/2025 : 17 jours à 9kVA"
    assert march["nb_jours"] == 31 and march["has_changement"]


def test_tariff_only_change_has_no_memo(spark):
    from wattflow.operators import billing

    s = spine_of(spark, [event("f#1", "R1", "2025-02-20T00:01:00+01:00", "MES"),
                         event("f#2", "R1", "2025-03-15T00:00:00+01:00", "MCT", fta="BTINFMUDT")],
                 bound="2025-04-01T00:00:00+02:00")
    h = contracts.change_points(s, F.lit(ts("2025-04-01T00:00:00+02:00")))
    assert h.where("evenement_declencheur = 'MCT'").first()["resume_modification"] == "FTA: BTINFCUST → BTINFMUDT"
    p = periods.subscription_periods(h).withColumn("turpe_fixe_eur", F.lit(1.0))
    assert billing.monthly_subscriptions(p).where("mois_annee = '2025-03'").first()["memo_puissance"] == ""


def test_annual_estimate_window(spark):
    rows = [("P1", dt.date(2024, m, 1), dt.date(2024 + m // 12, m % 12 + 1, 1), "R", 100) for m in range(1, 13)]
    rows.append(("P1", dt.date(2023, 12, 1), dt.date(2024, 1, 1), "R", 100))
    cols = "pdl string, debut date, fin date, code_nature string, energie_base_kwh long"
    df = spark.createDataFrame(rows, cols)
    for r in ("hp", "hc", "hph", "hch", "hpb", "hcb"):
        df = df.withColumn(f"energie_{r}_kwh", F.lit(None).cast("long"))
    est = portfolio.annual_estimate(df, "2025-01-01").first()
    assert (est["annuel_kwh"], est["mensuel_kwh"], est["jours_couverts"], est["suffisant"]) == (1200.0, 100.0, 366, True)


def test_earlier_horizon_only_removes_rows(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.001")
    late = BillingRun(spark, tables, "2026-01-01", "2026-01-01").history
    early = BillingRun(spark, tables, "2026-01-01", "2025-06-01").history
    key = ["rsc", "date_evenement", "evenement_declencheur"]
    assert early.select(*key).subtract(late.select(*key)).count() == 0
    assert early.count() < late.count()


def test_content_reference_of_nested_values_matches_key_sorted_json(spark):
    import hashlib
    import json

    df = spark.createDataFrame([([{"b": 1, "a": None}], True, 12345678.5)], "x array<struct<a:int,b:int>>, f boolean, d double")
    parts = [json.dumps([{"a": None, "b": 1}], sort_keys=True), str(True), str(12345678.5)]
    want = hashlib.sha256("␟".join(parts).encode()).hexdigest()[:16]
    assert df.select(content_reference(df, ["x", "f", "d"])).first()[0] == want
