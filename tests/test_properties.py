"""Properties on random small inputs built here (made-up contracts and readings)."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_known_answers import spine_of
from wattflow.operators import billing, contracts, periods

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

start = dt.datetime(2024, 1, 1, tzinfo=UTC)
days = st.lists(st.integers(min_value=0, max_value=700), min_size=1, max_size=6, unique=True)
powers = st.sampled_from([3.0, 6.0, 9.0, 12.0])


def _paris_day(naive_utc: dt.datetime) -> dt.date:
    return naive_utc.replace(tzinfo=UTC).astimezone(ZoneInfo("Europe/Paris")).date()


def _events(day_list, power_list, with_exit):
    day_list = sorted(day_list)
    rows = []
    for i, d in enumerate(day_list):
        code = "MES" if i == 0 else ("RES" if with_exit and i == len(day_list) - 1 else "MCT")
        when = start + dt.timedelta(days=d, hours=10)
        rows.append((f"f{i}#1", start, "12345678901234", "R1", when, code, "CONTRAT", "C5", "EN SERVICE",
                     power_list[i % len(power_list)], "BTINFCUST", "CCB", "M1", "RES", None, None, "2", None))
    return rows


@SETTINGS
@given(days, st.lists(powers, min_size=1, max_size=4), st.booleans())
def test_subscription_periods_tile_the_tenure(spark, day_list, power_list, with_exit):
    """Periods are disjoint and contiguous up to dropped zero-day periods: any gap
    between two periods lies within one civil day."""
    spine = spine_of(spark, _events(day_list, power_list, with_exit), bound="2026-01-01T00:00:00+01:00")
    history = contracts.change_points(spine, F.lit(dt.datetime(2026, 1, 1, tzinfo=UTC)))
    p = sorted(periods.subscription_periods(history).collect(), key=lambda r: r["debut"])
    for a, b in zip(p, p[1:]):
        assert a["fin"] <= b["debut"]
        assert _paris_day(a["fin"]) == _paris_day(b["debut"])
    assert all(r["nb_jours"] > 0 for r in p)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=500), min_size=2, max_size=8))
def test_rising_indexes_give_non_negative_energy(spark, steps):
    rows, total = [], 1000
    for i, s in enumerate(steps):
        total += s
        rows.append(("R1", "P1", start + dt.timedelta(days=31 * i), False, "flux_R151", "réel", "BTINFCUST", "2", total))
    tl = spark.createDataFrame(
        rows, "rsc string, pdl string, date_releve timestamp, ordre_index boolean, source string, nature_index string, "
        "fta string, niveau_ouverture_services string, index_base_kwh long",
    )
    for r in ("hp", "hc", "hph", "hch", "hpb", "hcb"):
        tl = tl.withColumn(f"index_{r}_kwh", F.lit(None).cast("long"))
    e = periods.energy_periods(tl).collect()
    assert all(r["energie_base_kwh"] >= 0 for r in e)
    assert sum(r["energie_base_kwh"] for r in e) == sum(steps[1:])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 28), st.integers(1, 10), st.sampled_from([3.0, 6.0, 9.0])), min_size=1, max_size=6),
       st.integers(1, 4))
def test_monthly_subscriptions_ignore_row_order(spark, subs, parts):
    rows = [("R1", "P1", "2025-03", start + dt.timedelta(days=d, minutes=i), start + dt.timedelta(days=d + n), n, "X", p, 1.25 * n)
            for i, (d, n, p) in enumerate(subs)]
    schema = ("rsc string, pdl string, mois_annee string, debut timestamp, fin timestamp, nb_jours int, fta string, "
              "puissance_souscrite_kva double, turpe_fixe_eur double")
    a = billing.monthly_subscriptions(spark.createDataFrame(rows, schema)).collect()
    b = billing.monthly_subscriptions(spark.createDataFrame(list(reversed(rows)), schema).repartition(parts)).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert a[0]["nb_jours"] == sum(n for _, n, _ in subs)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=300 * 24), min_size=1, max_size=6, unique=True))
def test_subscription_periods_never_overlap(spark, hours):
    rows = []
    for i, h in enumerate(sorted(hours)):
        rows.append((f"f{i}#1", start, "12345678901234", "R1", start + dt.timedelta(hours=h), "MES" if i == 0 else "MCT",
                     "CONTRAT", "C5", "EN SERVICE", 3.0 + 3 * (i % 2), "BTINFCUST", "CCB", "M1", "RES", None, None, "2", None))
    spine = spine_of(spark, rows, bound="2025-01-01T00:00:00+01:00")
    history = contracts.change_points(spine, F.lit(dt.datetime(2025, 1, 1, tzinfo=UTC)))
    p = sorted(periods.subscription_periods(history).collect(), key=lambda r: r["debut"])
    assert all(a["fin"] <= b["debut"] for a, b in zip(p, p[1:]))
