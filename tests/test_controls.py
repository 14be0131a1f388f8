"""Controls before billing, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from wattflow.functions.neighbours import last_before

UTC = dt.timezone.utc


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


def test_last_before_matches_a_plain_scan(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), at(rng.randint(1, 12), rng.randint(1, 28)), i, rng.choice([None, None, i])) for i in range(200)]
    frame = spark.createDataFrame(rows, "key string, t timestamp, n int, v int")
    got = {r.n: r.before for r in last_before(frame, "key", "t", ["n"], {"before": F.col("v")}).collect()}
    known, expected = {}, {}
    for key, _, n, v in sorted(rows, key=lambda r: r[1:3]):
        expected[n] = known.get(key)
        known[key] = known.get(key) if v is None else v
    assert got == expected


MONTHS = "rsc string, pdl string, mois_annee string, qualite string, statut_communication string, nb_jours long, energie_base_kwh double, turpe_fixe_eur double, turpe_variable_eur double"
ORDERS = "id long, name string, state string, x_pdl string, x_ref_situation_contractuelle string, x_lisse boolean, invoice_ids array<long>"
