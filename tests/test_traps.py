"""Semantics that are easy to get wrong, pinned on small inputs built here (made-up readings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattflow.operators import periods
from wattflow.sources import documents

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 31, 23, 0, tzinfo=UTC)


def timeline(spark, rows):
    df = spark.createDataFrame(
        rows, "rsc string, pdl string, date_releve timestamp, ordre_index boolean, source string, nature_index string, "
        "fta string, niveau_ouverture_services string, index_base_kwh long",
    )
    for r in ("hp", "hc", "hph", "hch", "hpb", "hcb"):
        df = df.withColumn(f"index_{r}_kwh", F.lit(None).cast("long"))
    return df


def test_missing_boundary_reading_voids_both_neighbours(spark):
    rows = [
        ("R1", "P1", T0, False, "flux_R151", "réel", "A", "2", 100),
        ("R1", "P1", T0 + dt.timedelta(days=28), False, None, None, "A", "2", None),
        ("R1", "P1", T0 + dt.timedelta(days=59), False, "flux_R151", "réel", "A", "2", 300),
    ]
    e = sorted(periods.energy_periods(timeline(spark, rows)).collect(), key=lambda r: r["debut"])
    assert [r["qualite"] for r in e] == ["incalculable", "incalculable"]
    assert [r["energie_base_kwh"] for r in e] == [0.0, 0.0]


def test_zero_day_period_after_meter_swap_is_dropped(spark):
    swap = T0 + dt.timedelta(days=10, hours=10)
    rows = [
        ("R1", "P1", T0, False, "flux_R151", "réel", "A", "2", 5000),
        ("R1", "P1", swap, False, "flux_C15", "réel", "A", "2", 5100),
        ("R1", "P1", swap, True, "flux_C15", "réel", "A", "2", 3),
        ("R1", "P1", T0 + dt.timedelta(days=28), False, "flux_R151", "réel", "A", "2", 53),
    ]
    e = sorted(periods.energy_periods(timeline(spark, rows)).collect(), key=lambda r: r["debut"])
    assert [r["energie_base_kwh"] for r in e] == [100.0, 50.0]


def test_energy_before_a_tariff_change_takes_the_new_option(spark):
    change = T0 + dt.timedelta(days=14)
    rows = [
        ("R1", "P1", T0, False, "flux_R151", "réel", "OLD", "2", 100),
        ("R1", "P1", change, False, "flux_C15", "réel", "NEW", "2", 150),
        ("R1", "P1", T0 + dt.timedelta(days=28), False, "flux_R151", "réel", "NEW", "2", 200),
    ]
    e = sorted(periods.energy_periods(timeline(spark, rows)).collect(), key=lambda r: r["debut"])
    assert [r["fta"] for r in e] == ["NEW", "NEW"]


R151_NEGATIVE = """<R151><PRM><Id_PRM>12345678901234</Id_PRM><Donnees_Releve><Date_Releve>2024-04-04</Date_Releve>
<Id_Calendrier_Distributeur>DI000001</Id_Calendrier_Distributeur>
<Classe_Temporelle_Distributeur><Id_Classe_Temporelle>BASE</Id_Classe_Temporelle><Valeur>-1999</Valeur></Classe_Temporelle_Distributeur>
</Donnees_Releve></PRM></R151>"""

R67_NEGATIVE = """{"mesures": [{"idPrm": "12345678901234", "contexte": [{"etapeMetier": "BRUT", "grandeur": [{"grandeurMetier": "CONS",
"grandeurPhysique": "EA", "unite": "Wh", "calendrier": [{"codeGrille": "D", "codeCalendrier": "DI000001", "classeTemporelle":
[{"idClasseTemporelle": "BASE", "quantite": [{"quantite": -1999, "dbtMesure": "2024-03-01", "finMesure": "2024-04-01",
"codeNature": "C", "codeStatut": "V", "dateCreation": "2024-04-02T10:00:00+02:00"}]}]}]}]}]}]}"""


def _docs(spark, flux_type, content):
    return spark.createDataFrame(
        [("d1", T0, "z1", flux_type, content)],
        "file_name string, modification_date timestamp, source_zip string, flux_type string, content string",
    )


def test_daily_indexes_truncate_and_billed_energy_floors(spark):
    r151 = documents.flatten_r151(_docs(spark, "flux_R151", R151_NEGATIVE)).first()
    r67 = documents.flatten_r67(_docs(spark, "flux_R67", R67_NEGATIVE)).first()
    assert (r151["index_base_kwh"], r67["energie_base_kwh"]) == (-1, -2)
    assert r151["date_releve"].replace(tzinfo=None) == dt.datetime(2024, 4, 4, 22, 0)
