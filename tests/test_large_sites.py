"""Large sites: situations from overlapping snapshots, monthly pieces, prices from four powers."""

from datetime import date, datetime

import pytest

from wattflow.operators import large_sites

GRID = (
    "formule_tarifaire_acheminement string, start timestamp, end timestamp, b double, cg double, cc double,"
    " b_hph double, b_hch double, b_hpb double, b_hcb double"
)


def document(points):
    """A made-up contract document; each point is (pdl, debut, fin, option, powers by class)."""
    prm = ""
    for pdl, debut, fin, option, powers in points:
        classes = "".join(f"<Classe_Temporelle_TURPE_Souscrite><Libelle>{k}</Libelle><Puissance_Souscrite>{v}</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>" for k, v in powers.items())
        prm += (
            f"<PRM><Identifiant>{pdl}</Identifiant><Type_Evenement><Date_Evenement>2025-01-01T00:00:00+01:00</Date_Evenement><Situation_Contractuelle>"
            f"<Date_Debut>{debut}</Date_Debut><Date_Fin>{fin}</Date_Fin><Option_Tarifaire_TURPE_Souscrite><Option_Tarifaire_TURPE><Libelle> {option} </Libelle></Option_Tarifaire_TURPE>{classes}"
            "</Option_Tarifaire_TURPE_Souscrite></Situation_Contractuelle></Type_Evenement></PRM>"
        )
    return f"<C12><Contrat>{prm}</Contrat></C12>"


def four(a, b, c, d):
    return {"HPH": a, "HCH": b, "HPE": c, "HCE": d}


@pytest.fixture
def landed(spark):
    first = document([("A", "2025-01-10", "", "OPT4", four(10, 20, 30, 40)), ("B", "2025-01-01", "2025-01-31", "OPT1", {"Base": 50}), ("C", "2025-01-01", "", "OPT4", four(10, 5, 30, 40))])
    # A later snapshot corrects A's powers and tells of its next situation.
    second = document([("A", "2025-01-10", "", "OPT4", four(10, 20, 30, 50)), ("A", "2025-03-05", "", "GONE", {"Base": 1}), ("B", "2025-02-10", "", "OPT4", {"Base": 60})])
    rows = [("f1.xml", datetime(2025, 1, 2), "z1", "flux_C12", first), ("f2.xml", datetime(2025, 3, 6), "z2", "flux_C12", second), ("f3.xml", datetime(2025, 3, 7), "z3", "flux_C12", first[:200])]
    return spark.createDataFrame(rows, "file_name string, modification_date timestamp, source_zip string, flux_type string, content string")


def test_charges_per_month(spark, landed):
    old = datetime(2020, 1, 1)
    grid = spark.createDataFrame([("OPT4", old, None, 1.0, 0.0, 365.0, 1.0, 2.0, 3.0, 4.0), ("OPT1", old, datetime(2025, 12, 1), 7.3, 0.0, 0.0, None, None, None, None)], GRID)
    situations = large_sites.contract_situations(landed, "2025-04-01")
    assert [r.pdl for r in situations.where("puissances_decroissantes").collect()] == ["C"]
    got = sorted(tuple(r) for r in large_sites.large_site_charges(situations, grid).collect())
    # A: 10 + 2*10 + 3*10 + 4*20 + 365 = 505 a year; B: 7.3*50 = 365, then by its base power 60 + 365 = 425.
    day_a, day_b = 505 / 365, 425 / 365
    assert got == [
        ("A", date(2025, 1, 10), date(2025, 2, 1), "2025-01", 22, "OPT4", round(22 * day_a, 2)),
        ("A", date(2025, 2, 1), date(2025, 3, 1), "2025-02", 28, "OPT4", round(28 * day_a, 2)),
        ("A", date(2025, 3, 1), date(2025, 3, 5), "2025-03", 4, "OPT4", round(4 * day_a, 2)),
        ("B", date(2025, 1, 1), date(2025, 2, 1), "2025-01", 31, "OPT1", 31.0),
        ("B", date(2025, 2, 10), date(2025, 3, 1), "2025-02", 19, "OPT4", round(19 * day_b, 2)),
        ("B", date(2025, 3, 1), date(2025, 4, 1), "2025-03", 31, "OPT4", round(31 * day_b, 2)),
    ]
