"""Readings taken on site, from small documents made up for the test."""

from __future__ import annotations

import datetime as dt
from wattflow.sources import documents

DAY = dt.date


def reading(day: str, base: int | None, reason: str = "CYCL", nature: str = "REEL", measure: str = "1") -> str:
    index = "" if base is None else (
        f"<Classe_Temporelle><Id_Classe_Temporelle>BASE</Id_Classe_Temporelle><Classe_Mesure>{measure}</Classe_Mesure>"
        f"<Sens_Mesure>0</Sens_Mesure><Valeur>{base}</Valeur></Classe_Temporelle>"
    )
    return f"<Donnees_Releve><Date_Releve>{day}T00:00:00+01:00</Date_Releve><Nature_Index>{nature}</Nature_Index><Motif_Releve>{reason}</Motif_Releve>{index}</Donnees_Releve>"


def document(name: str, delivered: int, *points: tuple[str, str]) -> tuple:
    prm = "".join(f"<PRM><Id_PRM> {pdl} </Id_PRM>{readings}</PRM>" for pdl, readings in points)
    return name, dt.datetime(2025, 6, delivered, tzinfo=dt.timezone.utc), "z.zip", "flux_R15", f"<R15>{prm}</R15>"


def taken(spark):
    rows = [
        document("a.xml", 1, ("P1", reading("2025-01-10", 100) + reading("2025-02-10", 150) + reading("2025-02-10", 160))),
        document("b.xml", 2, ("P1", reading("2025-01-10", 110) + reading("2025-03-31", 90, nature="ESTIME") + reading("2025-02-20", 1, reason="MES"))),
        document("c.xml", 2, ("P2", reading("2025-01-10", 5)), ("P3", reading("2025-01-10", 5, reason="RES"))),
        document("d.xml", 2, ("P4", reading("2025-01-10", None) + reading("2025-02-10", 7) + reading("2025-03-10", 9, measure="3"))),
        ("e.xml", dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), "z.zip", "flux_R15", "<R15><PRM>"),
    ]
    return documents.supplier_readings(spark.createDataFrame(rows, "file_name string, modification_date timestamp, source_zip string, flux_type string, content string"))


def test_flattening_parses_a_document_once(spark):
    docs = spark.createDataFrame([document("a.xml", 1)], "file_name string, modification_date timestamp, source_zip string, flux_type string, content string")
    for flatten in (documents.flatten_c15, documents.flatten_r15, documents.flatten_f15, documents.flatten_r64):
        plan = flatten(docs)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml(") + plan.count("from_json(") == 1
