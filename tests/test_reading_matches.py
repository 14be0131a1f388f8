"""Readings find their contract whatever the delivery; registers of one billed period stay together."""

from __future__ import annotations

import datetime as dt
import json

from wattflow.operators.readings import INDEXES, READING_COLUMNS, reading_timeline
from wattflow.sources import documents

POINT = "12345678901234"
EVENT = dt.datetime(2024, 3, 10, 9)
MONTH_START = dt.datetime(2024, 3, 31, 22)  # midnight of 1 April in Paris


def _reading(**values):
    return tuple(values.get(c) for c in READING_COLUMNS)


def _readings(spark, rows):
    kinds = {"date_releve": "timestamp", "ordre_index": "boolean"} | {c: "bigint" for c in INDEXES}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in READING_COLUMNS))


def test_redelivered_events_and_padded_points_keep_their_readings(spark):
    spine = spark.createDataFrame(
        [("R1", " " + POINT, EVENT, False, "OPT", "2"), ("R1", " " + POINT, MONTH_START, True, "OPT", "2")],
        "rsc string, pdl string, date_evenement timestamp, is_boundary boolean, formule_tarifaire_acheminement string, niveau_ouverture_services string",
    )
    # The first delivery carries the flag, the second one's reading was kept.
    flags = spark.createDataFrame(
        [("first", "R1", EVENT, True), ("second", "R1", EVENT, False)],
        "occurrence_id string, rsc string, date_evenement timestamp, impacte_energie boolean",
    )
    readings = _readings(spark, [
        _reading(releve_id="a", source="flux_C15", pdl=POINT, rsc="R1", date_releve=EVENT, ordre_index=True, occurrence_id="second", index_base_kwh=100),
        _reading(releve_id="b", source="flux_R151", pdl=POINT, date_releve=MONTH_START, ordre_index=False, occurrence_id="third", index_base_kwh=150),
    ])
    got = reading_timeline(spine, readings, flags).orderBy("date_releve").select("releve_id", "releve_manquant", "index_base_kwh").collect()
    assert [tuple(r) for r in got] == [("a", None, 100), ("b", False, 150)]


def _billed(register, wh, nature, created):
    return {"idClasseTemporelle": register, "quantite": [{
        "quantite": wh, "dbtMesure": "2024-03-01", "finMesure": "2024-04-01", "codeNature": nature, "codeStatut": "V", "dateCreation": created,
    }]}


def _billed_period(spark, unit, classes):
    calendar = {"codeGrille": "D", "codeCalendrier": "DI000002", "classeTemporelle": classes}
    size = {"grandeurMetier": "CONS", "grandeurPhysique": "EA", "unite": unit, "calendrier": [calendar]}
    content = json.dumps({"mesures": [{"idPrm": POINT, "contexte": [{"etapeMetier": "BRUT", "grandeur": [size]}]}]})
    docs = spark.createDataFrame(
        [("d1", EVENT, "z1", "flux_R67", content)],
        "file_name string, modification_date timestamp, source_zip string, flux_type string, content string",
    )
    return documents.flatten_r67(docs).select("energie_hp_kwh", "energie_hc_kwh", "code_nature").collect()


def test_registers_of_different_nature_stay_in_one_billed_period(spark):
    classes = [_billed("HP", 5999, "R", "2024-04-02T10:00:00+02:00"), _billed("HC", 3000, "E", "2024-04-03T10:00:00+02:00")]
    assert [tuple(r) for r in _billed_period(spark, "Wh", classes)] == [(5, 3, "E")]


def test_billed_energy_in_kwh_is_not_divided(spark):
    classes = [_billed("HP", 12, "R", "2024-04-02T10:00:00+02:00"), _billed("HC", 7, "R", "2024-04-02T10:00:00+02:00")]
    assert [tuple(r) for r in _billed_period(spark, "kWh", classes)] == [(12, 7, "R")]
