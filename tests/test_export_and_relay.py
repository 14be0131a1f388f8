"""Reading trace of billed months, months that windows cover, relay of whole archives."""

import io
import json
import os
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from wattflow.functions.codes import REGISTERS
from wattflow.operators import export
from wattflow.sources import archives as arc
from wattflow.sources.storage import new_table_path


def test_trace_names_event_and_register_family(spark):
    monthly = spark.createDataFrame(
        [("R1", "P1", "2025-03", datetime(2025, 2, 28, 23), datetime(2025, 3, 31, 22), "réelle")],
        "rsc string, pdl string, mois_annee string, debut timestamp, fin timestamp, qualite string",
    )
    indexes = {f"index_{r}_kwh": None for r in REGISTERS}
    reading = lambda when, source, code, calendar, **index: {
        "rsc": "R1", "date_releve": when, "ordre_index": False, "source": source, "releve_id": f"id{when.day}", "nature_index": "réel",
        "evenement_declencheur": code, "id_calendrier_distributeur": calendar, **indexes, **index,
    }
    schema = (
        "rsc string, date_releve timestamp, ordre_index boolean, source string, releve_id string, nature_index string,"
        " evenement_declencheur string, id_calendrier_distributeur string, " + ", ".join(f"{i} long" for i in indexes)
    )
    timeline = spark.createDataFrame(
        [reading(datetime(2025, 3, 10, 8), "flux_C15", "MCT", "DI000002", index_hp_kwh=5, index_hc_kwh=6), reading(datetime(2025, 3, 31, 22), "flux_R151", None, "DI000009", index_base_kwh=7)], schema
    )
    traced = export.reading_trace(monthly, timeline)
    path = new_table_path(spark, "trace")
    export.write_json_lines(traced, path, spark.createDataFrame([("r", 0)], "regle string, nb_violations long"))
    (line,) = [r.value for r in spark.read.text(path).collect()]
    items = json.loads(line)["releves_utilises"]
    assert items[0] == {
        "date_releve": "2025-03-10T09:00:00+01:00", "evenement": "MCT", "famille_cadrans": "hp_hc", "index_hc_kwh": 6, "index_hp_kwh": 5,
        "nature_index": "réel", "origine_releve": "événementiel", "releve_id": "id10",
    }
    assert items[1] == {"date_releve": "2025-04-01T00:00:00+02:00", "index_base_kwh": 7, "nature_index": "réel", "origine_releve": "périodique", "releve_id": "id31"}


@pytest.fixture
def delivered(spark):
    """Two made-up archives under a made-up key."""
    def packed(members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name, text in members.items():
                z.writestr(name, text)
        return bytearray(out.getvalue())

    key = bytearray(range(16))
    rows = [("E_C15_1.zip", "C15", packed({"a.xml": "<a/>", "notes.txt": "plain", "scan.bin": "\x00\xff"})), ("E_R64_1.zip", "R64", packed({"b.JSON": "{}"}))]
    plain = spark.createDataFrame(rows, "zip_name string, flux string, z binary")
    encrypted = F.aes_encrypt("z", F.lit(bytes(key)), F.lit("CBC"), F.lit("PKCS"))
    keyring = spark.createDataFrame([(1, "k", key, None)], "rang int, label string, key binary, iv binary")
    return plain.select("zip_name", "flux", F.current_timestamp().alias("modification_date"), encrypted.alias("content")), keyring


def test_relay_forwards_every_member_of_chosen_feeds(spark, delivered, tmp_path):
    archives, keyring = delivered
    archives = spark.createDataFrame(archives.collect(), archives.schema)
    now = F.lit("2025-01-01").cast("timestamp")
    journal = arc.relay_archives(archives, keyring, arc.empty_journal(spark), str(tmp_path), now, ["C15"]).collect()
    assert [(r.zip, r.fichiers, r.statut) for r in journal] == [("E_C15_1.zip", ["a.xml", "notes.txt", "scan.bin"], "pousse")]
    assert sorted(os.listdir(tmp_path)) == ["C15"] and sorted(os.listdir(tmp_path / "C15")) == ["a.xml", "notes.txt", "scan.bin"]
    assert (tmp_path / "C15" / "a.xml").read_text() == "<a/>"
    (tmp_path / "R64").mkdir()
    (tmp_path / "R64" / "b.JSON").write_text("another document")
    known = spark.createDataFrame(journal, arc.JOURNAL_SCHEMA)
    again = arc.relay_archives(archives, keyring, known, f"file://{tmp_path}", now).collect()
    assert [(r.zip, r.statut) for r in again] == [("E_R64_1.zip", "echec")]
    assert (tmp_path / "R64" / "b.JSON").read_text() == "another document"
