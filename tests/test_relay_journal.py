"""Relay journal and ingestion report on hand-written rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattflow.sources import archives as arc

AT = datetime(2025, 6, 1)


@pytest.fixture
def listing(spark):
    rows = [("E_C15_1", "C15", datetime(2024, 12, 31), ["a.xml"]), ("E_C15_2", "C15", datetime(2025, 1, 1), ["b.xml"]), ("E_F15_1", "F15", datetime(2024, 1, 1), [])]
    return spark.createDataFrame(rows, "zip_name string, flux string, modification_date timestamp, members array<string>")


def journal(spark, *rows):
    return spark.createDataFrame([(name, [], status, AT) for name, status in rows], arc.JOURNAL_SCHEMA)


def test_seeding_marks_older_archives_once(spark, listing):
    before, at = F.lit("2025-01-01").cast("timestamp"), F.lit(AT)
    seeded = arc.seed_journal(listing, arc.empty_journal(spark), before, at).collect()
    assert sorted((r.zip, r.fichiers, r.statut, r.at) for r in seeded) == [("E_C15_1", ["a.xml"], "amorce", AT), ("E_F15_1", [], "amorce", AT)]
    again = arc.seed_journal(listing, journal(spark, ("E_C15_1", "amorce")), before, at).collect()
    assert [r.zip for r in again] == ["E_F15_1"]
    with pytest.raises(Exception, match="already has delivered"):
        arc.seed_journal(listing, journal(spark, ("other", "pousse")), before, at).collect()


def test_failed_and_seen_archives_stay_unrelayed(spark, listing):
    known = journal(spark, ("E_C15_1", "pousse"), ("E_C15_2", "echec"), ("E_F15_1", "vu"))
    assert [r.zip_name for r in arc.unrelayed_archives(listing, known, ["C15"]).collect()] == ["E_C15_2"]
    assert arc.mark_seen(listing, known, F.lit(AT)).collect() == []


def test_a_feed_without_documents_but_with_failures_is_blind(spark):
    outcomes = spark.createDataFrame(
        [("C15", "dechiffre", 2, 1, 2, 1), ("C15", "echec_dechiffrement", 0, 0, 0, 0), ("F15", "echec_dechiffrement", 0, 0, 0, 0), ("R64", "dechiffre", 0, 0, 0, 0)],
        "flux string, statut string, n_members long, n_corrupt long, n_documents long, n_malformed long",
    )
    got = {r[0]: tuple(r)[1:] for r in arc.ingestion_report(outcomes).collect()}
    assert got == {"C15": (2, 1, 1, 2, 1, 1, 1, False), "F15": (1, 0, 0, 0, 1, 0, 0, True), "R64": (1, 1, 0, 0, 0, 0, 0, False)}
