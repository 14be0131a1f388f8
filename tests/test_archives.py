"""Archive audits on archive listings built here (made-up names)."""

from __future__ import annotations

import datetime as dt

from wattflow.operators import audit

SCHEMA = "zip_name string, flux string, modification_date timestamp, size_bytes long, members array<string>"
WHEN = dt.datetime(2025, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame([(z, f, WHEN, 1, m) for z, f, m in rows], SCHEMA)


def test_gaps_restart_tail_and_unrecognised(spark):
    rows = [
        ("GRD_C15_Q_S1_A1_00001_20240101000000.zip", "C15", ["C15_1_1.xml"]),
        ("GRD_C15_Q_S1_A1_00002_20240102000000.zip", "C15", ["C15_1_1.xml"]),
        ("GRD_C15_Q_S1_A1_00005_20240103000000.zip", "C15", ["C15_1_1.xml"]),
        ("GRD_C15_Q_S1_A1_00001_20240104000000.zip", "C15", ["C15_1_1.xml"]),
        ("GRD_C15_Q_S1_A1_00003_20240105000000.zip", "C15", ["C15_1_1.xml"]),
        ("GRD_C15_bad_name.zip", "C15", []),
    ]
    found = {(r["anomalie"], r["zip_name"]): r for r in audit.audit_archive_sequences(listing(spark, rows)).collect()}
    assert found[("trou", "GRD_C15_Q_S1_A1_00005_20240103000000.zip")]["detail"] == "00003-00004"
    assert found[("trou", "GRD_C15_Q_S1_A1_00003_20240105000000.zip")]["detail"] == "00002"
    assert found[("queue_inverifiable", "GRD_C15_Q_S1_A1_00003_20240105000000.zip")]["cle"] == "C15|S1|A1"
    assert ("nom_non_reconnu", "GRD_C15_bad_name.zip") in found
    assert len(found) == 4


def test_pre_relay_checks(spark):
    rows = [
        ("GRD_C15_Q_S1_A1_00001_20240101000000.zip", "C15", ["C15_1_3.xml", "C15_3_3.xml"]),
        ("GRD_C15_Q_S1_A1_00002_20240101000000.zip", "C15", ["C15_1_2.xml", "C15_2_3.xml", "C15_3_3.xml"]),
        ("GRD_F15_S_A_B_C_D_E_M_00001_20240101000000.zip", "F15", ["F15_1_1.xml"]),
        ("GRD_F15_S_A_B_C_D_E_M_00002_20240101000000.zip", "F15", ["F15_1_1_FA.xml"]),
    ]
    got = sorted((r["zip_name"][-24:-19], r["flux"], r["motif"]) for r in audit.check_archives_before_relay(listing(spark, rows)).collect())
    assert got == [("00001", "C15", "rang_manquant"), ("00001", "F15", "sans_fa"), ("00002", "C15", "totaux_incoherents")]


def test_completeness_counts_r151_parts_across_archives(spark):
    rows = [
        ("GRD_R151_Q_D_S1_00007_Z_1_3_20240101000000.zip", "R151", ["R151_7_1_3.xml"]),
        ("GRD_R151_Q_D_S1_00007_Z_3_3_20240101000000.zip", "R151", ["R151_7_3_3.xml"]),
        ("GRD_C15_Q_S1_A1_00001_20240101000000.zip", "C15", ["C15_1_2.xml", "C15_2_2.xml"]),
    ]
    got = [tuple(r) for r in audit.audit_archive_completeness(listing(spark, rows)).collect()]
    assert got == [("R151", "R151|S1|00007", 2, 3, "R151|S1|00007 (2/3)")]


def test_sequence_audit_runs_on_relay_journal(spark):
    from wattflow.sources import archives

    journal = spark.createDataFrame(
        [("GRD_C15_Q_S1_A1_00001_20240101000000.zip", ["C15_1_1.xml"], "pousse", WHEN),
         ("GRD_C15_Q_S1_A1_00003_20240102000000.zip", ["C15_1_1.xml"], "pousse", WHEN)],
        archives.JOURNAL_SCHEMA,
    )
    found = {(r["anomalie"], r["detail"]) for r in audit.audit_archive_sequences(archives.journal_listing(journal)).collect()}
    assert found == {("trou", "00002"), ("queue_inverifiable", "00003")}


def test_sequence_audit_matches_a_whole_series_scan(spark):
    import random

    rng = random.Random(7)
    rows, n = [], 0
    for day in range(1, 29):
        for k in range(rng.randint(0, 4)):
            n = 1 if rng.random() < 0.05 else n + rng.choice([1, 1, 1, 2, 3])
            rows.append((f"GRD_C15_Q_S1_A1_{n:05d}_202402{day:02d}{k:02d}0000.zip", "C15", []))
    found = {(r["anomalie"], r["zip_name"], r["detail"]) for r in audit.audit_archive_sequences(listing(spark, rows)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0].split("_")[-1], int(r[0].split("_")[5]), r[0]))
    want = set()
    for prev, cur in zip(ordered, ordered[1:]):
        a, b = int(prev[0].split("_")[5]), int(cur[0].split("_")[5])
        if b > a + 1:
            want.add(("trou", cur[0], f"{a + 1:05d}" if b == a + 2 else f"{a + 1:05d}-{b - 1:05d}"))
    want.add(("queue_inverifiable", ordered[-1][0], ordered[-1][0].split("_")[5]))
    assert found == want
