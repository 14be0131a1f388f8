"""Encrypted archives to billing: what lands, what is billed again, and that steps don't change the result."""

import pytest
from pyspark.sql import functions as F

from wattflow.plans.context import BillingRun
from wattflow.plans.feed_store import FeedStore
from wattflow.plans.rebuild import daily_readings
from wattflow.sources import archives as arc
from wattflow.sources import documents
from wattflow.sources.storage import new_table_path

BOUND = "2026-01-01"


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    return table("archive_files"), arc.hex_keyring(table("archive_keys")), table("tariff_grid")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def billed_at_once(spark, archives, keys, grid):
    """The same billing from the members of all archives, without a store."""
    parts = []
    for feed in ("C15", "R151"):
        opened = arc.decrypt_archives(archives.where(F.col("flux") == feed), keys)
        parts.append(arc.member_documents(arc.extract_members(opened, "xml"), f"flux_{feed}"))
    landed = documents.land_documents(parts[0].unionByName(parts[1]))
    tables = {"contract_events": documents.flatten_c15(landed), "periodic_readings": daily_readings(landed), "tariff_grid": grid}
    return BillingRun(spark, None, BOUND, tables=tables).monthly


def test_steps_give_the_billing_of_one_run(spark, delivered):
    archives, keys, grid = delivered
    expected = rows(billed_at_once(spark, archives, keys, grid))
    assert expected
    store = FeedStore(spark, new_table_path(spark, "store"))
    half = F.pmod(F.xxhash64("zip_name"), F.lit(5)) < 3
    first = store.land(archives.where(half), keys)
    partial = rows(store.bill(grid, BOUND))
    second = store.land(archives, keys)
    assert first > 0 and second > 0 and partial != expected
    assert rows(store.bill(grid, BOUND)) == expected
    assert store.land(archives, keys) == 0
    versions = store.tables.versions("billing")
    assert rows(store.bill(grid, BOUND)) == expected and store.tables.versions("billing") == versions
    report = {r.flux: r for r in store.report().collect()}
    assert sum(r.archives for r in report.values()) == archives.count()
    assert first + second == archives.count() - sum(r.indechiffrables for r in report.values()) - archives_damaged(archives, keys)


def archives_damaged(archives, keys):
    return arc.extract_members(arc.decrypt_archives(archives, keys), "xml").where("error = 'zip_corrompu'").count()


def test_a_late_key_opens_what_was_left(spark, delivered):
    archives, keys, _ = delivered
    archives = archives.where("flux = 'C15'")
    store = FeedStore(spark, new_table_path(spark, "store"))
    labels = [r.label for r in keys.select("label").orderBy("label").collect()]
    first = store.land(archives, keys.where(F.col("label") == labels[0]))
    assert store.land(archives, keys.where(F.col("label") == labels[0])) == 0
    second = store.land(archives, keys)
    assert first + second == FeedStore(spark, new_table_path(spark, "store")).land(archives, keys)


def test_nothing_delivered_gives_no_billing(spark, delivered):
    archives, keys, grid = delivered
    store = FeedStore(spark, new_table_path(spark, "store"))
    assert store.land(archives.limit(0), keys) == 0
    assert store.bill(grid, BOUND).count() == 0
