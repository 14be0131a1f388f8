"""From encrypted feed archives to monthly billing, step by step and restartable.

A store keeps, as versioned tables in one folder, every delivery that has been
opened, the contract events and daily readings found in it, and the billing
made from them.  Landing opens only archives that have not landed yet.  Billing
recomputes only the contracts that new documents touch, directly or through
another contract of the same point; the others keep their rows.  The result is
the same whatever the order and number of steps.

Archives that no key opens and damaged ones are tried again on every landing,
as a key or a repaired file may have come since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.plans.context import BillingRun
from wattflow.plans.rebuild import daily_readings
from wattflow.sources import archives as arc
from wattflow.sources import documents
from wattflow.sources.storage import VersionedTables, write_table

#: Reasons to open an archive again.
UNREAD = ["echec_dechiffrement", "zip_corrompu"]
#: Tables of billing input, and how documents become their rows.
FEED_TABLES = {"contract_events": documents.flatten_c15, "periodic_readings": daily_readings}


class FeedStore:
    """Deliveries, feed tables and billing under the folder `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.tables = spark, VersionedTables(spark, root)

    def land(self, archives: DataFrame, keyring: DataFrame) -> int:
        """Open the archives (zip_name, flux, modification_date, content) that have not landed; the number of those that now have."""
        before = self.tables.every("deliveries")
        if before is not None:
            archives = archives.join(self._landed(before), "zip_name", "left_anti")
        if archives.isEmpty():
            return 0
        opened = write_table(arc.deliveries(archives, keyring), self.spark, "opened-archives")
        landed = self._landed(opened).count()
        if landed or before is None:
            self.tables.add("deliveries", opened)
        return landed

    @staticmethod
    def _landed(deliveries: DataFrame) -> DataFrame:
        """Archives that could be opened, be it in part."""
        return deliveries.where(~F.coalesce("error", F.lit("")).isin(*UNREAD)).select("zip_name").distinct()

    def documents(self, version: int | None = None) -> DataFrame:
        """The latest delivery of every document, among all deliveries or those of one version."""
        rows = self.tables.every("deliveries")
        rows = rows if version is None else rows.where(F.col("version") == version)
        return documents.land_documents(
            rows.where("error is null").select(
                "file_name", "modification_date", F.col("zip_name").alias("source_zip"),
                F.concat(F.lit("flux_"), F.col("flux")).alias("flux_type"), F.decode("content", "UTF-8").alias("content"),
            )
        )

    def report(self) -> DataFrame:
        """Per feed: archives landed, not decrypted, damaged, without a document; documents and those that cannot be parsed."""
        known = self.tables.every("deliveries")
        last = known.join(known.groupBy("zip_name").agg(F.max("version").alias("version")), ["zip_name", "version"])
        per_zip = last.groupBy("flux", "zip_name").agg(F.collect_set("error").alias("errors"))
        has = lambda *reasons: F.count_if(F.arrays_overlap("errors", F.array(*map(F.lit, reasons))))
        archives = per_zip.groupBy("flux").agg(
            F.count("*").alias("archives"), has("echec_dechiffrement").alias("indechiffrables"),
            has("zip_corrompu", "membre_illisible").alias("endommagees"), has("sans_document").alias("sans_document"),
        )
        parsed = documents.parse_report(self.documents()).select(F.substring("flux_type", 6, 9).alias("flux"), "documents", "malformes")
        return archives.join(parsed, "flux", "left").fillna(0, ["documents", "malformes"])

    def _feed_rows(self, table: str) -> DataFrame:
        """Rows of a feed table from every delivery, flattened once, with `current` telling those of each document's latest."""
        known = {version for version, _ in self.tables.versions(table)}
        for version, _ in self.tables.versions("deliveries"):
            if version not in known:
                self.tables.add(table, FEED_TABLES[table](self.documents(version)))
        deliveries = self.tables.every("deliveries").where("error is null")
        latest = deliveries.groupBy("file_name").agg(F.max(F.struct("modification_date", "zip_name", "version"))["version"].alias("latest"))
        return self.tables.every(table).join(latest, "file_name").withColumn("current", F.col("version") == F.col("latest")).drop("latest")

    def bill(self, grid: DataFrame, bound: str, horizon: str | None = None) -> DataFrame:
        """Monthly billing of all contracts delivered so far."""
        horizon = horizon or bound
        if not self.tables.versions("deliveries"):
            return BillingRun(self.spark, None, bound, horizon, {"tariff_grid": grid, **self._empty()}).monthly
        events, readings = (write_table(self._feed_rows(t), self.spark, t) for t in FEED_TABLES)
        billed = self.tables.latest("billing")
        made = None if billed is None else billed.select("_deliveries", "_terms").first()
        newest = self.tables.versions("deliveries")[-1][0]
        rules = grid.agg(F.sum(F.xxhash64(*grid.columns).cast("decimal(38,0)"))).first()[0]
        terms = f"{bound} {horizon} {rules}"
        if made is not None and made == (newest, terms):
            return billed.drop("_deliveries", "_terms")
        kept = None
        if made is not None and made[1] == terms:
            contracts, points = self._touched(events, readings, made[0])
            kept = billed.drop("_deliveries", "_terms").join(contracts, "rsc", "left_anti")
            events, readings = (t.join(points, F.trim(t["pdl"]) == F.col("point"), "left_semi") for t in (events, readings))
        drop = lambda t: t.where("current").drop("version", "current")
        fresh = BillingRun(self.spark, None, bound, horizon, {"contract_events": drop(events), "periodic_readings": drop(readings), "tariff_grid": grid}).monthly
        if kept is not None:
            fresh = fresh.join(contracts, "rsc", "left_semi").unionByName(kept)
        self.tables.add("billing", fresh.withColumn("_deliveries", F.lit(newest)).withColumn("_terms", F.lit(terms)))
        return self.tables.latest("billing").drop("_deliveries", "_terms")

    def _touched(self, events: DataFrame, readings: DataFrame, since: int) -> tuple[DataFrame, DataFrame]:
        """Contracts (rsc) that documents landed after version `since` may change, and all points their billing reads.

        A document delivered again also touches what only its earlier version held.
        """
        files = self.tables.every("deliveries").where((F.col("version") > since) & F.col("error").isNull()).select("file_name").distinct()
        point = F.trim("pdl").alias("point")
        touched = events.join(files, "file_name", "left_semi").select(point).union(readings.join(files, "file_name", "left_semi").select(point)).distinct()
        held = events.where("rsc is not null").select("rsc", point).distinct()
        contracts = write_table(held.join(touched, "point", "left_semi").select("rsc").distinct(), self.spark, "touched-contracts")
        return contracts, write_table(held.join(contracts, "rsc", "left_semi").select("point").distinct(), self.spark, "touched-points")

    def _empty(self) -> dict[str, DataFrame]:
        nothing = self.spark.createDataFrame([], "file_name string, modification_date timestamp, source_zip string, flux_type string, content string")
        return {name: flatten(nothing) for name, flatten in FEED_TABLES.items()}
