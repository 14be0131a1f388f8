"""Land new encrypted feed archives incrementally, restartable without duplicates.

The binary file source lists the archive folder; its checkpoint remembers
which files were processed, which is the per-feed cursor.  Each micro-batch
is decrypted, unzipped and appended to the landing table.  A replayed batch
only appends copies of rows already there, and readers resolve the landing
table with `land_documents` (latest delivery per file name), so a restart
never duplicates a document.  A resync is a new checkpoint folder.  No
watermark is used: late and back-dated deliveries must all be landed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.sources import archives as arc
from wattflow.sources.documents import land_documents

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

FLUX_TYPES = {
    "C15": "flux_C15", "C12": "flux_C12", "R15": "flux_R15", "R151": "flux_R151", "R64": "flux_R64",
    "R67": "flux_R67", "F15": "flux_F15", "F12": "flux_F12", "X12": "flux_X12", "X13": "flux_X13",
}


def landing_batch(keyring: DataFrame, feed: str, target: str):
    """foreachBatch function: decrypt, unzip and append one micro-batch of archives."""
    def run(batch: DataFrame, batch_id: int) -> None:
        archives = arc.as_archives(batch, feed)
        members = arc.extract_members(arc.decrypt_archives(archives, keyring), arc.member_extension(feed))
        docs = arc.member_documents(members, FLUX_TYPES[feed])
        docs.write.mode("append").parquet(target)

    return run


def ingest_incremental(
    spark: SparkSession, root: str, feed: str, keyring: DataFrame, target: str, checkpoint: str,
    max_file_age: str = "1000000d",
) -> None:
    """Land the archives of `feed` under `root` not yet processed by this checkpoint."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", arc.FEED_GLOBS[feed])
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
        .load(root)
    )
    query = (
        stream.writeStream.foreachBatch(landing_batch(keyring, feed, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed(spark: SparkSession, target: str) -> DataFrame:
    """The landing table resolved to one document per file name."""
    return land_documents(spark.read.parquet(target))


def land_missing(spark: SparkSession, root: str, feed: str, keyring: DataFrame, target: str) -> DataFrame:
    """Batch retry: land archives of `feed` under `root` that have no document in the landing table yet.

    The stream's checkpoint marks an archive processed even when it could not
    be decrypted or unzipped; this anti-join on the landed source archives
    picks those up again (for instance after a key was added to the keyring).
    Returns the archives that were attempted.
    """
    archives = arc.scan_archives(spark, root, feed)
    try:
        landed_zips = spark.read.parquet(target).select(F.col("source_zip").alias("zip_name")).distinct()
        archives = archives.join(landed_zips, "zip_name", "left_anti")
    except AnalysisException:
        pass
    members = arc.extract_members(arc.decrypt_archives(archives, keyring), arc.member_extension(feed))
    arc.member_documents(members, FLUX_TYPES[feed]).write.mode("append").parquet(target)
    return archives.select("zip_name", "modification_date")
