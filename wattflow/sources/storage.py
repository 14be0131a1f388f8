"""Materialised tables in the session's shared work folder.

Intermediate marts (spine, readings, timeline, monthly billing) are written as
Parquet under the folder named by `spark.checkpoint.dir`, which on a cluster is
shared storage.  Reading them back cuts the lineage, so a lost executor only
recomputes from the last written table.  Each write goes to a fresh folder, so
concurrent runs never overwrite each other.  Only the steps of a long
computation are deleted, by the `PassingTable` that wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder of this session.

    `spark.checkpoint.dir` (or the context's checkpoint folder) names it; when
    neither is set, the catalog's warehouse folder is used, which is where the
    session keeps its own tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/wattflow-work"
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/wattflow-tables/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a new Parquet table in the work folder and read it back."""
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PassingTable:
    """A table that each step of a computation replaces: writing the next one deletes the last.

    Nothing computed later may still read a replaced table.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        path = new_table_path(self.spark, self.name)
        df.write.mode("errorifexists").parquet(path)
        self.clear()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the table that was written last."""
        if self.path is not None:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.path = None


def bounded_broadcast(df: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Broadcast a rule table only when its planned size is within `max_bytes`.

    The size is the optimizer's estimate for the plan, derived from the files
    it scans; it is checked without running a job.  Above the bound the table
    is returned as is and Spark plans a shuffle join instead.
    """
    from pyspark.sql import functions as F

    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= max_bytes else df


class VersionedTables:
    """Tables of one folder that grow by versions, and the list of versions that are complete.

    A version counts only once it is listed, which happens after all of it is
    written; what an interrupted run leaves behind is never read.
    """

    LIST_SCHEMA = "name string, version long, path string"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self, name: str) -> list[tuple[int, str]]:
        """(version, path) of each complete version, oldest first."""
        listing = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        if not listing.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(listing):
            return []
        rows = self.spark.read.schema(self.LIST_SCHEMA).parquet(f"{self.root}/versions").where(f"name = '{name}'")
        return sorted((r.version, r.path) for r in rows.collect())

    def add(self, name: str, df: DataFrame) -> int:
        """Write the next version of a table and list it."""
        version = max((v for v, _ in self.versions(name)), default=0) + 1
        path = f"{self.root}/{name}/{version}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.spark.createDataFrame([(name, version, path)], self.LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version

    def latest(self, name: str) -> DataFrame | None:
        """The last version, if there is one."""
        known = self.versions(name)
        return self.spark.read.parquet(known[-1][1]) if known else None

    def every(self, name: str) -> DataFrame | None:
        """The rows of all versions, each with its `version`."""
        from functools import reduce

        from pyspark.sql import functions as F

        parts = [self.spark.read.parquet(path).withColumn("version", F.lit(version)) for version, path in self.versions(name)]
        return reduce(DataFrame.unionByName, parts) if parts else None


_REUSABLE: dict[tuple, str] = {}


def input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of every file under `paths`, listed on the driver.

    Only file metadata is read, never data; a change to any input file changes
    the fingerprint.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append((p, -1, -1))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


def reusable_table(spark: SparkSession, name: str, key: tuple, build) -> DataFrame:
    """Write the mart `build()` once per session and input fingerprint, then reuse it.

    `key` must identify everything the mart depends on (input fingerprint and
    parameters).  A later job of the same session with the same key reads the
    written mart instead of recomputing it.
    """
    full_key = (spark.sparkContext.applicationId, work_root(spark), name, key)
    path = _REUSABLE.get(full_key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:
            _REUSABLE.pop(full_key, None)
    df = build()
    path = df.inputFiles()[0].rsplit("/", 1)[0] if df.inputFiles() else None
    if path is not None:
        _REUSABLE[full_key] = _table_root(path, name)
    return df


def _table_root(file_dir: str, name: str) -> str:
    """Root folder of a written table, given the folder of one of its files."""
    marker = f"/wattflow-tables/{name}-"
    i = file_dir.find(marker)
    if i < 0:
        return file_dir
    end = file_dir.find("/", i + len(marker))
    return file_dir if end < 0 else file_dir[:end]
