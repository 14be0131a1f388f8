"""Encrypted feed archives: listing, decryption, member extraction, relay journal.

Archives are read with Spark's binary file source.  Decryption runs inside
each row with Spark's AES (`try_aes_decrypt`), trying every key of the keyring
in order; the keyring is a DataFrame attached as a scalar subquery, so keys
never appear as literals in plans or logs and no join is needed.  Unzipping is
the one step Spark has no built-in for: it runs in Python workers through
`mapInPandas`, one archive at a time, so an archive must fit in a task.
"""

from __future__ import annotations

import fnmatch
import io
import os
import sys
import uuid
import zipfile
import zlib

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File-name globs of each feed's archives, and the member extension it carries.
FEED_GLOBS = {
    "C15": "*_C15_*.zip",
    "C12": "*_C12_*.zip",
    "R15": "*_R15_*.zip",
    "R151": "*_R151_*.zip",
    "R64": "*_R64_*.zip",
    "R67": "*_R67_*.zip",
    "F15": "*_F15_*.zip",
    "F12": "*_F12_*.zip",
    "X12": "*_X12_*.zip",
    "X13": "*_X13_*.zip",
}
FEED_EXTENSIONS = {"R64": "json", "R67": "json"}
ZIP_MAGIC = b"PK\x03\x04"

# The functions run in Python workers use only the standard library and
# pandas; shipping this module's code with the tasks spares the workers from
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def member_extension(feed: str) -> str:
    return FEED_EXTENSIONS.get(feed, "xml")


def scan_archives(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Archives of one feed under `root` (recursive), with their bytes."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FEED_GLOBS[feed])
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return as_archives(raw, feed)


def as_archives(raw: DataFrame, feed: str) -> DataFrame:
    """Binary-file rows as archives: zip_name, path, modification_date, size_bytes, content."""
    return raw.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("zip_name"),
        F.lit(feed).alias("flux"),
        "path",
        F.col("modificationTime").alias("modification_date"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def decrypt_archives(archives: DataFrame, keyring: DataFrame) -> DataFrame:
    """Decrypt each archive with the first key that yields valid padding and a zip.

    `keyring` has columns rang (int, the order keys are tried in), label
    (string), key (binary, 16 or 32 bytes) and iv (binary, null when the
    archive carries its IV in its first 16 bytes).  Adds `key_label` and `zip_bytes` (null when no
    key fits) and `statut` ('dechiffre' or 'echec_dechiffrement').
    """
    keys = keyring.select(
        F.collect_list(F.struct("rang", "label", "key", "iv")).alias("k")
    ).scalar()
    ordered = F.array_sort(F.col("_keys"))

    def attempt(k: Column) -> Column:
        data = F.when(k["iv"].isNull(), F.col("content")).otherwise(F.concat(k["iv"], F.col("content")))
        plain = F.try_aes_decrypt(data, k["key"], F.lit("CBC"), F.lit("PKCS"))
        return F.struct(k["label"].alias("label"), plain.alias("plain"))

    magic = F.lit(ZIP_MAGIC)
    fits = F.filter(F.transform(ordered, attempt), lambda a: F.substring(a["plain"], 1, 4) == magic)
    first = F.get(fits, 0)
    out = archives.withColumn("_keys", keys).withColumn("_first", first)
    return out.select(
        *[c for c in archives.columns if c != "content"],
        F.col("_first.label").alias("key_label"),
        F.col("_first.plain").alias("zip_bytes"),
        F.when(F.col("_first").isNotNull(), F.lit("dechiffre")).otherwise(F.lit("echec_dechiffrement")).alias("statut"),
    )


MEMBER_SCHEMA = "zip_name string, modification_date timestamp, member string, content binary, error string"


#: Unpacked bytes that a task gathers before it hands them on.
UNPACKED_BYTES = 16 << 20


def _members(zip_name, modified, data, extension: str, pattern: str):
    """Rows of MEMBER_SCHEMA for one archive, each member read when it is asked for."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(bytes(data)))
    except (zipfile.BadZipFile, OSError, ValueError):
        yield zip_name, modified, None, None, "zip_corrompu"
        return
    for info in archive.infolist():
        base = os.path.basename(info.filename)
        if info.is_dir() or not base.lower().endswith("." + extension.lower() if extension else "") or not fnmatch.fnmatch(base, pattern):
            continue
        try:
            content, error = archive.read(info), None
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError):
            content, error = None, "membre_illisible"
        yield zip_name, modified, base, content, error


def _unzip(extension: str, pattern: str):
    columns = ["zip_name", "modification_date", "member", "content", "error"]

    def run(batches):
        for pdf in batches:
            rows, held = [], 0
            for zip_name, modified, data in zip(pdf["zip_name"], pdf["modification_date"], pdf["zip_bytes"]):
                if data is None:
                    continue
                for row in _members(zip_name, modified, data, extension, pattern):
                    rows.append(row)
                    held += len(row[3] or b"")
                    if held >= UNPACKED_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return run


DELIVERY_SCHEMA = "zip_name string, flux string, modification_date timestamp, file_name string, content binary, error string"


def _deliver(batches):
    columns = ["zip_name", "flux", "modification_date", "file_name", "content", "error"]
    for pdf in batches:
        rows, held = [], 0
        for zip_name, feed, modified, data in zip(pdf["zip_name"], pdf["flux"], pdf["modification_date"], pdf["zip_bytes"]):
            found = False
            for _, _, member, content, error in _members(zip_name, modified, data, member_extension(feed), "*") if data is not None else ():
                found = True
                rows.append((zip_name, feed, modified, member, content, error))
                held += len(content or b"")
                if held >= UNPACKED_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            if not found:
                rows.append((zip_name, feed, modified, None, None, "echec_dechiffrement" if data is None else "sans_document"))
        yield pd.DataFrame(rows, columns=columns)


def deliveries(archives: DataFrame, keyring: DataFrame) -> DataFrame:
    """Every document of archives of any feed, or one row saying why an archive gave none.

    `error` is 'echec_dechiffrement', 'zip_corrompu', 'membre_illisible' or
    'sans_document'; each archive is decrypted and unzipped once.
    """
    opened = decrypt_archives(archives, keyring)
    return opened.select("zip_name", "flux", "modification_date", "zip_bytes").mapInPandas(_deliver, DELIVERY_SCHEMA)


def hex_keyring(keys: DataFrame) -> DataFrame:
    """A keyring from keys written in hexadecimal (label, key_hex, iv_hex), tried by label."""
    return keys.select(
        F.xxhash64("label").alias("rang"), "label", F.unhex("key_hex").alias("key"), F.unhex("iv_hex").alias("iv")
    )


def extract_members(decrypted: DataFrame, extension: str, pattern: str = "*") -> DataFrame:
    """One row per archive member with the extension (any case; all if empty) matching `pattern`.

    A corrupt archive gives one row with error 'zip_corrompu'; an unreadable
    member one row with error 'membre_illisible'; an empty archive nothing.
    """
    src = decrypted.select("zip_name", "modification_date", "zip_bytes")
    return src.mapInPandas(_unzip(extension, pattern), MEMBER_SCHEMA)


def member_documents(members: DataFrame, flux_type: str) -> DataFrame:
    """Readable members as landed documents (UTF-8 text)."""
    return members.where(F.col("error").isNull()).select(
        F.col("member").alias("file_name"),
        "modification_date",
        F.col("zip_name").alias("source_zip"),
        F.lit(flux_type).alias("flux_type"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


JOURNAL_SCHEMA = "zip string, fichiers array<string>, statut string, at timestamp"


def empty_journal(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], JOURNAL_SCHEMA)


def delivered(journal: DataFrame) -> DataFrame:
    return journal.where(F.col("statut").isin("pousse", "amorce")).select("zip").distinct()


def journal_listing(journal: DataFrame) -> DataFrame:
    """Relay journal rows as an archive listing (zip_name, flux, members), so the
    numbering and completeness audits also run on what was relayed."""
    feed = F.regexp_extract(F.col("zip"), r"_(C15|R151|R15|C12|F15|F12|X12|X13|R64|R67)_", 1)
    return journal.select(
        F.col("zip").alias("zip_name"), F.when(feed != "", feed).alias("flux"), F.col("fichiers").alias("members"),
        F.col("at").alias("modification_date"),
    ).dropDuplicates(["zip_name"])


def unrelayed_archives(listing: DataFrame, journal: DataFrame, feeds: list[str]) -> DataFrame:
    """Listed archives of the chosen feeds with no delivered or seeded journal entry."""
    chosen = listing.where(F.col("flux").isin(*feeds))
    return chosen.join(delivered(journal), chosen["zip_name"] == F.col("zip"), "left_anti")


def seed_journal(listing: DataFrame, journal: DataFrame, before, at, force: bool = False) -> DataFrame:
    """Journal rows marking archives modified strictly before `before` as seeded ('amorce').

    Refuses (the job fails) when anything was already delivered, unless
    `force`.  Returns only the new rows; the caller appends them.
    """
    old = listing.where(F.col("modification_date") < before).join(
        journal.where(F.col("statut") == "amorce").select("zip"), F.col("zip_name") == F.col("zip"), "left_anti"
    )
    rows = old.select(F.col("zip_name").alias("zip"), F.col("members").alias("fichiers"), F.lit("amorce").alias("statut"), at.alias("at"))
    if force:
        return rows
    pushed = journal.where(F.col("statut") == "pousse").agg(F.count(F.lit(1)).alias("_n"))
    guard = F.when(pushed.select("_n").scalar() > 0, F.raise_error(F.lit("journal already has delivered archives")))
    return rows.withColumn("statut", F.coalesce(guard.cast("string"), F.col("statut")))


def mark_seen(listing: DataFrame, journal: DataFrame, at) -> DataFrame:
    """Journal rows marking archives absent from the journal as seen ('vu'), once."""
    fresh = listing.join(journal.select("zip").distinct(), F.col("zip_name") == F.col("zip"), "left_anti")
    return fresh.select(F.col("zip_name").alias("zip"), F.col("members").alias("fichiers"), F.lit("vu").alias("statut"), at.alias("at"))


def check_members(members: DataFrame) -> DataFrame:
    """Per archive, the member-name rule failures that block a relay."""
    from wattflow.operators.audit import check_archives_before_relay

    listing = members.groupBy("zip_name", "flux").agg(F.collect_list("member").alias("members"))
    return check_archives_before_relay(listing)


def _writer(target: str):
    def run(batches):
        # Any storage that Arrow can reach: a path, or a URI such as hdfs: or s3:.
        files, root = fs.FileSystem.from_uri(target.removeprefix("file:") if target.startswith("file:/") and not target.startswith("file://") else target)
        for pdf in batches:
            out = []
            for zip_name, feed, member, data in zip(pdf["zip_name"], pdf["flux"], pdf["member"], pdf["content"]):
                path, payload = f"{root}/{feed}/{member}", bytes(data)
                files.create_dir(f"{root}/{feed}")
                if files.get_file_info(path).type == fs.FileType.NotFound:
                    part = f"{path}.part-{uuid.uuid4().hex}"
                    with files.open_output_stream(part) as stream:
                        stream.write(payload)
                    files.move(part, path)
                # A file that was there stays: identical bytes count as delivered, anything else fails the archive.
                with files.open_input_stream(path) as stream:
                    out.append((zip_name, member, stream.read() == payload))
            yield pd.DataFrame(out, columns=["zip_name", "member", "ok"])

    return run


def relay_archives(
    archives: DataFrame, keyring: DataFrame, journal: DataFrame, target: str, at, feeds: list[str] | None = None
) -> DataFrame:
    """Forward archives not yet delivered, of the chosen feeds: decrypt, check, write every member, journal the outcome.

    Members are written under `target/<feed>/` under a temporary name and then
    renamed, so a member appears whole or not at all, and read back; an
    existing file is never replaced, so a retried task is harmless.  The journal
    is the record of what was delivered.  Returns the rows to append to it:
    'pousse' for a delivered archive, 'echec' otherwise; failed archives are
    retried on the next run.
    """
    if feeds is not None:
        archives = archives.where(F.col("flux").isin(*feeds))
    pending = archives.join(delivered(journal), archives["zip_name"] == F.col("zip"), "left_anti")
    dec = decrypt_archives(pending, keyring)
    members = extract_members(dec, "").join(dec.select("zip_name", "flux"), "zip_name")
    blocked = check_members(members.where(F.col("error").isNull())).select("zip_name").distinct()
    broken = members.where(F.col("error").isNotNull()).select("zip_name").distinct()
    good = members.where(F.col("error").isNull()).join(blocked, "zip_name", "left_anti").join(broken, "zip_name", "left_anti")
    written = good.select("zip_name", "flux", "member", "content").mapInPandas(
        _writer(target), "zip_name string, member string, ok boolean"
    )
    per_zip = written.groupBy("zip_name").agg(F.bool_and("ok").alias("_ok"), F.sort_array(F.collect_list("member")).alias("fichiers"))
    outcome = dec.select("zip_name").join(per_zip, "zip_name", "left")
    return outcome.select(
        F.col("zip_name").alias("zip"),
        F.coalesce(F.col("fichiers"), F.array().cast("array<string>")).alias("fichiers"),
        F.when(F.coalesce(F.col("_ok"), F.lit(False)), F.lit("pousse")).otherwise(F.lit("echec")).alias("statut"),
        at.alias("at"),
    )


def ingestion_report(outcomes: DataFrame) -> DataFrame:
    """Per feed: archives listed, decrypted, with members, documents, failures per stage, blind flag.

    `outcomes` has one row per archive: flux, statut ('dechiffre' or
    'echec_dechiffrement'), n_members, n_corrupt, n_documents, n_malformed.
    A feed is blind when it has no document and at least one failure.
    """
    agg = outcomes.groupBy("flux").agg(
        F.count(F.lit(1)).alias("fichiers"),
        F.count_if(F.col("statut") == "dechiffre").alias("dechiffres"),
        F.count_if(F.col("n_members") > 0).alias("extraits"),
        F.coalesce(F.sum("n_documents"), F.lit(0)).cast("bigint").alias("documents"),
        F.count_if(F.col("statut") != "dechiffre").alias("echecs_dechiffrement"),
        F.coalesce(F.sum("n_corrupt"), F.lit(0)).cast("bigint").alias("echecs_extraction"),
        F.coalesce(F.sum("n_malformed"), F.lit(0)).cast("bigint").alias("echecs_lecture"),
    )
    failures = F.col("echecs_dechiffrement") + F.col("echecs_extraction") + F.col("echecs_lecture")
    return agg.withColumn("aveugle", (F.col("documents") == 0) & (failures > 0))
