"""Web pages as WARC archives that can be read record by record.

`write_archives` turns pages into archives compressed as one gzip stream per
file, as many crawlers and exports deliver them.  To get at one record of such
a file, everything before it must be inflated.  `normalise_archives` inflates
each file once, writes every record as a gzip member of its own and keeps an
index of where each begins.  `read_records` then inflates only the members that
the index names.

Spark's own writers and readers handle all files, so any storage that the
session can reach will do, and a retried task leaves no partial file behind.
An archive passes through one task in one piece; RECORDS_PER_FILE bounds those
written here, and Spark's own limit of 2 GB those of others.

A null html is an empty payload and a null url becomes the record's own name.
Equal payloads are stored once: the page with the smallest page_id gives the
response, the others revisit it.  A missing page_id counts as the largest, and
pages that all lack one are responses each; so are rows that repeat the smallest
page_id.  Columns besides page_id, url and html are ignored.  A damaged archive
gives the records before the damage, which the index describes in a row of its
own.  No pages give no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattflow.llm.lookup import look_up
from wattflow.sources.storage import PassingTable, new_table_path, write_table

RECORDS_PER_FILE = 5000
PORTION_BYTES = 8 << 20
_CRLF = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member without content, which ends every normalised archive.
END_MEMBER = bytes.fromhex("1f8b0800000000000003" "03000000000000000000")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), 1 + at, 10), 16, 32), 8, "0") for at in range(0, 40, 10)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _headers(first_line: str, fields: dict[str, Column]) -> Column:
    """A header block; fields that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit("")) for name, value in fields.items()]
    return F.concat(F.lit(first_line + _CRLF), *lines, F.lit(_CRLF))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page to new archives in `folder`, each file one gzip stream.

    Payloads of at least `revisit_from` bytes are stored once.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    shared = rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("holders"))
    shared = write_table(shared.where("holders > 1"), spark, "shared-payloads")
    told = look_up(rows, shared, ["digest"], "holders", pages.count(), "page_id")

    first_id = F.col("found.first_id")
    revisit = first_id.isNotNull() & ~first_id.eqNullSafe(F.col("page_id"))
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.octet_length("payload").cast("string")})
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    head = _headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _name(F.col("page_id")),
            "WARC-Date": F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
            "WARC-Target-URI": F.coalesce(url, F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page:")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": F.when(revisit, _name(first_id)),
            "WARC-Profile": F.when(revisit, _PROFILE),
            "Content-Type": F.lit("application/http;msgtype=response"),
            "Content-Length": F.octet_length(block).cast("string"),
        },
    )
    writer = told.select(F.concat(head, block).alias("value")).write.option("lineSep", _CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(folder)


def _inflate(content: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of all gzip members, piece by piece."""
    at, stream = 0, zlib.decompressobj(wbits=31)
    while at < len(content):
        if stream.eof:
            stream = zlib.decompressobj(wbits=31)
        yield stream.decompress(content[at : at + step])
        at = min(at + step, len(content)) - len(stream.unused_data)
    if not stream.eof:
        raise EOFError("the archive ends within a gzip member")


def _field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found and found[1].decode("utf-8", "replace")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(headers, whole record) of every record of a gzipped archive."""
    have, at = bytearray(), 0
    for piece in _inflate(content):
        have += piece
        while (head_end := have.find(b"\r\n\r\n", at)) >= 0:
            head = bytes(have[at:head_end])
            length = _field(head, "Content-Length")
            if not head.startswith(b"WARC/") or not (length or "").isdecimal():
                raise ValueError("a record without a WARC header or length")
            end = head_end + 4 + int(length) + 4
            if end > len(have):
                break
            yield head, bytes(have[at:end])
            at = end
        del have[:at]
        at = 0
    if have:
        raise EOFError("the archive ends within a record")


_ENTRY = pa.struct([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_ENTRY_SQL = "struct<record_id:string,record_type:string,target_uri:string,offset:bigint,length:bigint>"


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column("archive"), batch.column("content")):
            members, entries, offset, damage = [], [], 0, None
            try:
                for head, record in split_records(content.as_py()):
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record) + packer.flush()
                    entries.append({"record_id": _field(head, "WARC-Record-ID"), "record_type": _field(head, "WARC-Type"), "target_uri": _field(head, "WARC-Target-URI"), "offset": offset, "length": len(member)})
                    members.append(member)
                    offset += len(member)
            except (zlib.error, EOFError, ValueError) as error:
                damage = str(error)
            yield pa.RecordBatch.from_pydict({"archive": [archive.as_py()], "content": pa.array([b"".join(members)], pa.binary()), "entries": pa.array([entries], pa.list_(_ENTRY)), "damage": pa.array([damage], pa.string())})


def _files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """(archive, content) of the files in a folder, archives named by the part of the path that `name` finds."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.url_decode(F.regexp_extract("path", name, 1)).alias("archive"), "content")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in folder `source` with one gzip member per record, and return their index.

    File names within `source` must differ.  The new archives go to
    `target`/archives, the index to `target`/index: archive, record_id,
    record_type, target_uri, offset and length of each record, and `damage`
    for archives that could not be read to the end.
    """
    done = _files(spark, source, r"([^/]+)$").mapInArrow(_normalise, f"archive string, content binary, entries array<{_ENTRY_SQL}>, damage string")
    step = PassingTable(spark, "normalised-archives")
    done = step.write(done)
    # The writer ends every row with a separator: here a whole, empty gzip member, so that the file stays valid.
    writer = done.select("archive", F.col("content").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", END_MEMBER.decode("latin-1"))
    writer.partitionBy("archive").text(f"{target}/archives")
    damaged = done.where("damage is not null").select("archive", F.lit(None).cast(_ENTRY_SQL).alias("entry"), "damage")
    entries = done.select("archive", F.explode("entries").alias("entry"), F.lit(None).cast("string").alias("damage"))
    entries.unionByName(damaged).select("archive", "entry.*", "damage").write.parquet(f"{target}/index")
    step.clear()
    return spark.read.parquet(f"{target}/index")


_READ = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _READ.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def portion(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content, places in zip(batch.column("content"), batch.column("places")):
            content, rows, size = content.as_py(), [], 0
            for place in places.as_py():
                record = zlib.decompress(content[place["offset"] : place["offset"] + place["length"]], wbits=31)
                head, block = record[:-4].split(b"\r\n\r\n", 1)
                http, _, payload = block.partition(b"\r\n\r\n") if b"application/http" in head else (b"", b"", block)
                kind = _field(head, "WARC-Type")
                if kind == "revisit":
                    digest, length, payload = (_field(head, "WARC-Payload-Digest") or "").removeprefix("sha1:"), _field(http, "Content-Length"), None
                else:
                    digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                rows.append((_field(head, "WARC-Record-ID"), kind, _field(head, "WARC-Target-URI"), _field(head, "WARC-Refers-To"), digest, length and int(length), payload))
                size += len(record)
                if size > PORTION_BYTES:
                    yield portion(rows)
                    rows, size = [], 0
            if rows:
                yield portion(rows)


def read_records(spark: SparkSession, target: str, index: DataFrame | None = None) -> DataFrame:
    """The records that `index` names (all by default) of the normalised archives in `target`.

    Digest and size of a payload are taken from the payload itself; those of a
    revisit, which has none, from its headers.
    """
    index = spark.read.parquet(f"{target}/index") if index is None else index
    places = index.where("offset is not null").groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
    return _files(spark, f"{target}/archives", r"/archive=([^/]+)/[^/]+$").join(places, "archive").select("content", "places").mapInArrow(_read, _READ)


def _page(name: str) -> Column:
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def archive_report(pages: DataFrame) -> DataFrame:
    """One row per page, as found in its archive: size and digest of its payload, and the page it revisits."""
    spark = pages.sparkSession
    delivered, target = new_table_path(spark, "warc-streams"), new_table_path(spark, "warc-records")
    write_archives(pages, delivered)
    normalise_archives(spark, delivered, target)
    return read_records(spark, target).select(_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page("refers_to").alias("refers_to"), "target_uri")
