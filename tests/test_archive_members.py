"""Members of archives, damaged ones included."""

from __future__ import annotations

import io
import zipfile

from wattflow.sources.archives import extract_members


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return out.getvalue()


def test_members_of_whole_and_damaged_archives(spark):
    large = b"x" * (17 << 20)  # more than a task gathers at a time
    # Deliberately damaged for the test: the compressed bytes of the member are overwritten.
    damaged = bytearray(_zip({"c.xml": b"some text " * 50}))
    damaged[35:45] = b"\xff" * 10
    rows = [("z1", _zip({"in/a.XML": large, "b.xml": b"b", "note.txt": b"n"})), ("z2", b"no archive"), ("z3", bytes(damaged)), ("z4", None), ("z5", _zip({}))]
    frame = spark.createDataFrame(rows, "zip_name string, zip_bytes binary").selectExpr("zip_name", "timestamp'2024-01-01' as modification_date", "zip_bytes")
    got = extract_members(frame.coalesce(1), "xml").selectExpr("zip_name", "member", "length(content)", "error").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1] or "")) == [
        ("z1", "a.XML", len(large), None), ("z1", "b.xml", 1, None), ("z2", None, None, "zip_corrompu"), ("z3", "c.xml", None, "membre_illisible"),
    ]
