"""Repeated lines against a plain scan, with odd rows."""

import hashlib
import random

from wattflow.llm import lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows):
    holders = {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(every), len(every) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def report(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as kept", "0 as high")
    return sorted(map(tuple, lines.repeated_line_report(frame).collect()))


def test_report_matches_scan(spark):
    rng = random.Random(4)
    common = [f"A line that many documents hold, é {i}" for i in range(12)] + ["short", "", "x" * 19, "y" * 20]
    rows = []
    for doc_id in rng.sample(range(-500, 500), 300):
        chosen = [rng.choice([c, c.upper(), f"  {c}\t\r"]) for c in rng.choices(common, k=rng.randint(0, 6))]
        rows.append((doc_id, "\n".join([*chosen, common[0] if doc_id % 3 else f"only here {doc_id} and nowhere else"])))
    rows += [(1000, None), (1001, ""), (1002, "\n" * 9), (1003, "\n".join([common[1]] * 5000))]
    assert report(spark, rows) == expected(rows)


def test_only_short_lines_and_empty_tables(spark):
    rows = [(i, "short\nlines") for i in range(5)] + [(9, None)]
    assert report(spark, rows) == expected(rows)
    assert report(spark, []) == []
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == rows


def test_rows_without_an_id_are_never_the_last(spark):
    line = "a line of more than twenty characters"
    rows = [(None, line), (None, line + "\nb"), (1, line), (2, line)]
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, ""), (None, "b"), (1, ""), (2, line)], key=str)
