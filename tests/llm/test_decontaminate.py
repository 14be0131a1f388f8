"""Suffix-array decontamination against a window-by-window scan."""

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import Row

from wattflow.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, benchmark, window=10):
    out = []
    for doc_id, text in documents:
        have, hit, items = tokens(text), set(), set()
        for item_id, item in benchmark:
            words = tokens(item)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                for start in range(len(have) - size + 1):
                    if have[start : start + size] == words[at : at + size]:
                        hit |= set(range(start, start + size))
                        items.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        out.append((doc_id, len(have), len(hit), len(items), digest, bool(hit)))
    return sorted(out, key=str)


def made_up_corpus(seed):
    rng = random.Random(seed)
    vocabulary = ["ab", "cd", "é1", "x", "Y2", "ßz", "日本"]
    sentence = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    benchmark = [(i, sentence(rng.choice([1, 4, 9, 10, 11, 25, 40]))) for i in range(12)] + [(3, None), (50, ""), (51, "... !"), (None, sentence(12))]
    documents = []
    for i in range(60):
        parts = [sentence(rng.randint(0, 30))]
        if i % 3 == 0:
            parts += [rng.choice(benchmark)[1] or "", sentence(rng.randint(0, 9))]
        documents.append((i, " ".join(parts)))
    return documents + [(100, None), (101, ""), (102, "?!"), (7, documents[7][1])], benchmark + benchmark[:2]


def test_report_matches_window_scan(spark):
    documents, benchmark = made_up_corpus(1)
    benchmark = [b for b in benchmark if len(tokens(b[1])) != 1]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontaminate.contamination_report(frame, items).drop("longest_match", "item_ids").collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, benchmark)


def test_blocks_of_benchmark_give_the_same_result(spark, monkeypatch):
    documents, benchmark = made_up_corpus(2)
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    got = decontaminate.contamination_report(frame, items).drop("longest_match", "item_ids").collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, benchmark)


def test_removal_keeps_clean_rows_whole(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    rows = [Row(doc_id=1, text=f"so {passage} it is", spans="a", n_words=1), Row(doc_id=2, text="word0 word1 word2", spans="b", n_words=2), Row(doc_id=3, text=None, spans=None, n_words=3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")
    clean = decontaminate.remove_contaminated(frame, spark.createDataFrame([(1, passage)], "item_id int, text string"))
    assert clean.schema == frame.schema
    assert sorted(clean.collect()) == rows[1:]


def test_longest_match_and_empty_tables(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    items = spark.createDataFrame([(1, passage)], "item_id int, text string")
    frame = spark.createDataFrame([(1, "a " + " ".join(passage.split()[3:20]))], "doc_id long, text string")
    assert decontaminate.contamination_report(frame, items).first().longest_match == 17
    assert decontaminate.contamination_report(frame.limit(0), items).count() == 0
    assert not decontaminate.contamination_report(frame, items.limit(0)).first().contaminated


def test_a_passage_that_all_items_and_documents_share(spark):
    opening = " ".join(f"word{i}" for i in range(20))
    benchmark = [(i, f"{opening} item{i} asks") for i in range(40)] + [(99, f"before {opening}")]
    documents = [(i, f"{opening} item{i % 50} asks document{i}") for i in range(60)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontaminate.contamination_report(frame, items).drop("longest_match", "item_ids").collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, benchmark)


def test_matching_a_large_batch_takes_little_memory():
    documents, _ = made_up_corpus(3)
    text = " ".join(t for _, t in documents if t)
    texts = [text] * ((8 << 20) // len(text.encode()))
    n = len(texts)
    batch = pa.record_batch({
        "text": pa.array(texts),
        "n_words": pa.array([0] * n, pa.int64()),
        "spans": pa.array([[]] * n, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))),
        "item_ids": pa.array([[]] * n, pa.list_(pa.string())),
        "longest_match": pa.array([0] * n, pa.int64()),
    })
    items = decontaminate.Items.of(pa.table({"item_id": ["a"], "text": [" ".join(f"word{i}" for i in range(12))]}), 10)
    tracemalloc.start()
    rows = sum(len(b) for b in decontaminate.mark_matches(iter([batch]), items))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == n
    assert peak < 150 << 20
