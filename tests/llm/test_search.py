"""Reversed search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from wattflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, most=10):
    have = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    have = [(doc_id, counts) for doc_id, counts in have if counts]
    number, length = len(have), sum(sum(c.values()) for _, c in have)
    holders = Counter(term for _, counts in have for term in counts)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, counts in have:
            norm = 25 + 75 * sum(counts.values()) * number // length
            weight = lambda term: math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm)) for t in terms(text) if counts[t])
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up_texts(count, seed):
    rng = random.Random(seed)
    vocabulary = ["Ab", "ab", "ÀB", "x1", "1", "日本", "the", "the", "the"] + [f"w{i}" for i in range(60)]
    return [" ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "_"]) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_ranks_match_scoring_everything(spark, monkeypatch):
    texts = made_up_texts(400, 1)
    documents = list(enumerate(texts + texts[:50])) + [(900, None), (901, ""), (902, "?!"), (903, "the " * 60000)]
    items = list(enumerate(made_up_texts(30, 2))) + [(70, None), (71, " "), (72, "unheard"), (73, "the the ab")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "0 as score", "0 as item_id").repartition(7)
    wanted = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as rank")
    assert sorted(map(tuple, search.rank_documents(frame, wanted).collect())) == expected(documents, items)
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    monkeypatch.setattr(search, "CELLS", 64)
    assert sorted(map(tuple, search.rank_documents(frame, wanted, 3).collect())) == expected(documents, items, 3)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(nothing, items).collect() == []
    assert search.rank_documents(nothing, items.limit(0)).collect() == []


def test_missing_and_repeated_ids(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a")], "item_id long, text string")
    got = [tuple(r)[:3] for r in search.rank_documents(documents, items).collect()]
    assert sorted(got, key=str) == sorted([(i, rank, d) for i in (None, 5) for rank, d in ((1, 1), (2, 1), (3, None))], key=str)
