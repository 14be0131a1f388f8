"""SetSketch grouping against all pairs of full shingle sets."""

import random

import numpy as np
import pytest

from wattflow.llm import near_duplicates
from wattflow.llm.graph import connected_components

SPACES = " \t\n\x0b\x0c\r"


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in SPACES else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected(rows, size):
    sets = {d: shingles(t, size) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéÉFG日") for _ in range(3))
    rows = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([1, 2, 5, 40, 80]))]
        for copy in range(6):
            text = list(base)
            for _ in range(copy * len(text) // 50):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) * 3, rng.choice(SPACES).join(text)))
    return rows + [(1000, None), (1001, ""), (1002, " \n "), (1003, "One"), (1004, "one"), (1005, "Two words"), (1006, "two\twords")]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size):
    rows = made_up_rows(size)
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows, size)


def test_removal_keeps_columns_and_rows_without_text(spark):
    rows = [(5, "a b c d e f g h", "x", 1), (4, "A b c d e f g h", "y", 2), (9, None, None, 3), (8, "", "z", 4), (None, "a b c d e f g h", "w", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string, kept int")
    left = near_duplicates.remove_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r.kept for r in left.collect()) == [2, 3, 4]
    assert near_duplicates.group_near_duplicates(frame.limit(0)).count() == 0


def test_each_row_is_removed_for_its_own_text(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(40)) for c in "pqrs")
    near = one.replace("p39", "other")
    rows = [(1, one, 1), (None, one, 2), (None, two, 3), (7, near, 4), (7, three, 5), (8, four, 6), (8, four, 7), (None, two + " more", 8), (None, None, 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place int")
    left = [r.place for r in near_duplicates.remove_near_duplicates(frame).collect()]
    assert len(left) == 5 and {1, 5, 9} < set(left)
    assert len({3, 8} & set(left)) == 1 and len({6, 7} & set(left)) == 1
    kept = near_duplicates.group_near_duplicates(frame).where("kept").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in kept) == [(0, 0), (0, 0), (1, 1), (7, 7), (8, 8)]


def test_sketches_merge_by_maximum():
    values = np.random.default_rng(1).integers(0, 1 << 48, 500, dtype=np.uint64)
    whole, left, right = (near_duplicates.sketch(v, np.array([0, len(v)]))[0] for v in (values, values[:300], values[200:]))
    assert (np.maximum(left, right) == whole).all()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_content_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 48, 3000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (0, 1, 30, 300, 2900, 2900)]
    bits = near_duplicates.content_bits(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert int(np.bitwise_count(x ^ y).sum()) <= len(np.setxor1d(a, b))
