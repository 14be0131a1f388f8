"""Vectorised words against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, strategies as st

from wattflow.llm.tokens import ALPHANUMERIC, BETWEEN_SPACES, joined, slices, words

PATTERNS = [(BETWEEN_SPACES, re.compile(r"[^\x20\x09-\x0D]+")), (ALPHANUMERIC, re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))]
TEXTS = st.lists(st.none() | st.text(alphabet="ab9é日 \n\t.-\x00\x85 ", max_size=30), max_size=8)


@given(TEXTS)
def test_words_match_patterns(texts):
    for kind, pattern in PATTERNS:
        w = words(pa.array(texts, pa.string()), kind)
        found = [bytes(w.data[a:b]).decode() for a, b in zip(w.starts, w.ends)]
        each = [pattern.findall(t or "") for t in texts]
        assert found == [x for e in each for x in e]
        assert np.diff(w.first).tolist() == [len(e) for e in each]
        assert len(set(w.hashes.tolist())) == len(set(found))
        assert joined(w, np.ones(len(found), bool)).to_pylist() == [" ".join(e) for e in each]


def test_slices_keep_every_row_and_bound_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 50, None, "b" * 10, "c" * 300, "", "d"], "n": list(range(6))})
    pieces = list(slices(iter([batch]), most=100))
    assert [n for p in pieces for n in p.column("n").to_pylist()] == list(range(6))
    assert all(len(p) == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 100 for p in pieces)
