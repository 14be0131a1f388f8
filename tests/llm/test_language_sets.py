"""Language sets of made-up n-gram counts."""

import numpy as np

from wattflow.llm.language import mixtures


def test_small_shares_and_many_languages_are_found():
    rng = np.random.default_rng(5)
    model = rng.dirichlet(np.full(300, 0.3), 7) + 1e-6
    model /= model.sum(axis=1, keepdims=True)
    true = np.zeros((4, 7))
    true[0, [0, 3]] = 0.98, 0.02
    true[1, :6] = 0.3, 0.25, 0.2, 0.13, 0.1, 0.02
    true[2, 4] = 1
    true[3] = 1 / 7
    times = np.stack([rng.multinomial(50_000, p / p.sum()) for p in true @ model])
    text, gram = np.nonzero(times)
    found = mixtures(model.T[gram].astype(np.float32), times[text, gram], np.searchsorted(text, np.arange(4)))
    assert ((found > 0) == (true > 0)).all()
    assert np.abs(found - true).max() < 0.01
