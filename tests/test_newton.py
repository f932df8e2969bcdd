"""Test that Newton step sums stay accurate at extreme log-odds with few log evaluations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from wearcast.operators import newton


@pytest.mark.parametrize("n_models", [1, 40])
@pytest.mark.parametrize("intercept", [-900, -40, 0, 40, 900])
def test_loss_terms_are_accurate_with_few_log_evaluations(
    monkeypatch, n_models, intercept
):
    rng = np.random.default_rng(0)
    log_input_sizes = []
    log1p = np.log1p
    x = np.column_stack([np.ones(4099), rng.normal(size=(4099, 2))])
    coefs = rng.normal(size=(n_models, 3)) + [intercept, 0, 0]
    group_sizes = np.full(n_models, len(x))
    expected = newton.compute_grouped_loss_terms(
        np.tile(x, (n_models, 1)), group_sizes, coefs
    )
    monkeypatch.setattr(
        np, "log1p", lambda odds: log_input_sizes.append(odds.size) or log1p(odds)
    )
    actual = newton.loss_terms(x, coefs)

    assert_allclose(actual[:, 0], expected[:, 0], rtol=1e-12)
    assert_allclose(actual, expected, rtol=1e-11, atol=1e-10)
    assert sum(log_input_sizes) < group_sizes.sum() / 10
