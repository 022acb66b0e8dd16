import numpy as np
import pyarrow as pa
import pytest

from titlebridge.llm import logistic
from titlebridge.llm.logistic import fit, pack_examples


def test_streams_examples_too_large_to_cache_and_matches_cached_fit(spark, monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.random((400, 6)) < [0.3, 0.2, 0.1, 0.4, 0.02, 0.3]
    labels = rng.random(400) < logistic.sigmoid(features @ [3, -2, 1, 0, 0, 0] - 1)
    examples_df = spark.createDataFrame(
        pa.table(pack_examples(pa.array(labels.astype(int)), *np.nonzero(features)))
    )
    fit_args = (
        examples_df.coalesce(1),
        np.array([2, -1.5, 1, 0.01, 0.3, 0]),
        features.sum(axis=0),
        1.0,
    )
    weights, intercept = fit(*fit_args)
    monkeypatch.setattr(logistic, "_ENTRIES_PER_TASK", 1)
    monkeypatch.setattr(
        logistic,
        "LogisticRegression",
        lambda **_: pytest.fail("the examples were cached"),
    )
    streamed_weights, streamed_intercept = fit(*fit_args)
    assert [*streamed_weights, streamed_intercept] == pytest.approx(
        [*weights, intercept], abs=0.01
    )
    assert (streamed_weights == 0).tolist() == (weights == 0).tolist() and 0 in weights
