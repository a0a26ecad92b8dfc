"""Logistic regression in blocks of features and messages against the recurrence on a dense matrix."""

import numpy as np
import pytest

from mailsift.operators import logistic


def dense_fit(x, y, step, reg, max_iter, tol):
    w = np.zeros(x.shape[1])
    for t in range(1, max_iter + 1):
        eta = step / np.sqrt(t)
        new = w * (1 - reg * eta) - eta * (x.T @ (1 / (1 + np.exp(-x @ w)) - y)) / len(y)
        done = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w, t


@pytest.mark.parametrize("blocks", [(4, 3), (1000, 1000)])
def test_weights_and_steps_match_a_dense_matrix(spark, monkeypatch, blocks):
    monkeypatch.setattr(logistic, "FEATURES", blocks[0])
    monkeypatch.setattr(logistic, "MESSAGES", blocks[1])
    rng = np.random.default_rng(6)
    x = np.where(rng.random((20, 11)) < 0.3, rng.random((20, 11)) * 4, 0)
    x[7:11], x[:, 4:8] = 0, 0  # messages without features, and a whole block of features without messages
    y = rng.integers(0, 2, 20)
    features = spark.createDataFrame([(i, j, float(x[i, j])) for i, j in np.argwhere(x).tolist()], "mail_id long, idx int, value double")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)] + [(99, None)], "mail_id long, label int")
    settings = {"step": 1.0, "reg": 0.1, "max_iter": 6, "tol": 0.02}
    weights, steps = logistic.fit_logistic(features, labels, 11, **settings)
    want, t = dense_fit(x, y, **settings)
    got = {r.idx: r.weight for r in weights.collect()}
    assert steps == t > 2 and sorted(got) == list(range(11))
    assert [got[i] for i in range(11)] == pytest.approx(want)


def test_features_that_are_no_numbers_and_missing_messages_fail(spark):
    labels = spark.createDataFrame([(1, 1)], "mail_id long, label int")
    features = spark.createDataFrame([(1, 0, float("nan"))], "mail_id long, idx int, value double")
    with pytest.raises(ValueError, match="not finite"):
        logistic.fit_logistic(features, labels, 1)
    with pytest.raises(ValueError, match="no training"):
        logistic.fit_logistic(features, labels.limit(0), 1)


def test_models_that_leave_out_a_fold_descend_together(spark, tmp_path):
    rng = np.random.default_rng(8)
    x, y, fold = rng.integers(1, 4, (12, 5)).astype(float), np.arange(12) % 2, np.arange(12) // 2 % 2
    scales = np.array([[1.0, 0.5, 2.0, 0.0, 1.0], [0.3, 1.0, 0.0, 2.0, 1.0], [1.0] * 5])
    features = spark.createDataFrame([(i, j, float(x[i, j])) for i in range(12) for j in range(5)], "mail_id long, idx int, value double")
    labels = spark.createDataFrame([(i, int(y[i]), int(fold[i])) for i in range(12)], "mail_id long, label int, fold int")
    messages = logistic.training_messages(features, labels, str(tmp_path / "messages"))
    weights, steps = logistic.descend(messages, scales, [6, 6, 12], step=1.0, reg=0.1, max_iter=6, tol=0.02)
    for k in range(3):
        want, t = dense_fit((x * scales[k])[fold != k], y[fold != k], 1.0, 0.1, 6, 0.02)
        assert steps[k] == t and weights[k] == pytest.approx(want)
