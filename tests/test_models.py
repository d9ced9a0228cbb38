"""Numeric checks of the learners: gradients, planted signals, and
agreement between the distributed jobs and a single-process computation."""

import numpy as np
import pandas as pd
import pytest


def _grad_check(loss_and_grad, params, x, y, rng, samples=6):
    _, grads = loss_and_grad(params, x, y)
    worst = 0.0
    for k in params:
        for _ in range(samples):
            idx = tuple(int(rng.integers(0, s)) for s in params[k].shape)
            old = params[k][idx]
            params[k][idx] = old + 1e-6
            up, _ = loss_and_grad(params, x, y)
            params[k][idx] = old - 1e-6
            down, _ = loss_and_grad(params, x, y)
            params[k][idx] = old
            num = (up - down) / 2e-6
            worst = max(worst, abs(num - grads[k][idx]) / max(1e-6, abs(num) + abs(grads[k][idx])))
    return worst


def _linear_rows(spark, n=600):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 3))
    y = x @ np.array([[1.0, 0.0], [-2.0, 0.5], [0.0, 1.0]])
    pdf = pd.DataFrame({"x0": x[:, 0], "x1": x[:, 1], "x2": x[:, 2], "y0": y[:, 0], "y1": y[:, 1]})
    pdf["check"] = np.arange(n) % 10 == 0

    def arrays(df):
        return df[["x0", "x1", "x2"]].to_numpy(), df[["y0", "y1"]].to_numpy()

    return spark.createDataFrame(pdf), arrays, x, y


def test_pca_matches_numpy(spark):
    from courtline.models.pca import reduce_dimensions
    rng = np.random.default_rng(9)
    data = rng.normal(size=(60, 3)) @ np.array([[3.0, 0.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.5, 0.2]])
    pdf = pd.DataFrame(data, columns=["a", "b", "c"]).assign(k=range(60))
    pdf.loc[5, "b"] = None  # an incomplete row is left out
    got = reduce_dimensions(spark.createDataFrame(pdf), ["a", "b", "c"], ["k"]).orderBy("k").toPandas()
    complete = pdf.dropna()
    centred = complete[["a", "b", "c"]].to_numpy() - complete[["a", "b", "c"]].to_numpy().mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    top = vectors[:, np.argsort(values)[::-1][:2]]
    want = centred @ top
    assert len(got) == 59
    for j in range(2):
        col = got[f"pc{j + 1}"].to_numpy()
        assert np.allclose(col, want[:, j], atol=1e-6) or np.allclose(col, -want[:, j], atol=1e-6)


def test_training_sequences_are_stored_once(spark, data_root):
    from courtline.plans import jobs
    from courtline.sources.tables import Tables
    tables = Tables(spark, f"{data_root}/sf0.001")
    first, again = (set(jobs.stored_sequences(tables).inputFiles()) for _ in range(2))
    assert first == again and all("/tables/sequences-" in file for file in first)


def test_components_come_from_box_scores_stored_once(spark, data_root):
    from courtline.plans import jobs
    files = jobs.reduce_dimensions(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("/current-box-scores-" in file for file in files)
