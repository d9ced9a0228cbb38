"""Centred principal components of box-score rows.

The covariance of a handful of columns is a fixed-size sum: one aggregate
pass (partial sums per task, merged once) gives the means and the
cross-products, the small eigen-problem is solved on the driver, and the
projection is plain column arithmetic, so the rows never leave Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_axes(df: DataFrame, columns, k: int = 2):
    """Column means and the ``k`` leading eigenvectors of the population covariance."""
    n = len(columns)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(columns)
             for j, b in enumerate(columns) if j >= i]
    row = df.agg(*aggs).first()
    count = row["n"]
    mean = np.array([row[f"s{i}"] / count for i in range(n)])
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / count - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    return mean, vectors[:, order], values[order]


def reduce_dimensions(df: DataFrame, columns, keys, k: int = 2) -> DataFrame:
    """Coordinates of each complete row on the ``k`` leading centred components."""
    complete = df.na.drop(subset=list(columns))
    mean, axes, _ = principal_axes(complete, columns, k)
    comps = []
    for j in range(k):
        expr = F.lit(0.0)
        for i, c in enumerate(columns):
            expr = expr + (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(axes[i, j]))
        comps.append(expr.alias(f"pc{j + 1}"))
    return complete.select(*keys, *comps)
