"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 1 << 30


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id", seed: int = 11) -> tuple[list, dict]:
    """About ``per_label`` rows of each label value, chosen by a hash of ``key``; and all label counts.

    Never more than 1.2 times that many rows reach the driver for each label.
    """
    sizes = {row[0]: row[1] for row in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if not sizes:
        return [], {}
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SPACE))
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (drawn < int(SPACE * min(1.0, per_label / size))))
    picked = rows.where(chosen).limit(int(1.2 * per_label * len(sizes))).collect()
    return sorted(picked, key=lambda row: (row[key], row["text"])), sizes
