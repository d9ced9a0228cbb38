"""Helpers shared by the corpus operators: staged tables, distributed positions, Arrow batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.session import new_work_dir, ship_package


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage at a table that survives lost executors, so that what is
    computed from it twice agrees.  The folder is new for each call.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(columns: Iterable[str], name: str) -> str:
    """``name``, or a variant of it that no column bears yet (names compare without case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of a few rows the caller has bounded, made without Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: StructType | str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df`` on the executors."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = function(batch)
            if result is not None:
                yield result

    return df.mapInArrow(run, schema)


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8 in runs of about ``most_bytes``; null counts as empty."""
    held, size = [], 0
    for value in texts.cast(pa.binary()):
        text = value.as_py() or b""
        held.append(text)
        size += len(text)
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def positions(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 within its ``keys``, in the order of ``order``.

    ``bucket`` must rise with ``order``.  Buckets are counted first, so a row's
    place is the size of the buckets before its own plus its place inside it and
    no task sorts a whole group.  Keys must not be null.
    """
    cell, before = fresh(df.columns, "bucket"), fresh(df.columns, "before")
    dealt = df.withColumn(cell, bucket)
    earlier = Window.partitionBy(*keys).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    counts = (dealt.groupBy(*keys, cell).agg(F.count(F.lit(1)).alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy(*keys, cell).orderBy(*order))
    return (dealt.join(counts, [*keys, cell])
            .withColumn(name, F.col(before) + inside - 1)
            .select(*df.columns, name))
