"""Materialised intermediate tables in the shared work folder.

The enriched clean log is the table every projection job reads.  Rebuilding
it inside each job would repeat the deduplication shuffle and the ratings
join per query; instead it is written once per input version below
``spark.checkpoint.dir`` and read back by later jobs.  The input version is a
fingerprint of the input files (paths, sizes and modification times) plus a
code version, so new or changed landed files produce a new table and never
a stale one.  Writes go to a unique staging folder that is renamed into
place, so a reader never sees a half-written table and a lost executor only
costs a retried task.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtline.session import shared_dir

# Bumped whenever the logic behind a materialised table changes.
CODE_VERSION = "clean-log-5"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the listing (name, size, modification time) of every input file."""
    h = hashlib.sha256(CODE_VERSION.encode())
    for path in paths:
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            h.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for e in sorted(entries):
            h.update(repr(e).encode())
    return h.hexdigest()[:20]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def materialize(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                metrics: Callable[[DataFrame], tuple[DataFrame, Callable[[], dict]]] | None = None) -> DataFrame:
    """Read table ``name`` for this version of ``inputs``, building and writing it first if absent.

    Without a shared folder (``spark.checkpoint.dir`` unset) the table is
    returned as a lazy plan instead.  ``metrics`` may wrap the plan with
    ``DataFrame.observe`` so counts are gathered in the same pass as the write;
    they are stored as ``_metrics.json`` beside the table.
    """
    base = shared_dir(spark, required=False)
    if not base:
        return build()
    final = f"{base.rstrip('/')}/tables/{name}-{fingerprint(spark, inputs)}"
    if not exists(spark, f"{final}/_SUCCESS"):
        staging = f"{base.rstrip('/')}/tables/_staging-{name}-{uuid.uuid4().hex[:12]}"
        df = build()
        get_metrics = None
        if metrics is not None:
            df, get_metrics = metrics(df)
        df.write.mode("errorifexists").parquet(staging)
        if get_metrics is not None:
            _write_text(spark, f"{staging}/_metrics.json", json.dumps(get_metrics(), default=str))
        fs, src = _fs(spark, staging)
        _, dst = _fs(spark, final)
        if not fs.exists(dst) and not fs.rename(src, dst) and not fs.exists(dst):
            raise RuntimeError(f"could not publish {staging} as {final}")
    return spark.read.parquet(final)


def stored_metrics(spark: SparkSession, table_path: str) -> dict | None:
    """The metrics written beside a materialised table, if any."""
    path = f"{table_path}/_metrics.json"
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
