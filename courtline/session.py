"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("courtline")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist state (ledger snapshots, stream checkpoints, staged
    serving tables) write below this folder so that a lost executor or a
    restarted driver finds the data again.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and required:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Pandas UDFs).

    The package is zipped once per session into the shared folder and added
    with ``addPyFile``, which is how code reaches executors on a cluster
    where it is not installed.  Without a shared folder the workers are
    assumed to have the package installed already.
    """
    import hashlib
    import io
    import zipfile

    if spark.conf.get("courtline.package.shipped", "false") == "true":
        return
    base = shared_dir(spark, required=False)
    if not base:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(os.path.join(root, "courtline")):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    data = buf.getvalue()
    path = f"{base.rstrip('/')}/packages/courtline-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    spark.sparkContext.addPyFile(path)
    spark.conf.set("courtline.package.shipped", "true")
