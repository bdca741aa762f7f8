"""Session helpers: shared storage locations, lineage cuts and shipping the package to workers.

Every job writes its durable outputs and lineage cuts under the shared folder the cluster names in
``spark.checkpoint.dir``. That setting is read from the session; a private folder is only created when
the session has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[int] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as a URI or path."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared root for a named job output (stable across reruns)."""
    return "/".join([shared_root(spark), "ledgerlens", *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared root for one run's intermediate table."""
    return "/".join([shared_root(spark), "ledgerlens", "_scratch", f"{name}-{uuid.uuid4().hex}"])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (it survives executor loss) and return it with a short plan."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run Arrow-batched stages."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        fd, zpath = tempfile.mkstemp(prefix="ledgerlens-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(zpath)
        _SHIPPED.add(key)
