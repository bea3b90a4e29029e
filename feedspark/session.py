"""Session-level helpers: shipping the package to Python workers and finding
the shared folder where jobs keep stored tables, quarantines and checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedspark`` importable on every executor's Python workers.

    Jobs with pandas UDFs reference this package's functions.  The package is
    zipped once per SparkContext and distributed with ``addPyFile``, the same
    as ``spark-submit --py-files``.
    """
    try:
        sc = spark.sparkContext
        key = id(sc._jsc)
    except Exception:
        sc, key = None, id(spark)
    with _lock:
        if key in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="feedspark-pkg-")
        archive = os.path.join(out_dir, "feedspark.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(root):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.join("feedspark", os.path.relpath(full, root)))
        if sc is not None:
            sc.addPyFile(archive)
        else:
            spark.addArtifacts(archive, pyfile=True)
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  A
    local-mode session without the setting gets a fresh temporary folder, so
    tests and single-machine runs work out of the box.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedspark-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
