"""Session-level helpers: shared work folders, saved results and written-table lineage cuts."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``, once per context.

    Python user functions defined in this package are pickled by reference, so a
    worker must be able to import it; the package is zipped and distributed with
    ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="treelift-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "treelift"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="treelift")
        sc.addPyFile(archive)
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session may fall back to a
    fresh folder of its own, since a machine-local folder is invisible to the other
    hosts of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="treelift-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, for results that later sessions look up.

    Spark gives each application a folder of its own below it, which only serves
    where the setting is absent.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def finished_runs(spark: SparkSession, base: str, last: str) -> list[str]:
    """Folders directly below ``base`` whose table ``last`` was written to its end.

    Every run writes to a new folder of its own, so an interrupted run is passed over
    and concurrent ones don't meet. A storage error is raised, not taken for an absent run.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/*/{last}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(f"{base}/{status.getPath().toString().split('/')[-3 - last.count('/')]}" for status in found)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/treelift-work/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a folder in the shared checkpoint
    folder) and return a DataFrame reading it: durable across executor loss, with
    a one-node plan."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created earlier in the same run.

    Only paths made by ``work_folder`` callers are passed here, never a path that
    came from an argument, a setting or the data.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)
