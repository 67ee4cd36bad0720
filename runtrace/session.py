"""Session-level helpers: checkpoint folder and materialisation."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from `spark.checkpoint.dir`.

    On a cluster the folder must be shared storage named by the session
    setting.  Only a local-mode session without the setting gets a fresh
    private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="runtrace-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder and cut its lineage.

    Used where a result feeds several later stages or holds values
    (positions, partition ids) that must not be recomputed differently
    after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def python_partitions(spark: SparkSession) -> int:
    """Partitions for a stage that runs this package's Python over Arrow batches: at
    least one per core of the cluster, so small inputs are not coalesced onto one worker.
    The workers get the package here."""
    ship_package(spark)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Every stage that runs the package's own Python code calls this first.  The
    source files are sent once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(root)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-package-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(root):
            for file in files:
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    out.write(path, os.path.join(name, os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


_shipped: set[str] = set()
