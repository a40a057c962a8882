"""Where jobs keep the tables they write along the way.

Jobs that must materialise data (checkpoints, bundles, predictions, stream
state) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, so tests and notebooks work out of the box;
on a cluster the setting is required, because a machine-local folder is not
visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodline-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded copy.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike cached or locally checkpointed blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and return the table read back.

    For loops: unlike a checkpoint, the table read back carries nothing of the
    plan that made it, so plans stay small however many rounds there are.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (Arrow UDFs) call this before building
    their UDF.  The zip is built next to the driver and only the driver reads
    it: ``addPyFile`` serves it to every executor, so no executor needs to
    see the driver's disk.  Installations that already provide the package on
    every worker lose nothing: the shipped copy is identical.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import moodline

    pkg = os.path.dirname(os.path.abspath(moodline.__file__))
    parent = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="moodline-pkg-"), "moodline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _SHIPPED.add(app)
