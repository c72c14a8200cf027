"""Session helpers: shared work folder, table loading and dataset-scoped output paths.

Jobs that persist results (splits, fitted models, upserted tables, stream
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; only a local-mode session
without one gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.  Any other
    session without it is an error, because a machine-local folder does not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    root = configured or current
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return _strip_scheme(root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="statlane-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return root


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def dataset_tag(source_dir: str) -> str:
    """Short stable name for a dataset folder, used to scope stored outputs."""
    norm = os.path.abspath(source_dir.rstrip("/"))
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def output_dir(spark: SparkSession, source_dir: str, job: str, *parts: str) -> str:
    """Folder for a job's stored outputs over one dataset."""
    return os.path.join(work_root(spark), "statlane", dataset_tag(source_dir), job, *parts)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, once per session.

    Python UDFs and grouped-map functions are pickled by reference to their
    module, so workers must be able to import it.  When the package is not
    installed on the workers, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_statlane_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="statlane-pkg-")
    archive = os.path.join(archive_dir, "statlane.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._statlane_shipped = True


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
