"""Stored tables kept as numbered, complete versions.

A job that rewrites a stored table it also reads writes the new state to
the next version folder and commits it by the writer's ``_SUCCESS`` marker.
Readers take the highest committed version, so an interrupted write is
never visible and a re-run simply commits an equal version.  Listing goes
through the Hadoop file system API, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, hpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _committed_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/v{versions[-1]:06d}" if versions else None


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_version_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(spark: SparkSession, table_dir: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version and return it read back from storage."""
    versions = _committed_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 0
    path = f"{table_dir.rstrip('/')}/v{nxt:06d}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version below ``path`` and return the stored copy.

    Earlier versions stay, so results that still read them remain valid.
    """
    return write_version(df.sparkSession, path, df)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (model state, a marker) through the Hadoop file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None if it is absent."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty if it does not exist)."""
    fs, hpath, _ = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))
