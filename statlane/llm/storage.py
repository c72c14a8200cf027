"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whole texts that have to move between tasks can travel compressed, each on its own.
"""

from __future__ import annotations

import uuid

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, below the shared folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps start from the files, so a lost executor repeats only the
    step it was working on, and a costly step runs once however often its
    result is used.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def compressed(text: str | Column) -> Column:
    """A text as Zstandard bytes, less than half as long as prose; a null stays null."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        codec = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda text: codec.compress(text.encode()), na_action="ignore")

    return run(text)


def expanded(data: str | Column) -> Column:
    """The text that :func:`compressed` was given."""

    @F.pandas_udf("string")
    def run(packed: pd.Series) -> pd.Series:
        codec = zstandard.ZstdDecompressor()
        return packed.map(lambda data: codec.decompress(data).decode(), na_action="ignore")

    return run(data)
