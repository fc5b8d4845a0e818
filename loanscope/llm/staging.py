"""Intermediate tables in the folder that all machines share.

A step that several later steps read is written once as Parquet and read
back. The files survive the loss of any executor, cut the lineage, and give
Spark exact sizes for its later plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/staged/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of its own and return it as read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
