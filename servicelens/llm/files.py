"""Reading and writing files of the shared scratch folder from Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from servicelens.session import scratch_path


def open_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the session's shared checkpoint folder."""
    folder = scratch_path(spark, name)
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    return folder


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file``, ``hdfs``, ``s3``, ``gs``) or absolute path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of a task uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a Parquet table of the scratch folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """The name with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name
