"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from tessera.session import work_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new shared folder and reads it back.

    The result has no lineage behind it, survives the loss of executors, and its size is
    known to the planner, which then broadcasts it only when it is small.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that Hadoop or Spark names."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)
