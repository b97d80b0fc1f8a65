"""Session-level helpers shared by every job: shared work folders, UTC, single values.

Jobs that write intermediate or output tables put them in a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that every executor
can read them and a lost executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode session,
    whose executors share one file system, gets a fresh folder of its own when unset.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        named = sc.getConf().get("spark.checkpoint.dir", None)
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="tessera-checkpoint-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so instants print and truncate the same everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scalar(df: DataFrame, expr):
    """The single value of a one-row aggregate (``df.agg(expr)``), fetched to the driver.

    Used for global constants (a mean, a maximum, a count) that later expressions take as
    literals, instead of joining a one-row frame to every row.
    """
    return df.agg(expr.alias("_value")).first()["_value"]


def unique_name(prefix: str) -> str:
    """A table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
