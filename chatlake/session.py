"""Where jobs put what they write: a shared folder named by the session.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage, a shared mount).  Jobs that must write (exports, the
ingested store, streaming progress) put their output under it, and operators
that cut lineage use reliable ``checkpoint()`` into it.  A machine-local
temporary folder is used only when the setting is unset in local mode, as in
tests; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Functions used inside tasks are sent along: executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; on a cluster it must name storage every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="chatlake-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path there; plain paths and any scheme that
    Arrow knows, with Spark's names for S3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path)))


def partition_folder(column: str, value: str | None) -> str:
    """``column=value`` as Spark reads it back from a path."""
    if not value:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage like ``checkpoint()``, but runs the plan a single time and
    keeps the columns prunable for later readers.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
