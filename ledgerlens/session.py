"""Session defaults and the shared work folder.

Jobs that write tables, audit records or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage (HDFS, S3, ABFS ...) so that a lost executor or a restarted
driver finds the same files.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings every job here relies on: UTC session time, ANSI arithmetic and
# adaptive execution with skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would lose
    data when an executor or the driver is replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that jobs can write tables and checkpoints")
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return posixpath.join(shared_root(spark), "ledgerlens", *parts)


def source_tag(*paths: str) -> str:
    """Short stable tag for a set of input paths, used to keep the tables
    derived from different inputs apart."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:16]


def read_existing(spark: SparkSession, path: str, schema: T.StructType, form: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if there is nothing.  Any other failure
    is raised: it must not pass for an empty table."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder for one run."""
    return shared_path(spark, *parts, uuid.uuid4().hex)
