"""Sinks: alert texts, audit lines, rejects and typed tables, written once per batch id.

Every write goes to its own ``batch_id=<id>`` folder under the table path and
overwrites it, so writing the same batch again (a retried micro-batch, a rerun
of a daily job) replaces its records instead of adding copies. Readers see the
union of all batch folders.

Alert texts are plain text records, one alert per line, with no key, attribute
or ordering added: the same bytes a broker topic would carry.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_PREFIX = "Message: "


def batch_path(path: str, batch_id) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id, fmt: str = "parquet") -> None:
    """Write one batch of a table, replacing any earlier write of the same batch id."""
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))


def write_alerts(alerts: DataFrame, path: str, batch_id) -> None:
    """Publish alert texts (column ``message``) as text records, idempotently per batch id."""
    alerts.select("message").write.mode("overwrite").text(batch_path(path, batch_id))


def read_alert_texts(spark: SparkSession, path: str) -> DataFrame:
    """All records of an alert destination: one row per record, column ``message``."""
    return spark.read.text(path).select(F.col("value").alias("message"))


def audit_lines(alerts: DataFrame) -> DataFrame:
    """One audit line per alert: ``'Message: '`` followed by the alert text."""
    return alerts.select(F.concat(F.lit(AUDIT_PREFIX), F.col("message")).alias("line"))


def alert_audit(alerts: DataFrame, path: str, batch_id) -> DataFrame:
    """Record each alert in the audit table and pass the alerts on unchanged."""
    write_batch(audit_lines(alerts), path, batch_id)
    return alerts


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A batch-written table without its ``batch_id`` column."""
    df = spark.read.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def read_if_any(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """A Parquet table, or None if nothing is stored at ``path``; below ``base``, folder names give columns."""
    try:
        reader = spark.read.option("basePath", base) if base else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_current(spark: SparkSession, path: str, replaced_path: str, chain: str | None = None) -> DataFrame:
    """A table written by a stream, without rows whose message was replaced by an earlier published copy.

    ``chain`` is that of all rows, for a table without such a column. What was
    replaced is a small part of the table: messages that came out of order.
    """
    rows = spark.read.parquet(path)
    replaced = read_if_any(spark, replaced_path)
    if replaced is not None:
        gone = replaced.select(*[F.col(c).alias(f"_{c}") for c in ("of_batch", "chain", "item_id")]).distinct()
        own = F.lit(chain) if chain else F.col("chain")
        rows = rows.join(gone, (F.col("batch_id") == F.col("_of_batch")) & (own == F.col("_chain")) & (F.col("item_id") == F.col("_item_id")), "left_anti")
    return rows.drop("batch_id")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session (``local[...]`` master, as in tests) may run without
    one: it gets a fresh folder of its own, set as its checkpoint folder. On a
    cluster a machine-local folder would not be seen by the executors, so a
    missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    local = tempfile.mkdtemp(prefix="txwatch-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job, inside the shared folder; Spark creates it on the first write."""
    return f"{shared_dir(spark).rstrip('/')}/txwatch/{name}-{uuid.uuid4().hex}"
