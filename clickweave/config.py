"""Session settings, the evaluation instant and the shared working folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = dt.timezone.utc

# The instant that "now" stands for when a job is not given one. Operators
# never read the wall clock, so a rerun with the same instant gives the same
# result.
DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=UTC)


def as_utc(ts: dt.datetime | str | None) -> dt.datetime:
    """Normalise an instant given as datetime or ISO text to an aware UTC datetime."""
    if ts is None:
        return DEFAULT_AS_OF
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Days are UTC dates, so the session time zone must be UTC. Adaptive query
    execution coalesces small shuffles, splits skewed join partitions and turns
    joins into broadcasts only after measuring the actual size of a side.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Of a key repeated in a JSON object, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder that all executors can reach: the cluster's checkpoint folder.

    The setting ``spark.checkpoint.dir`` names it. Only a local session without
    one gets a fresh scratch folder; a cluster without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # Named in the session but not yet applied to the context: apply it so
            # that DataFrame.checkpoint() writes there too.
            sc.setCheckpointDir(configured)
            found = sc.getCheckpointDir() or configured
    if found:
        if found.startswith("file:"):
            found = found[len("file:"):]
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    found = tempfile.mkdtemp(prefix="clickweave-")
    sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "clickweave", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
