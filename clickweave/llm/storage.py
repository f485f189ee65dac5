"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import new_run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to a fresh table in the shared folder and read it back.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation.
    """
    path = f"{new_run_dir(frame.sparkSession, job)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_places(frame: DataFrame, name: str = "place") -> DataFrame:
    """Add to each row of a stored table its `file` and its number `at` in that file.

    Unlike an id in the data, a place is never missing or repeated, and every read of the
    table gives the same one. A frame that is not read from files is stored first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias(name)
    try:
        return frame.select("*", place)
    except AnalysisException:
        return stored(frame, "placed-rows").select("*", place)
