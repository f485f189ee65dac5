"""Table-level contract check: split raw events into valid and invalid rows.

A raw row is valid when user, session and URL are non-empty and its type is one
of the six allowed values, compared exactly. The invalid rows are the exact
complement, each with every reason that applies. Both are projections and
filters only, so they fuse with the scan and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.columns import is_allowed_type, text
from clickweave.schemas import INVALID_COLUMNS, VALID_COLUMNS, VALIDATION_ERROR_CODE


def passes_check() -> Column:
    """Null-safe predicate: a NULL field counts as missing, so every row lands on one side."""
    return (
        (text("user_id") != "")
        & (text("session_id") != "")
        & (text("page_url") != "")
        & F.coalesce(is_allowed_type("event_type"), F.lit(False))
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Rows that pass the check, repeats kept.

    ``cleaned_time`` stamps when the row was validated; the arrival time stands
    for that clock, so a replay of the same rows gives the same stamps.
    """
    return (
        raw.where(passes_check())
        .withColumn("cleaned_time", F.col("received_time"))
        .select(*VALID_COLUMNS)
    )


def error_message() -> Column:
    """Every failed rule, in a fixed order, each followed by '; '."""
    parts = [
        F.when(text("user_id") == "", F.lit("missing_user_id; ")).otherwise(F.lit("")),
        F.when(text("session_id") == "", F.lit("missing_session_id; ")).otherwise(F.lit("")),
        F.when(text("page_url") == "", F.lit("missing_page_url; ")).otherwise(F.lit("")),
        F.when(F.coalesce(is_allowed_type("event_type"), F.lit(False)), F.lit(""))
        .otherwise(F.lit("bad_event_type; ")),
    ]
    return F.concat(*parts)


def invalid_events(raw: DataFrame) -> DataFrame:
    """Rows that fail the check, with all raw columns and the reasons."""
    return (
        raw.where(~passes_check())
        .withColumn("error_code", F.lit(VALIDATION_ERROR_CODE))
        .withColumn("error_message", error_message())
        .select(*INVALID_COLUMNS)
    )
