"""Merging the channels into the common 20-column raw shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.schemas import RAW_COLUMNS, RAW_DEFAULTS, RAW_SCHEMA


def unify_raw(*frames: DataFrame) -> DataFrame:
    """Union by name; columns a channel lacks take the defaults, and no column is NULL."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for field in RAW_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in RAW_DEFAULTS:
            c = F.coalesce(c, F.lit(RAW_DEFAULTS[field.name]))
        elif field.dataType.simpleString() == "string":
            c = F.coalesce(c, F.lit(""))
        cols.append(c.cast(field.dataType).alias(field.name))
    return merged.select(*cols).select(*RAW_COLUMNS)
