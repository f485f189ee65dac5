"""Running numpy code over the texts of a DataFrame in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.llm.word_windows import chunks

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, list]
Work = Callable[[Columns], dict[str, object]]


def map_chunks(frame: DataFrame, prepare: Callable[[], Work], schema: str, size_of: str = "text") -> DataFrame:
    """Apply a function to the columns of a few MB of rows at a time.

    Each task calls `prepare` once, for lookup tables, and then the function that it
    returns: from lists by column name to columns by name, of any number of rows.
    `size_of` names the text or array column by whose length the rows are cut.
    """
    frame.sparkSession.conf.set(BATCH_BYTES, str(64 << 20))
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            column = batch.column(size_of)
            texts = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
            sizes = pc.binary_length(column) if texts else pc.multiply(pc.list_value_length(column), 8)
            for part in chunks(pc.fill_null(sizes, 1).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                made = work({name: rows.column(name).to_pylist() for name in rows.schema.names})
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in target], schema=target)

    return frame.mapInArrow(run, schema)


def text_function(prepare: Callable[[], Callable[[list], dict[str, object]]], result: str) -> Callable[[Column], Column]:
    """A column function of one text column, computed a few MB at a time.

    Like `map_chunks`, but one struct comes back for each row, and the other columns of
    the frame never leave the JVM.
    """
    @F.pandas_udf(result)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = prepare()
        for texts in batches:
            rows = texts.tolist()
            parts = [pd.DataFrame(work(rows[part])) for part in chunks([len(t) if t else 1 for t in rows])]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(work([]))

    return run
