"""Row-by-row Python over Arrow batches, for operators that built-in functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 500


def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, made one at a time so long texts are not held twice."""
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in columns)


def map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    """Apply a generator over each task's rows; its tuples become rows of the given schema."""
    schema = StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        for row in function(values(batches)):
            held.append(row)
            if len(held) >= ROWS_PER_BATCH:
                yield batch()
                held.clear()
        if held:
            yield batch()

    return frame.mapInArrow(run, schema)
