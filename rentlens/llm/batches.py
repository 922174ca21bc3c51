"""Work on whole texts in Arrow batches, a bounded number of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


def map_texts(docs: DataFrame, made: pa.Schema,
              columns: Callable[..., Sequence[Sequence]],
              id_column: str = "doc_id", text_column: str = "text", *others: str,
              block_rows: int = 500) -> DataFrame:
    """The id of every row, with the columns ``made`` from its text.

    ``columns`` gets a list of texts, and one for each of the columns
    ``others``; it returns one sequence for each field of ``made``. A null
    text is passed on as an empty one. No further column of ``docs`` is read,
    so their names can't clash.
    """
    schema = pa.schema([pa.field(id_column, pa.int64()), *made])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                values = columns(*[column.to_pylist() for column in block.columns[1:]])
                arrays = [pa.array(x, field.type) for x, field in zip(values, made, strict=True)]
                yield pa.RecordBatch.from_arrays([block.column(0), *arrays], schema=schema)

    texts = docs.select(F.col(id_column).cast("long").alias(id_column),
                        F.coalesce(text_column, F.lit("")).alias(text_column), *others)
    return texts.mapInArrow(work, from_arrow_schema(schema))
