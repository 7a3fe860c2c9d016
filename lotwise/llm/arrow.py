"""Applying a function of texts to a column, some texts at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters handed over at once; one longer text is handed over alone.
BLOCK_CHARS = 1_000_000


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[str | None]], list[list]]],
              schema: str) -> DataFrame:
    """(doc_id, ...) from ``doc_id`` and ``text``.

    ``make`` is called once in each task and returns the function that turns a
    list of texts into the lists of the other columns, which ``schema`` names.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spark = docs.sparkSession
    empty = spark.createDataFrame([], f"doc_id long, {schema}").schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        function, target = make(), to_arrow_schema(empty)
        for batch in batches:
            start, texts, size = 0, [], 0
            for row in range(batch.num_rows + 1):
                last = row == batch.num_rows
                if texts and (last or size >= BLOCK_CHARS):
                    columns = [pa.array(x, f.type) for x, f in zip(function(texts), list(target)[1:])]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][start:row], *columns],
                                                     schema=target)
                    start, texts, size = row, [], 0
                if not last:
                    texts.append(batch["text"][row].as_py())
                    size += len(texts[-1] or "")
        # Workers outlive their tasks; the next task may need the memory.
        del function
        gc.collect()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply, empty)
