"""Apply Python functions to DataFrame rows in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A worker needs many times its batch size in memory, so Spark's default is too large for text.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20

Columns = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield the columns of ``schema`` in order.

    Sets a batch size limit if the session has none. The result is evaluated lazily, so the limit
    remains set after this call.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Map each row to one row of ``schema``; ``func`` receives the column values positionally.

    ``passthrough_cols`` are not passed to ``func`` and are appended to its output unchanged.
    """
    input_cols = [
        f"_{i}" for i, name in enumerate(df.columns) if name not in passthrough_cols
    ]
    renamed_cols = [
        name if name in passthrough_cols else f"_{i}"
        for i, name in enumerate(df.columns)
    ]
    output_schema = StructType(
        [*StructType.fromDDL(schema), *(df.schema[name] for name in passthrough_cols)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if batch.num_rows:
                results = (func(*row) for row in iter_rows(batch.select(input_cols)))
                yield *zip(*results, strict=True), *batch.select(
                    passthrough_cols
                ).columns

    return map_batches(df.toDF(*renamed_cols), process_batches, output_schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)
