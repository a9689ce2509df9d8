"""Run vectorized NumPy kernels over batches of short series.

``applyInPandas`` has a per-group overhead that outweighs the computation when a group is only a few
dozen months. Instead, Spark partitions and sorts the rows by series as it does for a window, usually
reusing an existing window's shuffle, and each task processes thousands of series per batch.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from paytide.operators.series import Keys, series_window

Kernel = Callable[[np.ndarray], np.ndarray]

# Rows buffered per task; large enough for a chunk to contain many series of each length.
_CHUNK_ROWS = 2**16


def apply_to_series(
    series: DataFrame,
    keys: Keys,
    inputs: Sequence[Column],
    kernel: Kernel,
    outputs: Sequence[str],
    block_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Add the double columns ``outputs``, computed by ``kernel`` from the non-null ``inputs``.

    The kernel receives an array of shape (series, months, inputs) containing equal-length series,
    each sorted by month, with about ``block_rows`` rows in total. It must return an array of shape
    (series, months, outputs). NaN results are converted to null.
    """
    columns = series.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_series(batches):
            starts = np.flatnonzero(chunk["_position"].to_numpy() == 1)
            values = np.column_stack(
                [column.to_numpy() for column in chunk.columns[len(columns) : -1]]
            )
            results = np.empty((len(chunk), len(outputs)))
            for row_indices in equal_length_blocks(
                np.diff(starts, append=len(chunk)), block_rows
            ):
                results[row_indices] = kernel(values[row_indices])
            yield from with_doubles(
                chunk.select(columns), outputs, results
            ).to_batches()

    prepared = series.select(
        "*",
        *(
            column.cast("double").alias(f"_input_{index}")
            for index, column in enumerate(inputs)
        ),
        row_number().over(series_window(keys)).alias("_position"),
    )
    return prepared.sortWithinPartitions(*keys, "report_month").mapInArrow(
        process_partition, schema_with_doubles(series, outputs)
    )


def equal_length_blocks(
    lengths: np.ndarray, block_rows: int = _CHUNK_ROWS
) -> Iterator[np.ndarray]:
    """Group consecutive runs by length and yield matrices of row indices, with one run per matrix row."""
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        group_starts = starts[lengths == length]
        runs_per_block = max(1, block_rows // length)
        for offset in range(0, len(group_starts), runs_per_block):
            yield group_starts[offset : offset + runs_per_block, None] + np.arange(
                length
            )


def with_doubles(table: pa.Table, names: Sequence[str], values: np.ndarray) -> pa.Table:
    """Append the columns of the ``values`` matrix to the table, converting NaN to null."""
    for name, column in zip(names, values.T):
        table = table.append_column(name, pa.array(column, from_pandas=True))
    return table


def schema_with_doubles(df: DataFrame, names: Sequence[str]) -> StructType:
    """Return the Spark schema matching the output of ``with_doubles``."""
    return StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in names)]
    ).toNullable()


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks aligned to series boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        n_complete_rows = sum(map(len, pending)) - batch["_position"][-1].as_py()
        if n_complete_rows >= _CHUNK_ROWS:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, n_complete_rows)
            pending = table.slice(n_complete_rows).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
