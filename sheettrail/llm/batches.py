"""Conversions between Spark's Arrow record batches and Python or NumPy values."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

# Approximate number of bytes of a batch to convert to Python objects at a time.
SLICE_BYTES = 2**20


class _PickleByValue:
    """Wrapper that unpickles as its value. A broadcast would otherwise pickle the value's classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a value of bounded size to the tasks that process ``df``. Each Python worker loads it once."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of roughly ``SLICE_BYTES``."""
    # Python workers are reused, and would otherwise retain the peak memory of earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in slice_batches(batches):
        yield from zip(*map(_to_pylist, batch.columns))


def chunk_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, ending each once its total weight reaches or exceeds ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight_func(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def with_computed_columns(
    df: DataFrame, inputs: list[Column], row_func: Callable[..., tuple], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``row_func`` to each row's ``inputs``.

    Only the inputs are sent to Python, and Spark still prunes the other columns.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            columns = zip(*map(row_func, *map(_to_pylist, batch.columns)))
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it per output column or for a filter.
    result_struct = arrow_udf(compute, result_type).asNondeterministic()(input_struct)
    temp_column = "_" * max(map(len, [*df.columns, *result_type.names])) + "results"
    output_columns = {name: col(temp_column)[name] for name in result_type.names}
    return (
        df.withColumn(temp_column, result_struct)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Integer lists go through NumPy, which is many times faster."""
    if (
        pa.types.is_list(column.type)
        and pa.types.is_integer(column.type.value_type)
        and not column.null_count
    ):
        return [values.tolist() for values in column.to_numpy(zero_copy_only=False)]
    return column.to_pylist()
