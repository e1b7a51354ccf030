"""Running NumPy over a text column, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rubric_spark.operators.columns import named, require_columns

SLICE_BYTES = 1 << 20


def sanitize_text_column(rows: DataFrame, name: str) -> Column:
    """A column as valid text: null becomes empty, and a broken byte sequence the replacement character."""
    require_columns(rows, name)
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def text_udf(
    function: Callable[..., pa.Array],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """A column function that hands ``function`` its texts, and any further columns, in slices of ``slice_bytes``.

    Each slice's result is sent back on its own, so neither side holds the results of a whole batch.
    """

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in slices(columns[0], slice_bytes):
                yield function(*(column[rows] for column in columns)).cast(result_type)

    over_slices.__name__ = function.__name__
    return F.arrow_udf(over_slices, from_arrow_type(result_type))


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of rows that hold at most ``slice_bytes`` each. A longer text is a range of its own, and stays whole."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the offsets that divide them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between consecutive offsets: the inverse of :func:`utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these sizes, the number of its run and its place within the run."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values between consecutive offsets, as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    owners: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are in the order of their owners."""
    return to_list_array(np.searchsorted(owners, np.arange(count + 1)), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per row from its fields' columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in ``known``, or -1."""
    return pc.index_in(values, value_set=pa.array(known)).fill_null(-1).to_numpy()
