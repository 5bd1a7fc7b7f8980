"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanbook.llm.expressions import sanitise_text

SLICE_BYTES = 1 << 19


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(start_index, texts)`` slices of about ``SLICE_BYTES``, without splitting any text.

    Memory use is proportional to the amount of text being processed, so slicing bounds it by the
    longest text rather than by Spark's batch size.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    for start, stop in pairwise([*find_run_starts(slice_ids).tolist(), len(texts)]):
        yield start, texts[start:stop].to_pylist()


def map_texts(
    func: Callable[[list[str]], pa.Array | list],
    result_type: str,
    col_name: str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text. Nulls are passed as ``""``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.array(func(texts), arrow_type)

    return map_batches(sanitise_text(col_name))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stops - np.cumsum(stops - starts))[range_ids],
    )
