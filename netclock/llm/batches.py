"""Helpers for running NumPy and Arrow code over batches of text on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from netclock.llm.expressions import with_struct_fields
from netclock.session import new_scratch_path
from netclock.sources.folders import HadoopPath

_PACKAGE_NAME = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-sources.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    with _DISTRIBUTION_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _sources(files(_PACKAGE_NAME), _PACKAGE_NAME):
                archive.writestr(name, source)
        zip_path = HadoopPath(spark, new_scratch_path(spark, "library")).write_file(
            _ARCHIVE_NAME, buffer.getvalue()
        )
        spark.sparkContext.addPyFile(zip_path)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: pa.Schema,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int,
) -> DataFrame:
    """Append the columns in ``schema``, which ``func`` returns as a dict, replacing any with the same names.

    ``func`` receives Arrow arrays for ``text`` and ``extra_cols``, sliced to about ``slice_bytes`` of text per call.
    All other columns stay in the JVM.
    """
    distribute_package(df.sparkSession)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*[values[chunk] for values in columns])
            for chunk in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, schema).to_struct_array()
                for result in results
            ]
        )

    return with_struct_fields(
        df, F.arrow_udf(process_batch, from_arrow_schema(schema))(text, *extra_cols)
    )


def slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices, each exceeding ``target_size`` by less than the size of its last item."""
    starts = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(starts // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Group consecutive texts into slices of about ``target_bytes`` bytes, without splitting any text."""
    return slices(pc.binary_length(texts).to_numpy(), target_bytes)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets, which must run from 0 to ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
