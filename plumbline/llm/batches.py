"""Utilities for running NumPy code over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plumbline.runtime.session import apply_default_settings

Batches = Iterator[pa.RecordBatch]

_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}
_SLICE_BYTES = 1 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a byte limit per batch, as row count is a poor proxy for text size."""
    apply_default_settings(df.sparkSession, _ARROW_SETTINGS)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to non-empty batch slices containing about ``slice_bytes`` of ``text``.

    Small slices keep per-word arrays in the CPU cache. A text is never split across slices.
    """

    def map_slices(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, end in pairwise(
                group_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
            ):
                yield from func(batch.slice(start, end - start))

    return map_partitions(df, map_slices, schema)


def schema_with_carried_column(df: DataFrame, result_ddl: str) -> StructType:
    """Return a schema with the ``carried`` column of ``df`` followed by the ``result_ddl`` fields."""
    return StructType([df.schema["carried"], *StructType.fromDDL(result_ddl)])


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group is split; yield each batch and its `group_bounds`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        bounds = group_bounds(combined[key].to_numpy())
        if len(bounds) > 2:
            yield combined.slice(0, bounds[-2]), bounds[:-1]
        pending = [combined.slice(bounds[-2])]
    for combined in pending:
        yield combined, np.array([0, len(combined)])


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_bounds(counts)[group_ids]


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary column by splitting ``data`` at ``bounds``. Inverse of `to_byte_buffer`."""
    offsets = pa.array(bounds * data.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
