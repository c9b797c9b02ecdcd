"""Pass Arrow batches to NumPy code in chunks to limit per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_BYTES = 1 << 19
MAX_CHUNK_ROWS = 2048


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_string_array(texts: list[bytes]) -> pa.Array:
    """Convert byte strings to an Arrow string array without validation, so invalid UTF-8 passes through unchanged."""
    return pa.array(texts, pa.binary()).view(pa.string())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield each chunk of rows together with its ``text_column`` values as bytes."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[text_column]):
            yield batch[chunk_slice], to_utf8_bytes(batch[text_column][chunk_slice])


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks using an Arrow UDF, producing one value per row."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(to_utf8_bytes(texts[chunk_slice]))
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    return F.arrow_udf(map_chunks, return_type)(text)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
