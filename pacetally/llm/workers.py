"""Utilities for processing size-limited Arrow batches in Python workers."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pacetally.sources.scratch import scratch_folder

BATCH_BYTES = 4 * 1024**2
CACHE_MAX_ENTRIES = 600_000
CACHE_MAX_KEY_LENGTH = 48
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set the Arrow batch size limit unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    zip_name = f"{_PACKAGE.name}.zip"
    if any(file.endswith(f"/{zip_name}") for file in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    zip_path = scratch_folder(spark, "package") / zip_name
    zip_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at the element indices in ``bounds`` into a binary array, without copying the data."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    ).cast("binary")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class BoundedCache(dict):
    """Memoize a function for short string keys. The cache is cleared when full to bound memory use."""

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> object:
        value = self._function(key)
        if len(key) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value

    def of_all(self, keys: Iterable[str]) -> list:
        return list(map(self.__getitem__, keys))


class ChunkedTexts:
    """A batch of texts as dictionary-encoded, word-sized chunks, so Python processes each ``distinct`` chunk once.

    ``find_boundaries`` takes the batch's UTF-8 bytes and a mask of text start positions, and returns a mask of chunk
    start positions. Null texts are treated as empty.
    """

    def __init__(
        self,
        texts: pa.Array,
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[:-1] |= find_boundaries(data, is_boundary[:-1])
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        self.distinct = [
            chunk.decode(errors="replace")
            for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        self._codes = encoded.indices.to_numpy()
        self._text_edges = np.searchsorted(chunk_offsets, text_offsets)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct chunk."""
        return np.bincount(self._codes, minlength=len(self.distinct))

    def lengths(self) -> np.ndarray:
        """Return the number of chunks in each text."""
        return np.diff(self._text_edges)

    def peaks(self, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum subarray sum (at least 0), given one integer per distinct chunk."""
        prefix_sums = np.concatenate([[0], np.cumsum(values[self._codes])])
        sums_by_text = (
            prefix_sums[start : end + 1]
            for start, end in itertools.pairwise(self._text_edges)
        )
        return np.array(
            [(sums - np.minimum.accumulate(sums)).max() for sums in sums_by_text],
            np.int64,
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the chunk values of each text, given one integer per distinct chunk."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values[self._codes])])[self._text_edges]
        )

    def joined(self, values: list[bytes]) -> pa.Array:
        """Concatenate the chunk values of each text, given one byte string per distinct chunk."""
        data, chunk_offsets = flatten_bytes(
            pa.array(values, pa.large_binary()).take(self._codes)
        )
        return to_binary_array(data, chunk_offsets[self._text_edges])
