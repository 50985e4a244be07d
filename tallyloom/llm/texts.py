"""Vectorized word splitting and sliding-window hashing for use inside Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Bytes of text per slice. Working memory is a small multiple of this, or of the longest text.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The multipliers of the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(vocab_values[self.codes], self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace (tab through carriage return, and space)."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.greater(pc.binary_length(parts.values), 0)
    empty_idx = np.flatnonzero(~non_empty.to_numpy(zero_copy_only=False))
    offsets = parts.offsets.to_numpy().astype(np.int64)
    encoded = parts.values.filter(non_empty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - empty_idx.searchsorted(offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_prefix_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``lengths[i]`` elements from each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the sliding window that starts at each position, truncated at the end of its segment."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    windows = hashes.copy()
    for step in range(1, min(window_size, len(hashes))):
        extended = mix_hash64(windows[:-step]) + hashes[step:]
        np.copyto(windows[:-step], extended, where=remaining[:-step] > step)
    return windows


def _slice_bounds(texts: pa.Array, size: int) -> Iterator[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text_col``."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[bounds] for bounds in _slice_bounds(batch[text_col], size)
            )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already configures a limit.

    By default, a batch of text takes tens of megabytes and is copied several times off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    text: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over slices of rows that each hold about ``size`` bytes of column ``text``."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, iter_text_slices(batches, text, size)), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to texts in slices of about ``size`` bytes."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[bounds]) for bounds in _slice_bounds(texts, size)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        after_boundary = np.concatenate([[True], is_whitespace])
        after_boundary[offsets] = True
        word_starts = np.flatnonzero(after_boundary[:-1] & ~is_whitespace)
        return pa.array(np.diff(word_starts.searchsorted(offsets)))

    return make_text_udf(count_words, "long")(text)
