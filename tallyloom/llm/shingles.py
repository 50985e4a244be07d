"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.llm.texts import (
    map_text_slices,
    lengths_to_offsets,
    mix_hash64,
    segment_prefix_indices,
    segment_ids,
    segment_sums,
    split_words,
    window_hashes,
)

PARITY_WORDS = 4


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def heads(self, lengths: np.ndarray) -> pa.Array:
        """Return the first ``lengths[i]`` hashes of each set, or the whole set if it is smaller."""
        lengths = np.minimum(lengths, self.sizes)
        prefix_hashes = self.hashes[segment_prefix_indices(self.offsets[:-1], lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), prefix_hashes.view(np.int64)
        )

    def reordered(self, seed: int) -> "ShingleSets":
        """Rehash the sets with a seeded bijection to produce a different global ordering."""
        return _build_sorted_sets(
            mix_hash64(self.hashes + np.uint64(seed)), self.offsets
        )

    def parities(self) -> pa.Array:
        """Return a parity bitmap for each set, in which every member toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = segment_ids(self.offsets) * num_bits + (
            self.hashes % num_bits
        ).astype(np.int64)
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=len(self.sizes) * num_bits) % 2
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(self.offsets)) * PARITY_WORDS, bitmaps
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        hashes_per_set = np.split(self.hashes, self.offsets[1:-1])
        return pa.array(list(map(xxhash.xxh3_128_digest, hashes_per_set)), pa.binary())


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    ngram_hashes = window_hashes(words.hashes(), words.offsets, width)
    shingles = _build_sorted_sets(
        mix_hash64(
            ngram_hashes[segment_prefix_indices(words.offsets[:-1], shingle_counts)]
        ),
        lengths_to_offsets(shingle_counts),
    )
    is_first = np.ones(len(shingles.hashes) + 1, bool)
    is_first[1:-1] = shingles.hashes[1:] != shingles.hashes[:-1]
    is_first[shingles.offsets] = True
    return ShingleSets(
        shingles.hashes[is_first[:-1]],
        lengths_to_offsets(segment_sums(is_first[:-1], shingles.offsets)),
    )


def map_shingle_sets(
    docs_df: DataFrame,
    width: int,
    compute_columns: Callable[[ShingleSets], dict],
    schema: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns ``compute_columns`` derives from its shingles.

    ``schema`` is the DDL string for the derived columns.
    """

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        output_columns = compute_columns(build_shingle_sets(batch["text"], width))
        return pa.record_batch({"doc_id": batch["doc_id"], **output_columns})

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    return map_text_slices(texts_df, process_batch, f"doc_id long, {schema}")


def _build_sorted_sets(hashes: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    return ShingleSets(hashes, offsets)
