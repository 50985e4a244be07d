"""Bin-pack documents into fixed-length sequences, splitting only those that are too long.

Bins are filled by minimum bin slack (Gupta and Ho, 1999, seeded with the longest item as by Fleszar
and Hindi, 2002). Equal-length chunks are interchangeable, so the search runs on the histogram of
lengths, which has at most ``capacity`` rows at any corpus size, and packs all chunks globally.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    concat,
    lit,
    xxhash64,
)

from tallyloom.functions.columns import column, collect_list_ordered
from tallyloom.llm.texts import map_text_slices, lengths_to_offsets, segment_ids
from tallyloom.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder, encode
from tallyloom.operators.ordering import row_index
from tallyloom.runtime import collect_bounded, materialize_table, small_table

_RUN_SCHEMA = "low long, high long, per_bin long, sequence_id long, offset long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row with the file at ``tokenizer_path``, append ``eos_id``, and split into chunks.

    A document longer than ``capacity`` becomes a first chunk holding the remainder, followed by
    full chunks. The result has ``doc_id``, a zero-based ``piece``, ``start``, ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS
    token. Duplicate rows and rows with null ids are chunked like any others.
    """
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encode(encoder_broadcast, batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_index = segment_ids(chunk_offsets)
        chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
        end = (doc_lengths[doc_index] - 1) % capacity + 1 + chunk_index * capacity
        length = np.minimum(end, capacity)
        byte_offsets = (lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_slices(
        docs.select(col("doc_id").cast("long"), "text"), chunk_batch, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    Lengths must be between 1 and ``capacity``. Rows of equal length are ordered by a hash of their
    columns. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    chunks = materialize_table(chunks.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    row_hash = xxhash64(
        *(column(name) for name, dtype in chunks.dtypes if "map<" not in dtype)
    )
    numbered = row_index(chunks, ["length", row_hash], name="offset")
    runs = small_table(
        chunks.sparkSession,
        _iter_placement_runs(histogram, capacity),
        f"length long, {_RUN_SCHEMA}",
    )
    row_number = numbered["offset"]
    in_run = (numbered["length"] == runs["length"]) & row_number.between(
        runs["low"], runs["high"]
    )
    index_in_run = row_number - runs["low"]
    return numbered.join(broadcast(runs), in_run).select(
        *(numbered[position] for position in range(len(chunks.columns))),
        (
            runs["sequence_id"] + call_function("div", index_in_run, runs["per_bin"])
        ).alias("sequence_id"),
        (runs["offset"] + index_in_run % runs["per_bin"] * runs["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sequences = packed_chunks.groupBy("sequence_id").agg(
        collect_list_ordered("ids", "offset").alias("ids"),
        collect_list_ordered("doc_id", "offset").alias("doc_ids"),
        collect_list_ordered("length", "offset").alias("lengths"),
    )
    return sequences.withColumn(
        "ids", aggregate("ids", lit(b""), lambda acc, x: concat(acc, x))
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of bins that use it.

    A bin takes the longest remaining chunk, then the subset that leaves the least slack. The pattern
    stays optimal until one of its lengths runs short, so all of its bins are allocated at once.
    """
    remaining = Counter(histogram)
    while remaining := +remaining:
        longest = Counter([max(remaining)])
        pattern = longest + _find_best_subset(
            remaining - longest, capacity - max(remaining)
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def _find_best_subset(available: Counter, capacity: int) -> Counter:
    """Solve subset sum with a bitset, trying long chunks first to save short ones for smaller gaps."""
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(available, reverse=True):
        if reachable >> capacity:
            break
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    subset = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            subset[length] += 1
            total -= length
    return subset


def _iter_placement_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple]:
    """Yield runs that map ranges of row numbers, ordered by length, to their bins and offsets."""
    lengths = sorted(histogram)
    next_row_number = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
    )
    sequence_id = 0
    for pattern, num_bins in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            low = next_row_number[length]
            next_row_number[length] += per_bin * num_bins
            yield length, low, next_row_number[length] - 1, per_bin, sequence_id, offset
            offset += per_bin * length
        sequence_id += num_bins
