"""Tests that compare token IDs with the reference tokenizer and bin packing with brute force."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_bins,
    pack_chunks,
)
from tallyloom.llm.tokenizing import CachingEncoder, tokenizer_path
from tests.llm.corpus import prose
from tests.support import collect_dicts

FRAGMENTS = [
    *" \n\t\r.,!'sé7\xa0 \x85\x1c\x00日😀",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(TEXT_LISTS_STRATEGY)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in minimum_slack_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            candidate_sizes = (
                longest + sum(c)
                for n in range(len(others) + 1)
                for c in combinations(others, n)
            )
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                size for size in candidate_sizes if size <= 20
            )
            remaining -= pattern
    assert not remaining


def test_packs_trillions_of_chunks_with_few_patterns_and_minimal_padding():
    histogram = {length: 10**12 // (50 + length) for length in range(1, 1025)}
    patterns = list(minimum_slack_bins(histogram, 1024))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 3000
    assert sum(num_bins for _, num_bins in patterns) * 1024 < 1.0001 * total_tokens


def test_packed_sequences_preserve_all_document_tokens(corpus, byte_bpe, at_scale):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(byte_bpe)
    rows = [(i, " ".join(prose(rng, rng.randint(1, 40)))) for i in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "a" + " a" * 62),
        (203, "a " * 20_000),
        rows[0],
    ]
    docs_df = corpus(rows).withColumn("length", lit("mine"))
    packed_df = pack_chunks(
        chunk_documents(docs_df, byte_bpe, 64, 2).withColumn("low", lit("mine")), 64
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, chunk_index, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1
    chunks = collect_dicts(packed_df, "sequence_id", "offset")
    assert (
        Counter((c["doc_id"], c["piece"], c["start"], c["ids"]) for c in chunks)
        == expected
    )

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert all(
        sequences[c["sequence_id"]][4 * c["offset"] :].startswith(c["ids"])
        for c in chunks
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= total_tokens / 64 + 2


def test_rejects_chunks_longer_than_sequence_length(table):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(table([(9,)], "length long"), 8)
