"""Test incremental ledger totals against a full recount of the current documents."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyloom.llm.token_ledger import TokenLedger, tokenizer_version
from tallyloom.llm.tokenizing import tokenizer_path
from tallyloom.sources import commits
from tests.support import collect_tuples


def compute_expected_totals(rows, path) -> set[tuple]:
    tokenizer = Tokenizer.from_file(path)
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids
        totals[source, lang, tokenizer_version(path)] += (
            1,
            len(tokens),
            len((text or "").encode()),
        )
    return {(*group_key, *counts.tolist()) for group_key, counts in totals.items()}


def test_totals_reflect_inserts_updates_and_deletes(spark, corpus, byte_bpe, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    word_bpe = tokenizer_path("word_bpe_49k.json")
    assert ledger.totals().count() == 0
    unchanged = [
        (3, None, None, None),
        (4, "", "en", "web"),
        (None, "no id", "en", "web"),
    ]
    initial = [
        (1, "One two.", "en", "web"),
        (2, "Très long " * 50_000, "fr", "books"),
        *unchanged,
    ]
    ledger.upsert(
        "a", corpus([*initial, initial[0]]).withColumn("n_tokens", lit(-1)), byte_bpe
    )
    ledger.upsert("b", corpus(initial[:2]), word_bpe)
    assert set(collect_tuples(ledger.totals())) == compute_expected_totals(
        initial, byte_bpe
    ) | compute_expected_totals(initial[:2], word_bpe)

    updates = [(1, "Eins, zwei, drei.", "de", "news"), (5, "new", "en", "web")]
    ledger.upsert("c", corpus(updates), byte_bpe)
    ledger.compact()
    ledger.delete("d", corpus([(2, ""), (2, ""), (99, ""), (None, "")]))
    expected = compute_expected_totals(
        unchanged + updates, byte_bpe
    ) | compute_expected_totals(initial[:1], word_bpe)
    assert set(collect_tuples(ledger.totals())) == expected

    assert not ledger.upsert("a", corpus(initial), byte_bpe) and not ledger.delete(
        "d", corpus(initial)
    )
    assert ledger.delete("e", corpus([(2, "")])) and ledger.upsert(
        "f", corpus([]), byte_bpe
    )
    assert set(collect_tuples(ledger.totals())) == expected


def test_batch_can_be_retried_after_failure_before_commit(
    spark, corpus, byte_bpe, tmp_path
):
    def raise_os_error(*_):
        raise OSError("lost")

    ledger = TokenLedger(spark, str(tmp_path))
    rows = [(1, "some text", "en", "web")]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(commits, "create_marker", raise_os_error)
        ledger.upsert("a", corpus(rows), byte_bpe)
    assert ledger.totals().count() == 0
    assert ledger.upsert("a", corpus(rows), byte_bpe)
    assert set(collect_tuples(ledger.totals())) == compute_expected_totals(
        rows, byte_bpe
    )
