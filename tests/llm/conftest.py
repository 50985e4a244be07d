"""Fixtures for the corpus operators."""

import pytest

from tallyloom.llm.tokenizing import tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(table):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""

    def build_corpus(rows):
        rows_with_defaults = [(*row, "en", "web")[:4] for row in rows]
        return table(
            [(*row, row[1] and len(row[1]) or 0) for row in rows_with_defaults],
            DOCUMENT_SCHEMA,
        )

    return build_corpus


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")
