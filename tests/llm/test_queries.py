"""Test the corpus queries and pipeline on generated and empty tables."""

import hashlib
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom import llm
from tallyloom.cli import discover_commands, main
from tallyloom.llm import queries, sql
from tests.support import assert_same_rows, collect_dicts, run_duckdb_sql

QUERIES = discover_commands([llm]).values()


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in run_duckdb_sql("FROM documents", data_dir)
    }


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(Path(data_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_top_matches, sql.EMBEDDING_TOP_MATCHES_SQL),
        (queries.document_mix, sql.DOCUMENT_MIX_TARGETS_SQL),
    ],
    ids=["top_matches", "mix_targets"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    expected = run_duckdb_sql(statement, data_dir)
    assert_same_rows(
        collect_dicts(query(spark, data_dir).select(*expected[0])), expected
    )


def test_cli_batch_ingestion_is_idempotent(spark, data_dir, texts, tmp_path):
    command = [
        "document_token_totals",
        "--folder",
        data_dir,
        "--ledger",
        f"{tmp_path}/ledger",
    ]
    for attempt in ("first", "again"):
        main([*command, "--save-to", f"{tmp_path}/{attempt}"], spark, packages=[llm])
        assert sum(pq.read_table(tmp_path / attempt)["n_docs"].to_pylist()) == len(
            texts
        )
