"""Token totals per source, language and tokenizer version, maintained incrementally with deltas.

Each batch tokenizes only the documents it changes. It retracts their previous counts, adds their
new counts, and commits these delta entries atomically with the updated totals.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from tallyloom.llm.tokenizing import token_count
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import dedup_by_key
from tallyloom.runtime import materialize_table
from tallyloom.sources.commits import Commit, list_commits, new_commit

GROUP = ("source", "lang", "tokenizer")
COUNT_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_SCHEMAS = {"totals": _TOTALS_SCHEMA, "entries": f"doc_id long, {_TOTALS_SCHEMA}"}
_BALANCE = "balance"


def tokenizer_version(path: str) -> str:
    """Return a version identifier built from the tokenizer file's name and content hash."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, grouping keys and counts. Null text is treated as empty."""
    return docs.select(
        col("doc_id").cast("long"),
        "source",
        "lang",
        lit(tokenizer_version(tokenizer_file)).alias("tokenizer"),
        lit(1).cast("long").alias("n_docs"),
        token_count(docs.sparkSession, "text", tokenizer_file).alias("n_tokens"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger stored at ``path``. Only one writer at a time is supported.

    Batches are atomic and idempotent: an already committed ``batch_id`` is skipped, so a job can be
    retried at any point. Null sources and languages form their own groups. Rows with a null id are
    counted, but cannot be updated or deleted.
    """

    spark: SparkSession
    path: str

    def upsert(self, batch_id: str, docs: DataFrame, tokenizer_file: str) -> bool:
        """Insert or update document counts. Return False if the batch was already committed.

        An update may change the text, source and language. Counts for other tokenizer versions are
        unaffected. Rows with the same id are deduplicated, keeping the one with the most tokens.
        """
        if self._has(batch_id):
            return False
        counts = materialize_table(count_tokens(docs, tokenizer_file))
        keyed_counts = counts.filter("doc_id is not null")
        deduped = dedup_by_key(
            keyed_counts, ["doc_id"], [*COUNT_COLUMNS, *GROUP], keep="last"
        )
        same_version = col("tokenizer") == tokenizer_version(tokenizer_file)
        retractions = self._retractions(counts).filter(same_version)
        self._commit(
            batch_id, deduped.union(counts.filter("doc_id is null")).union(retractions)
        )
        return True

    def delete(self, batch_id: str, doc_ids: DataFrame) -> bool:
        """Retract each ``doc_id`` across all tokenizer versions. Unknown ids are ignored."""
        if self._has(batch_id):
            return False
        self._commit(batch_id, self._retractions(doc_ids))
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for every non-empty group."""
        return self._read("totals", list_commits(self.spark, self.path)[-1:])

    def compact(self) -> None:
        """Compact the entries into a per-document snapshot that later batches read instead."""
        self._write(
            _BALANCE, _aggregate_deltas(self._entries(), ["doc_id", *GROUP]), onto=None
        )

    def _has(self, batch_id: str) -> bool:
        return any(
            c.label == f"batch={batch_id}" for c in list_commits(self.spark, self.path)
        )

    def _entries(self) -> DataFrame:
        commits = list_commits(self.spark, self.path)
        last_compaction = max(
            (c.number for c in commits if c.label == _BALANCE), default=0
        )
        return self._read(
            "entries", [c for c in commits if c.number >= last_compaction]
        )

    def _retractions(self, docs: DataFrame) -> DataFrame:
        """Return deltas that negate the current counts of these documents."""
        doc_ids = docs.select("doc_id").dropna()
        # Entries are sorted by id, so the range filter prunes Parquet files and pages.
        min_id, max_id = doc_ids.select(F.min("doc_id"), F.max("doc_id")).first()
        in_range = self._entries().filter(col("doc_id").between(min_id, max_id))
        current_counts = _aggregate_deltas(
            lookup_join(in_range, doc_ids, ["doc_id"], "left_semi"), ["doc_id", *GROUP]
        )
        return current_counts.withColumns(
            {column: -col(column) for column in COUNT_COLUMNS}
        )

    def _commit(self, batch_id: str, deltas: DataFrame) -> None:
        self._write(
            f"batch={batch_id}",
            _aggregate_deltas(deltas, ["doc_id", *GROUP]),
            onto=self.totals(),
        )

    def _write(self, label: str, entries: DataFrame, onto: DataFrame | None) -> None:
        with new_commit(self.spark, self.path, label) as commit:
            entries.orderBy("doc_id").write.parquet(f"{commit.path}/entries")
            deltas = self._read("entries", [commit]).drop("doc_id")
            totals = _aggregate_deltas(
                deltas if onto is None else deltas.union(onto), GROUP
            )
            totals.write.parquet(f"{commit.path}/totals")

    def _read(self, table: str, commits: list[Commit]) -> DataFrame:
        paths = [f"{commit.path}/{table}" for commit in commits]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def _aggregate_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the count columns per key and drop rows where all of them net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )
    return sums.filter(" or ".join(f"{column} != 0" for column in COUNT_COLUMNS))
