"""Tests for the on-disk size of published tables. All text data is synthetic."""

import numpy as np

from tallyloom.sources.reports import publish_report
from tests.support import collect_tuples


def _get_parquet_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_published_table_compresses_better_than_default_codec(spark, table, tmp_path):
    word_ids = np.random.default_rng(0).integers(500, size=(4000, 12))
    rows = list(enumerate(" ".join(f"word{n}" for n in ids) for ids in word_ids))
    df = table(rows, "id int, body string").coalesce(1)
    df.write.parquet(str(tmp_path / "plain"))
    assert (
        collect_tuples(
            publish_report(spark, str(tmp_path / "report"), {"texts": df})["texts"]
        )
        == rows
    )
    assert _get_parquet_bytes(tmp_path / "report") < 0.8 * _get_parquet_bytes(
        tmp_path / "plain"
    )
