"""Tests for readers, report publishing and the keyed table. The malformed files are synthetic."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql.functions import coalesce, raise_error

from tallyloom.operators.cleaning import FieldSpec
from tallyloom.sources import delimited
from tallyloom.sources.database import read_sqlite_table
from tallyloom.sources.reports import get_latest_report_path, publish_report
from tallyloom.sources.tables import load_table
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import collect_tuples

EDGE_CASE_STRINGS = [
    *EDGE_CASE_TEXTS,
    "\r",
    "\n",
    '"',
    "\\",
    "\\N",
    "#note",
    ",",
    ";",
    "\t",
    '\x00"\x00,',
    "﻿x",
]


@pytest.fixture
def file(tmp_path):
    def write_file(content, name="input.csv"):
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


def _inject_failure(df, column):
    return df.withColumn(column, coalesce(raise_error("planted fault"), column))


def test_csv_round_trip_preserves_edge_case_strings(spark, table, tmp_path):
    schema = "a string, id int, b string"
    path = str(tmp_path / "out")
    df = table([(text, n, text) for n, text in enumerate(EDGE_CASE_STRINGS)], schema)
    delimited.csv_sink(df, path)
    assert collect_tuples(
        delimited.read_delimited(spark, path, schema, multiline=True)
    ) == collect_tuples(df)


def test_columns_are_resolved_by_header_name(spark, file):
    path = file("Like Count;extra;ID\r\n3;x;1\r\nmany;x;2\r\n")
    df = delimited.read_delimited(
        spark, path, "id int, like_count int", sep=";", multiline=True
    )
    assert collect_tuples(df) == [(1, 3), (2, None)]
    assert delimited.read_delimited(
        spark, path, "id int, age int", ignore_missing=True, sep=";"
    ).columns == ["id"]
    with pytest.raises(ValueError, match="lacks the columns age"):
        delimited.read_delimited(spark, path, "id int, age int", sep=";")


def test_quotes_are_literal_when_quoting_is_disabled(spark, file):
    path = file('body\tn\n"open\t1\nsay "hi", ok\t2\n')
    df = delimited.read_delimited(
        spark, path, "n int, body string", sep="\t", quoting=False
    )
    assert collect_tuples(df) == [(1, '"open'), (2, 'say "hi", ok')]


def test_headerless_csv_column_count_must_match_schema(spark, file):
    path = file("1,2.5\n2,\n")
    assert collect_tuples(
        delimited.read_headerless_csv(spark, path, "id int, x double")
    ) == [(1, 2.5), (2, None)]
    with pytest.raises(ValueError, match="2 columns, but 3"):
        delimited.read_headerless_csv(spark, path, "id int, x double, y double")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        delimited.read_headerless_csv(
            spark, file("1,2\n3\n", "ragged.csv"), "id int, x double"
        ).collect()


def test_part_file_with_mismatched_header_raises(spark, file, tmp_path):
    file("a,b\n1,2\n", "part-0.csv")
    file("b,a\n2,1\n", "part-1.csv")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_delimited(
            spark, str(tmp_path), "a int, b int", multiline=True
        ).collect()


def test_positional_read_tolerates_short_records_and_invalid_numbers(spark, file):
    fields = [FieldSpec("id", "int"), FieldSpec("s", width=2), FieldSpec("x", "double")]
    df = delimited.read_csv_by_position(
        spark, file("a,b,c\n1,abc,4\n2\n3,x,200+\n"), fields
    )
    assert collect_tuples(df) == [
        (1, "ab", 4.0, False),
        (2, None, None, False),
        (3, "x", None, True),
    ]


def test_schema_inference_considers_all_rows(spark, file):
    df = delimited.read_csv_infer_schema(
        spark, file("a,b,c\n" + "1,1,\n" * 2000 + "1.5,x,\n")
    )
    assert df.dtypes == [("a", "double"), ("b", "string"), ("c", "string")]


def test_invalid_files_are_skipped_and_rows_include_source_path(spark, file, tmp_path):
    paths = [
        file("a,b\n1,x\n", "a 1%.csv"),
        file("b,a\ny,2\n", "b.csv"),
        file("a\n3\n", "c.csv"),
        file("", "d.csv"),
    ]
    scan = delimited.read_delimited_files(
        spark, [*paths, str(tmp_path / "gone.csv")], "a int, b string"
    )
    assert list(scan.status.values()) == [
        "loaded",
        "loaded",
        "missing_column",
        "missing_column",
        "absent",
    ]
    assert collect_tuples(scan.rows) == [(1, "x", paths[0]), (2, "y", paths[1])]
    assert delimited.read_delimited_files(
        spark, paths[2:], "a int, b string"
    ).rows.isEmpty()


def test_sqlite_read_does_not_drop_or_duplicate_rows(spark, tmp_path):
    path = str(tmp_path / "my data.db")
    rows = [(n**5 - 40, text) for n, text in enumerate(EDGE_CASE_STRINGS)]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            'CREATE TABLE "odd name" (id INTEGER PRIMARY KEY, unused BLOB, body TEXT)'
        )
        connection.executemany('INSERT INTO "odd name" (id, body) VALUES (?, ?)', rows)
    for num_partitions in (1, 7):
        assert (
            collect_tuples(
                read_sqlite_table(
                    spark, path, "odd name", "id long, body string", num_partitions
                )
            )
            == rows
        )
    with pytest.raises(LookupError, match="no table named other"):
        read_sqlite_table(spark, path, "other", "id long")
    with pytest.raises(LookupError, match="lacks the columns likes"):
        read_sqlite_table(spark, path, "odd name", "likes long")


def test_missing_inputs_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No database file"):
        read_sqlite_table(spark, str(tmp_path / "gone.db"), "comments", "id long")
    with pytest.raises(FileNotFoundError, match="Table comments is absent"):
        load_table(spark, str(tmp_path), "comments")
    assert not list(tmp_path.iterdir())


def test_publish_report_replaces_previous_report_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    publish_report(spark, output_dir, {"rows": spark.range(1)})
    assert collect_tuples(
        publish_report(spark, output_dir, {"rows": lambda: spark.range(2)})["rows"]
    ) == [(0,), (1,)]
    with pytest.raises(Exception, match="planted fault"):
        publish_report(
            spark,
            output_dir,
            {"rows": spark.range(3), "broken": _inject_failure(spark.range(1), "id")},
        )
    assert (
        spark.read.parquet(f"{get_latest_report_path(spark, output_dir)}/rows").count()
        == 2
    )
    assert unrelated_file.read_text() == "kept"


def test_record_numbers_continue_across_part_files_of_each_source(
    spark, file, tmp_path
):
    (tmp_path / "parts").mkdir()
    file('a,b\n"two\nlines",1\n,\n', "parts/0.csv")
    file("a,b\n" + "long line,3\n" * 3, "parts/1.csv")
    paths = [str(tmp_path / "parts"), file("b,a\n9,z\n")]
    scan = delimited.read_delimited_files(
        spark, paths, "a string, b int", numbered=True, multiline=True
    )
    assert collect_tuples(scan.rows, "b", "record_no") == [
        (None, 2),
        (1, 1),
        (3, 3),
        (3, 4),
        (3, 5),
        (9, 1),
    ]


def test_sqlite_file_on_remote_filesystem_is_distributed_to_executors(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "remote.db")) as connection, connection:
        connection.execute("CREATE TABLE t AS SELECT 7 AS id")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri())
    assert collect_tuples(
        read_sqlite_table(spark, "viewfs://remote/data/remote.db", "t", "id long")
    ) == [(7,)]
