"""Delimited text I/O. A path may be one file or a directory of part files, read in parallel.

Quotes inside quoted fields are escaped by doubling (RFC 4180). An empty field is null and ``""`` is
an empty string. ``multiline`` allows line breaks inside quotes but makes files non-splittable.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.operators.cleaning import FieldSpec, apply_field_specs
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime import run_in_parallel, materialize_table, small_table
from tallyloom.sources.files import exists

# Unicode noncharacters won't match real data. Spark's default nullValue reads a quoted "" as null.
_NULL_MARKER = "\uffff\ufffe\uffff"
_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


class MultiFileReadResult(NamedTuple):
    """Rows from the loaded files, tagged with their ``source``, and each path's load status."""

    rows: DataFrame
    status: dict[str, str]


def _build_csv_reader(
    spark: SparkSession, sep: str = ",", quoting: bool = True, multiline: bool = False
) -> DataFrameReader:
    quote_options = _QUOTE_OPTIONS if quoting else {"quote": ""}
    return spark.read.options(sep=sep, multiLine=multiline, **quote_options)


def read_first_record(spark: SparkSession, path: str, **dialect) -> list[str]:
    """Return the raw fields of the first record, or an empty list if the file is empty."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file: {path}")
    return [
        field or ""
        for field in _build_csv_reader(spark, **dialect).csv(path).first() or ()
    ]


def _read_string_columns(
    reader: DataFrameReader, path: str | list[str], col_names: Sequence[str]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in col_names])
    return reader.csv(path, schema, nullValue=_NULL_MARKER)


def _cast_to_schema(raw_df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    return raw_df.select(
        *(column(f.name).try_cast(f.dataType).alias(f.name) for f in schema)
    )


def read_csv_as_strings(
    spark: SparkSession, path: str | list[str], header: Sequence[str], **dialect
) -> DataFrame:
    """Read all columns as strings, validating each part file's header against ``header``.

    Spark column names are case-insensitive, so names that differ only by case get a suffix and
    header validation is skipped.
    """
    col_names = unique_column_names(header)
    reader = _build_csv_reader(spark, **dialect).options(
        header=True, enforceSchema=col_names != list(header)
    )
    return _read_string_columns(reader, path, col_names)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
    ignore_missing: bool = False,
    **dialect,
) -> DataFrame:
    """Read the columns in ``schema`` by header name; values that fail to cast become null.

    Header names are matched case-insensitively with spaces as underscores, or through
    ``aliases``. ``dialect`` accepts ``sep``, ``quoting`` and ``multiline``.
    """
    spark_schema = StructType.fromDDL(schema)
    header = read_first_record(spark, path, **dialect)
    col_names = _normalize_column_names(header, aliases)
    missing_cols = [name for name in spark_schema.names if name not in col_names]
    if missing_cols and not ignore_missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    raw_df = read_csv_as_strings(spark, path, header, **dialect).toDF(*col_names)
    return _cast_to_schema(
        raw_df, (field for field in spark_schema if field.name in col_names)
    )


def _normalize_column_names(
    header: Sequence[str], aliases: Mapping[str, str] | None
) -> list[str]:
    return unique_column_names(
        (aliases or {}).get(name, "_".join(name.lower().split())) for name in header
    )


def read_csv_infer_schema(spark: SparkSession, path: str, **dialect) -> DataFrame:
    """Read a CSV with a header, inferring the schema in an extra pass over all rows."""
    return _build_csv_reader(spark, **dialect).csv(path, header=True, inferSchema=True)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str, **dialect
) -> DataFrame:
    """Read a headerless CSV using ``schema``; fail on records with a different column count."""
    spark_schema = StructType.fromDDL(schema)
    num_cols = len(read_first_record(spark, path, **dialect))
    if num_cols not in (0, len(spark_schema)):
        raise ValueError(
            f"{path} has {num_cols} columns, but {len(spark_schema)} are named"
        )
    strict_reader = _build_csv_reader(spark, **dialect).option("mode", "FAILFAST")
    return _cast_to_schema(
        _read_string_columns(strict_reader, path, spark_schema.names), spark_schema
    )


def read_csv_by_position(
    spark: SparkSession, path: str, fields: Sequence[FieldSpec], **dialect
) -> DataFrame:
    """Read a CSV by column position, skipping its header.

    Applies the types and widths in ``fields`` and adds a ``bad_number`` flag.
    """
    reader = _build_csv_reader(spark, **dialect).option("header", True)
    return apply_field_specs(
        _read_string_columns(reader, path, [field.name for field in fields]), fields
    )


def read_delimited_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    aliases: Mapping[str, str] | None = None,
    numbered: bool = False,
    **dialect,
) -> MultiFileReadResult:
    """Read files with differing headers, skipping any with status ``absent`` or ``missing_column``.

    Files with the same header share one scan, keeping the query plan small for long path lists.
    With ``numbered``, each row gets a 1-based ``record_no`` within its source, which continues
    across a directory's part files in name order.
    """
    spark_schema = StructType.fromDDL(schema)
    if numbered and not dialect.get("multiline"):
        raise ValueError(
            "Records are numbered only in multiline files, which are read in one piece"
        )

    def inspect_path(path: str) -> tuple[tuple[str, ...] | None, list[str]]:
        if not exists(spark, path):
            return None, []
        header = tuple(read_first_record(spark, path, **dialect))
        return header, spark.read.text(path).inputFiles()

    paths = list(dict.fromkeys(paths))
    status = {}
    paths_by_header = defaultdict(list)
    source_by_part = {}
    for path, (header, part_files) in zip(
        paths, run_in_parallel(spark, inspect_path, paths)
    ):
        if header is None:
            status[path] = "absent"
        elif not set(spark_schema.names) <= set(
            _normalize_column_names(header, aliases)
        ):
            status[path] = "missing_column"
        else:
            status[path] = "loaded"
            paths_by_header[header].append(path)
            source_by_part |= dict.fromkeys(part_files, path)
    if not paths_by_header:
        metadata_ddl = (
            "record_no bigint, source string" if numbered else "source string"
        )
        return MultiFileReadResult(
            small_table(spark, [], f"{schema}, {metadata_ddl}"), status
        )
    scans = []
    for header, files in paths_by_header.items():
        raw_df = read_csv_as_strings(spark, files, header, **dialect).toDF(
            *_normalize_column_names(header, aliases)
        )
        scans.append(
            _cast_to_schema(raw_df, spark_schema).withColumn("_part", input_file_name())
        )
    sources_df = small_table(
        spark, source_by_part.items(), "_part string, source string"
    )
    df = reduce(DataFrame.unionByName, scans)
    df = _assign_record_numbers(df, source_by_part) if numbered else df
    return MultiFileReadResult(
        lookup_join(df, sources_df, ["_part"], "left").drop("_part"), status
    )


def _assign_record_numbers(
    df: DataFrame, source_by_part: Mapping[str, str]
) -> DataFrame:
    """Add a consecutive ``record_no`` per source by offsetting each part file's monotonic ids."""
    df = materialize_table(df.withColumn("record_no", monotonically_increasing_id()))
    offsets, source_counts = [], Counter()
    for part_file, min_id, count in sorted(
        df.groupBy("_part").agg(F.min("record_no"), F.count("*")).collect()
    ):
        offsets.append(
            (part_file, source_counts[source_by_part[part_file]] + 1 - min_id)
        )
        source_counts[source_by_part[part_file]] += count
    offsets_df = small_table(df.sparkSession, offsets, "_part string, _shift bigint")
    joined_df = lookup_join(df, offsets_df, ["_part"])
    return joined_df.withColumn("record_no", col("record_no") + col("_shift")).drop(
        "_shift"
    )


def csv_sink(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    by: Sequence[str] = (),
) -> None:
    """Write CSV part files to a new directory, partitioned by the ``by`` columns.

    Strings are written without trimming. Arrays and structs are serialized as JSON.
    """
    output_cols = [
        (
            column(f.name)
            if isinstance(f.dataType, AtomicType)
            else to_json(column(f.name))
        )
        for f in df.schema
    ]
    df.select(*output_cols).toDF(*df.columns).write.partitionBy(*by).options(
        **_QUOTE_OPTIONS
    ).csv(
        path,
        header=header,
        sep=sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
