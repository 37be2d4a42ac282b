"""Landing-zone CSV data, stored as files or as a table with one row per line.

The dialect uses comma delimiters, double quotes and backslash escapes. Blank lines and repeated
headers are skipped. Empty, missing and unparseable fields become null, and extra fields are
dropped. Fields are split as strings and cast afterwards, so that loading, schema inference and
validation all agree on which values are valid for a type.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from medalake.functions.names import column, to_ddl
from medalake.functions.parsing import evaluate_once, parse_as_type
from medalake.sources import files

Paths = str | list[str]

# Candidate types in inference order. Every integer is a valid double, and string is the fallback.
INFERABLE_TYPES = ["bigint", "double", "boolean", "date", "string"]

_DELIVERY_PREFIX = "landed_on="
_NOT_BLANK = r"[^\x00-\x20]"

# Spark's parser fails on lines with more fields than this. A malformed line can exceed the default.
_CSV_PARSE_OPTIONS = {"maxColumns": str(2**20)}

# Validate every file's header, and read subfolders recursively without partition discovery.
_CSV_READ_OPTIONS = _CSV_PARSE_OPTIONS | {
    "header": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}

# Lines never contain a line feed, so these options make Spark read each line as a single field.
_WHOLE_LINE_OPTIONS = dict.fromkeys(["sep", "quote", "escape"], "\n")


def _string_schema(names: Iterable[str]) -> str:
    return to_ddl(dict.fromkeys(names, "string"))


def cast_columns(raw_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the string columns named in ``fields`` and cast each to its type."""
    return raw_df.select(
        *(
            parse_as_type(name, data_type).alias(name)
            for name, data_type in fields.items()
        )
    )


def _infer_type_index(name: str) -> Column:
    """Return the `INFERABLE_TYPES` index of the first type a value parses as; null if missing."""
    type_checks = (
        parse_as_type(name, data_type).isNotNull() for data_type in INFERABLE_TYPES
    )
    return F.coalesce(
        *(F.when(is_valid, index) for index, is_valid in enumerate(type_checks))
    )


def _common_type(type_index: Column) -> Column:
    """Aggregate a column's `_infer_type_index` results to the first type valid for all values."""
    is_compatible = (F.min(type_index) == F.max(type_index)) | (
        F.max(type_index) == INFERABLE_TYPES.index("double")
    )
    return F.when(is_compatible, F.lit(INFERABLE_TYPES)[F.max(type_index)]).otherwise(
        "string"
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Return each column's ``column_name``, ``column_no`` and inferred ``data_type``."""
    type_indexes_df = raw_df.withColumns(
        {name: _infer_type_index(name) for name in raw_df.columns}
    )
    column_types = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            _common_type(column(name)).alias("data_type"),
        )
        for column_no, name in enumerate(raw_df.columns, start=1)
    )
    return type_indexes_df.agg(F.array(*column_types).alias("verdicts")).select(
        F.inline("verdicts")
    )


def _require_landed_files(spark: SparkSession, path: Paths) -> None:
    if (
        isinstance(path, str)
        and files.exists(spark, path)
        and not files.has_data(spark, path)
    ):
        raise FileNotFoundError(f"No files have landed in {path}")


def _read_header(spark: SparkSession, path: Paths) -> tuple[str, str | None]:
    """Return one file's header and line separator, which all the files must share.

    An explicit separator stops a lone carriage return from splitting a line. It is None if there
    is no data.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    for (line,) in lines_df.filter(F.col("value").rlike(_NOT_BLANK)).take(1):
        return line.removesuffix("\r"), "\r\n" if line.endswith("\r") else "\n"
    return "", None


def _read_and_split_files(
    reader: DataFrameReader | DataStreamReader,
    header_info: tuple[str, str | None],
    path: Paths,
    names: Iterable[str] | None,
) -> DataFrame:
    """Read whole lines, with Spark validating each file's header, then apply `split_lines`."""
    header, line_sep = header_info
    header_names = [
        name or f"_c{index}" for index, name in enumerate(*csv.reader([header]))
    ]
    names = list(names or header_names)
    if [name.lower() for name in header_names] != [name.lower() for name in names]:
        header = ",".join(names)
    lines_df = reader.options(**_CSV_READ_OPTIONS, **_WHOLE_LINE_OPTIONS).csv(
        path, _string_schema([header]), lineSep=line_sep
    )
    return split_lines(lines_df.toDF("line_text"), names, header).drop("line_text")


def read_csv_text(
    spark: SparkSession,
    path: Paths,
    names: Iterable[str] | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files as string columns, failing on missing files or mismatched headers.

    Passing any Spark CSV ``options`` selects a custom dialect, which Spark's reader parses itself.
    """
    _require_landed_files(spark, path)
    if not options:
        return _read_and_split_files(spark.read, _read_header(spark, path), path, names)
    raw_df = spark.read.options(**(_CSV_READ_OPTIONS | options)).csv(
        path, _string_schema(names) if names else None
    )
    return raw_df.filter(
        ~reduce(and_, (column(name).eqNullSafe(name) for name in raw_df.columns))
    )


def read_csv(
    spark: SparkSession,
    path: Paths,
    fields: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files as typed columns. Without ``fields``, infer the schema in an extra pass."""
    raw_df = read_csv_text(spark, path, fields, **options)
    if fields is None:
        column_types = infer_types(raw_df).collect()
        fields = {row.column_name: row.data_type for row in column_types}
    return cast_columns(raw_df, fields)


def stream_csv(
    spark: SparkSession,
    folder: str,
    fields: Mapping[str, str],
    max_files: int | None = None,
) -> DataFrame:
    """Stream typed rows from CSV files as they land in a folder."""
    reader = spark.readStream
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return cast_columns(
        _read_and_split_files(reader, _read_header(spark, folder), folder, fields),
        fields,
    )


def iter_delivery_files(
    spark: SparkSession, landing_dir: str, table: str
) -> Iterator[tuple[str, date]]:
    """Yield the relative path and landing date of each file under ``<table>/landed_on=<date>``."""
    for name in files.list_names(spark, files.join(landing_dir, table)):
        if name.startswith(_DELIVERY_PREFIX):
            landed_on = date.fromisoformat(name.removeprefix(_DELIVERY_PREFIX))
            for relative_path in files.walk_files(
                spark, files.join(landing_dir, table, name)
            ):
                yield files.join(table, name, relative_path), landed_on


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed files as one row per line: ``line_id``, ``file_name`` and ``line_text``."""
    _require_landed_files(spark, path)
    _, line_sep = _read_header(spark, path)
    return spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def is_record(names: Iterable[str], header: str | None = None) -> Column:
    """Check that ``line_text`` is neither blank nor the header (default: comma-joined names)."""
    line = F.col("line_text")
    return line.rlike(_NOT_BLANK) & (line != (header or ",".join(names)))


def split_lines(
    lines_df: DataFrame, names: Iterable[str], header: str | None = None
) -> DataFrame:
    """Filter to record lines and add their CSV fields as string columns."""
    fields = evaluate_once(
        F.from_csv("line_text", _string_schema(names), _CSV_PARSE_OPTIONS)
    )
    records_df = lines_df.filter(is_record(names, header)).withColumn("_fields", fields)
    return records_df.select(*lines_df.columns, "_fields.*")


def parse_lines(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse lines into the same typed rows that `read_csv` would read from the original files."""
    return cast_columns(split_lines(lines_df, fields), fields)


def restore_files(
    lines_df: DataFrame, names: Iterable[str], folder: str, by_date: bool = False
) -> None:
    """Write lines verbatim to CSV files, each starting with the header.

    Every task writes its own files, so a large source file is restored as several part files.
    ``by_date`` partitions the output by ``landed_on``, as `iter_delivery_files` expects.
    """
    header = F.lit(",".join(names))
    if by_date:
        partition_columns = ["landed_on"]
        landing_dates = [
            landed_on
            for (landed_on,) in lines_df.select("landed_on").distinct().collect()
        ]
    else:
        # Add a blank line so that empty input still produces a file with a header.
        blank_df = lines_df.sparkSession.range(0, 1, 1, 1).select(
            F.lit("").alias("line_text")
        )
        partition_columns, landing_dates, lines_df = (
            [],
            [None],
            lines_df.unionByName(blank_df, allowMissingColumns=True),
        )

    def build_row(landed_on: Column, sort_order: int, text: Column) -> Column:
        return F.struct(
            landed_on.alias("landed_on"),
            F.lit(sort_order).alias("place"),
            text.alias("text"),
        )

    data_row = build_row(F.col("landed_on"), 1, F.col("line_text"))
    with_headers = F.array(
        *(
            build_row(F.lit(landed_on).cast("date"), 0, header)
            for landed_on in landing_dates
        ),
        data_row,
    )
    is_first_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    nested_df = lines_df.select(
        F.when(is_first_in_partition, with_headers)
        .otherwise(F.array(data_row))
        .alias("rows")
    )
    sorted_df = nested_df.select(F.inline("rows")).sortWithinPartitions(
        *partition_columns, "place"
    )
    writer = sorted_df.select(*partition_columns, "text").write.partitionBy(
        *partition_columns
    )
    writer.mode("append").text(folder, lineSep="\n")
