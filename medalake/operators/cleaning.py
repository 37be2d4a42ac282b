"""Table-level cleaning and validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from medalake.functions.names import column
from medalake.functions.parsing import to_double
from medalake.functions.text import normalized


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def normalize_text(table: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Lowercase and trim the given columns, or all string columns by default."""
    target_cols = text_columns(table) if columns is None else columns
    return table.withColumns({name: normalized(name) for name in target_cols})


def normalize_and_deduplicate(table: DataFrame) -> DataFrame:
    """Normalize string columns and drop duplicate rows for the silver layer.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows cause no skew.
    """
    return normalize_text(table).distinct()


def require_present(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Supports pushdown to databases and Parquet."""
    for name in columns:
        table = table.filter(column(name).isNotNull())
    return table


def filter_non_empty(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of the given string columns is null or empty."""
    for name in columns:
        table = table.filter(column(name) != "")
    return table


def filter_numeric(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all ``columns`` parse as doubles, without casting or range-checking them."""
    for name in columns:
        table = require_present(table, [name]).filter(to_double(name).isNotNull())
    return table
