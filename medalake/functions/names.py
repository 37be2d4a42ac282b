"""Quoting for column names read from data, such as CSV headers, that may contain dots or spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Return the top-level column with this exact name. A Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )
