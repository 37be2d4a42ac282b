"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medalake.functions.names import column


def normalized(text: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs, non-breaking spaces and punctuation are preserved."""
    return F.trim(F.lower(column(text)))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.when(column(text) != "", column(text))


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(column(data).cast("string"))
