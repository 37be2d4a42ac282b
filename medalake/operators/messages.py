"""Serialize and deserialize rows as JSON messages."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.functions.names import column, to_ddl
from medalake.functions.parsing import evaluate_once
from medalake.functions.payloads import parse_json, unwrap

Repair = Callable[[Column], Column]

# Consumers rely on these options, so they must not depend on the producer's session settings.
_WIRE_FORMAT = {"ignoreNullFields": "true", "timeZone": "UTC"}


def encode(df: DataFrame, key: str | None = None) -> DataFrame:
    """Encode each row as a JSON ``value`` with a string ``key`` (null if no column is given)."""
    message_key = F.lit(None) if key is None else column(key)
    value = F.to_json(F.struct("*"), _WIRE_FORMAT)
    return df.select(message_key.cast("string").alias("key"), value.alias("value"))


def decode(
    messages: DataFrame,
    fields: Mapping[str, str],
    repair: Repair = unwrap,
    keep_broken: bool = False,
) -> DataFrame:
    """Replace each message's key and value with ``fields`` parsed from its JSON payload.

    Messages without a JSON object are dropped, or kept with null fields if ``keep_broken`` is set.
    """
    payload = parse_json(
        repair(F.col("msg_value").cast("string")), f"struct<{to_ddl(fields)}>"
    )
    parsed = messages.withColumn("_payload", evaluate_once(payload))
    if not keep_broken:
        parsed = parsed.filter(F.col("_payload").isNotNull())
    return parsed.select("*", "_payload.*").drop("_payload", "msg_key", "msg_value")
