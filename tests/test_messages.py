"""Tests for message serialization and folder and Kafka topics. All payloads and credentials are fake."""

import json
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medalake.domain import RESULT_TOPIC
from medalake.functions.names import to_ddl
from medalake.functions.payloads import strip
from medalake.operators.messages import decode, encode
from medalake.sources.topics import (
    POSITION,
    FolderTopic,
    KafkaTopic,
    sasl_plain_options,
)
from tests.compare import assert_same_rows
from tests.datasets import START, make_dataframe, make_message

FIELD_TYPES = {"id": "bigint", "note": "string", "flag": "boolean"}
ROW_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.text(),
    st.none() | st.booleans(),
)
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ROW_STRATEGY, min_size=20, max_size=40))
def test_single_and_double_encoded_payloads_round_trip(spark, rows):
    encoded = [
        row.value
        for row in encode(spark.createDataFrame(rows, to_ddl(FIELD_TYPES))).collect()
    ]
    payloads = encoded + [json.dumps(payload) for payload in encoded]
    messages_df = make_dataframe(
        spark, RESULT_TOPIC, [make_message(*args) for args in enumerate(payloads)]
    )
    assert_same_rows(decode(messages_df, FIELD_TYPES).select(*FIELD_TYPES), rows * 2)


def test_encode_casts_key_to_string_and_omits_null_fields(spark):
    df = spark.createDataFrame(
        [(7, "é\t", True), (None, None, None)], to_ddl(FIELD_TYPES)
    )
    expected_values = ['{"id":7,"note":"é\\t","flag":true}', "{}"]
    assert_same_rows(encode(df, key="id"), list(zip(["7", None], expected_values)))
    assert_same_rows(encode(df), [(None, value) for value in expected_values])


def test_unwrap_preserves_escapes_and_strip_corrupts_them(spark):
    payloads = [
        {"id": 1, "note": "a\tb"},
        {"id": 2, "note": 'a "b"'},
        {"id": "3", "note": "c"},
    ]
    messages_df = make_dataframe(
        spark, RESULT_TOPIC, [make_message(*args) for args in enumerate(payloads)]
    )
    unwrapped_df = decode(messages_df, FIELD_TYPES).select("id", "note")
    assert_same_rows(unwrapped_df, [(1, "a\tb"), (2, 'a "b"'), (None, "c")])
    stripped_df = decode(messages_df, FIELD_TYPES, strip, keep_broken=True).select(
        "id", "note"
    )
    assert_same_rows(stripped_df, [(1, "atb"), (None, None), (None, "c")])


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(encode(spark.range(50, numPartitions=3), key="id"))
    assert topic.read().select(*POSITION).distinct().count() == 100
    keys_df = topic.read().select(F.col("msg_key").cast("string"))
    assert_same_rows(keys_df, [(str(i),) for i in range(50)] * 2)


def test_kafka_stream_starts_at_earliest_offset_and_matches_folder_topic_schema(spark):
    mock_spark = mock.Mock()
    mock_load = mock_spark.readStream.format.return_value.load
    mock_load.return_value = spark.createDataFrame(
        [(b"7", b"{}", 2, 40, START)], KAFKA_RECORD_SCHEMA
    )
    topic = KafkaTopic(
        mock_spark, "results", "broker.example.org:9093", {"kafka.client.id": "lake"}
    )

    stream_df = topic.stream(max_per_batch=50, skip_lost=True)

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_load.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example.org:9093",
        "kafka.client.id": "lake",
        "subscribe": "results",
        "startingOffsets": "earliest",
        "failOnDataLoss": False,
        "maxOffsetsPerTrigger": 50,
        "maxRecordsPerPartition": 1_000_000,
    }
    assert stream_df.dtypes == FolderTopic.scratch(spark).read().dtypes
    assert_same_rows(stream_df, [(2, 40, START, b"7", b"{}")])
    topic.stream()
    assert mock_load.call_args.kwargs["failOnDataLoss"] is True


def test_publish_appends_messages_to_kafka_topic():
    mock_df = mock.Mock()
    KafkaTopic(None, "results", "broker.example.org:9093").publish(mock_df)
    options = {"kafka.bootstrap.servers": "broker.example.org:9093", "topic": "results"}
    writer_call = (
        mock.call.select("key", "value").write.format("kafka").options(**options)
    )
    assert mock_df.mock_calls == writer_call.mode("append").save().call_list()


def test_password_is_escaped_in_jaas_config_and_hidden_from_repr():
    options = sasl_plain_options("lake", 'made"up\\')
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="lake" password="made\"up\\";'
    )
    assert "made" not in repr(
        KafkaTopic(None, "results", "broker.example.org:9093", options)
    )
