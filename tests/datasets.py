"""Helpers for building dataset folders and tables from rows given as dictionaries."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from medalake import domain
from medalake.functions.names import to_ddl

START = datetime(2026, 5, 4, tzinfo=UTC)

MESSAGE_FIELDS = {
    "msg_offset": "bigint",
    "partition_no": "int",
    "broker_ts": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
TABLES = {
    domain.BIO: domain.BIO_FIELDS,
    domain.RESULTS: domain.RESULT_FIELDS,
    domain.BIO_CHANGES: domain.CHANGE_FIELDS,
    domain.BIO_LINES: domain.LINE_FIELDS,
    domain.RESULT_LINES: domain.LINE_FIELDS,
    domain.RESULT_TOPIC: MESSAGE_FIELDS,
    domain.SUMMARY_TOPIC: MESSAGE_FIELDS,
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderpriority": "string",
    },
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**elapsed: float) -> datetime:
    """Return `START` plus the given elapsed time."""
    return START + timedelta(**elapsed)


def make_message(
    offset: int, payload: dict | str | None, broker_ts=START, key=None, partition=0
) -> dict:
    """Build a topic message row, encoding a dictionary payload as JSON."""
    text = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "broker_ts": broker_ts,
        "msg_key": None if key is None else str(key).encode(),
        "msg_value": None if text is None else text.encode(),
    }


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset, creating empty tables for any that are not provided."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def add_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Simulate a producer by adding a Parquet part file to a table's folder in a dataset."""
    table_dir = folder / f"{table}.parquet"
    write_table(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def write_csv(path: Path, columns: Iterable[str], rows: list[dict]) -> None:
    """Write a CSV file with a header. Values must not require quoting."""
    cells = (
        ["" if row.get(name) is None else str(row[name]) for name in columns]
        for row in rows
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(",".join(line) + "\n" for line in [columns, *cells]), encoding="utf-8"
    )


def remove_last_commit(folder: Path) -> None:
    """Delete the latest checkpoint commit under a folder to simulate a crash before the commit."""
    (commits_dir,) = folder.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_dataframe(spark, table: str, rows: list[dict]):
    """Create a DataFrame with the table's schema."""
    fields = TABLES[table]
    return spark.createDataFrame(
        [tuple(map(row.get, fields)) for row in rows], to_ddl(fields)
    )
