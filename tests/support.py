"""Test helpers for building small datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wireloom.schema import FIELDS

START_TIME = datetime(2024, 3, 4)
TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
ARROW_TYPES = {
    "timestamp": TIMESTAMP_TYPE,
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "boolean": pa.bool_(),
}
TRANSFER_FIELDS = [(field.column, ARROW_TYPES[field.sql_type]) for field in FIELDS]
LINE_FIELDS = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
TABLE_SCHEMAS = {
    "transfers": TRANSFER_FIELDS,
    "transfer_messages": [
        ("msg_offset", pa.int64()),
        ("broker_ts", TIMESTAMP_TYPE),
        ("msg_value", pa.binary()),
    ],
    "csv_lines": LINE_FIELDS,
    "landing_lines": LINE_FIELDS,
    "account_total_lines": [
        ("direction", pa.string()),
        ("file_name", pa.string()),
        ("line_text", pa.string()),
    ],
    "fact_batches": [
        ("batch_id", pa.int64()),
        ("window_start", TIMESTAMP_TYPE),
        ("window_end", TIMESTAMP_TYPE),
        *TRANSFER_FIELDS[1:5],
        ("transfer_count", pa.int64()),
    ],
    "fx_rates": [
        ("currency", pa.string()),
        ("rate_date", pa.date32()),
        ("eur_per_unit", pa.decimal128(18, 8)),
        ("published_at", TIMESTAMP_TYPE),
    ],
}


def at(minutes: float) -> datetime:
    """Return the naive UTC timestamp that is the given number of minutes after START_TIME."""
    return START_TIME + timedelta(minutes=minutes)


def make_transfer(
    sender: str | None,
    receiver: str | None,
    minutes: float | None = 0,
    amount=100,
    **overrides,
) -> dict:
    """Build a transfer record, by default in euros between two accounts at bank 1."""
    decimal_amount = None if amount is None else Decimal(str(amount))
    return {
        "ts": None if minutes is None else at(minutes),
        "from_bank": 1,
        "from_account": sender,
        "to_bank": 1,
        "to_account": receiver,
        "amount_received": decimal_amount,
        "receiving_currency": "Euro",
        "amount_paid": decimal_amount,
        "payment_currency": "Euro",
        "payment_format": "Wire",
        "is_laundering": False,
    } | overrides


def to_feed_message(row: Mapping) -> bytes:
    """Serialize a transfer as a JSON feed message."""

    def format_value(value):
        if isinstance(value, datetime):
            return f"{value.year:04}/{value:%m/%d %H:%M}"
        return (
            None
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    return json.dumps(
        {field.message_key: format_value(row[field.column]) for field in FIELDS}
    ).encode()


def to_landing_line(row: Mapping) -> str:
    """Serialize a transfer as a JSON line for the landing zone."""

    def format_value(value):
        if isinstance(value, Decimal):
            return str(value)
        return json.dumps(
            f"{value.isoformat()}Z" if isinstance(value, datetime) else value
        )

    members = (
        f'"{f.landing_key}":{format_value(row[f.column])}'
        for f in FIELDS
        if row[f.column] is not None
    )
    return "{" + ",".join(members) + "}"


def enumerate_file_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


class StoredTable(NamedTuple):
    """Metadata for a scratch table, including the physical plan that wrote it."""

    plan: str
    columns: list[str]
    n_rows: int


class DataFolder:
    """A directory of initially empty Parquet tables. Each append writes one part file per given table."""

    def __init__(self, path: Path):
        self.root = path
        self.path = str(path)
        self._sent = 0
        self.add(**{name: [] for name in TABLE_SCHEMAS})

    def add(self, **tables: Iterable[Mapping | tuple]) -> str:
        for name, table_rows in tables.items():
            schema = pa.schema(TABLE_SCHEMAS[name])
            records = [
                row if isinstance(row, Mapping) else dict(zip(schema.names, row))
                for row in table_rows
            ]
            table_dir = self.root / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            # Write to a temporary file and rename atomically so a running stream never reads a partial file.
            pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_draft")
            (table_dir / "_draft").rename(part_file)
        return self.path

    def send(self, *messages: Mapping | bytes | None, arriving: float = 0) -> str:
        """Append transfers, or raw message bytes, to the feed."""
        payloads = [
            to_feed_message(message) if isinstance(message, Mapping) else message
            for message in messages
        ]
        start_offset, self._sent = self._sent, self._sent + len(payloads)
        return self.add(
            transfer_messages=[
                (start_offset + i, at(arriving), payload)
                for i, payload in enumerate(payloads)
            ]
        )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(
        tuple(_normalize_value(value) for value in row) for row in zip(*values)
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, comparing floats with a relative tolerance of 1e-9."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_as_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _is_close(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(a, float) and b is not None
        else a == b
    )
