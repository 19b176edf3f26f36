"""Test parsing text into typed values. All malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    sort_rows,
    to_landing_line,
    to_feed_message,
    rows,
    make_transfer,
)
from wireloom.functions import casts
from wireloom.functions.text import split_csv_fields
from wireloom.operators.landing import needs_normalization, parse_landing
from wireloom.operators.messages import parse_messages
from wireloom.runtime.session import changed_settings
from wireloom.schema import TRANSFER_COLUMNS

NULL_ROW = (None,) * len(TRANSFER_COLUMNS)

CAST_CASES = [
    (
        casts.feed_time,
        {
            "2022/09/01 00:20": datetime(2022, 9, 1, 0, 20),
            "2024/03/10 02:30": datetime(2024, 3, 10, 2, 30),
        },
        [
            "2022/9/1 0:20",
            "2022/09/01 00:20:11",
            "2022-09-01 00:20",
            "2022/02/30 00:00",
            "2022/09/01 24:00",
        ],
    ),
    (
        casts.feed_time,
        {},
        [" 2022/09/01 00:20", "0000/01/01 00:00", "+12022/09/01 00:20", ""],
    ),
    (
        casts.iso_time,
        {
            "2024-04-01T10:00+02:00": datetime(2024, 4, 1, 8),
            "2024-04-01T10:00:00-0130": datetime(2024, 4, 1, 11, 30),
            "2024-04-01T10:00:05.25Z": datetime(2024, 4, 1, 10, 0, 5, 250_000),
        },
        ["2024-04-01T10:00:00", "2024", "2024-02-30T00:00:00Z"],
    ),
    (
        casts.bank_id,
        {"010": 10, " 7 ": 7, "+5": 5, "-2147483648": -(2**31)},
        ["1.9", "1e3", "x", "", "2147483648"],
    ),
    (
        casts.amount,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.004": Decimal(0),
            "\t2.5e3 ": Decimal(2500),
        },
        ["1,000", "", "10000000000000", "9999999999999.995", "NaN", "1e99999999", "５"],
    ),
    (
        casts.amount,
        dict.fromkeys(
            ["1e-10000", "-7.5E-99999999", "0e50", ".0e99999999"], Decimal(0)
        ),
        ["e-99999", "0e"],
    ),
    (
        casts.stored_total,
        {"14872.499999999998": Decimal("14872.50"), "1.25e+16": Decimal(125 * 10**14)},
        ["nan", "inf", "1e23"],
    ),
    (
        casts.label,
        {"1": True, "yes": True, " T ": True, "0": False, "No": False},
        ["2", "", "on"],
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("cast", "fit", "unfit"), CAST_CASES)
def test_casts_parse_valid_input_and_return_null_otherwise(
    spark, ansi, cast, fit, unfit
):
    expected = fit | dict.fromkeys([*unfit, None])
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(rows(input_df.withColumn("value", cast(col("text"))))) == expected


def parse(spark, *payloads):
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "msg_offset bigint, msg_value binary"
    )
    return [row[1:] for row in rows(parse_messages(messages_df))]


def test_returns_null_row_unless_payload_is_single_json_object(spark):
    valid = to_feed_message(make_transfer("A", "B"))
    invalid = [
        None,
        b"",
        b"foo",
        b"null",
        valid[:-1],
        valid + b" x",
        valid + valid,
        valid + b"," + valid,
        valid + b"]",
    ]
    invalid += [
        b"[" + valid + b"]",
        valid.replace(b'"', b"'"),
        valid.replace(b'"A"', b'"\xff"'),
    ]
    invalid += [valid.replace(b'"100"', b"NaN"), valid.replace(b'"A"', b'"\\q"')]
    invalid += [
        valid + b",null] junk",
        valid + b",{}]",
        valid.replace(b'"100"', b"01.5"),
        b"{1.5: 2}",
    ]
    assert parse(spark, *invalid) == [NULL_ROW] * len(invalid)


def test_invalid_value_nulls_only_its_own_column(spark):
    row = make_transfer("A", "", 5, "12.5")
    fields = json.loads(to_feed_message(row))
    fields["payment format"] = fields.pop("Payment Format")
    fields |= {
        "From Bank": 7,
        "To Bank": "x",
        "Amount Paid": 12.5,
        "Is Laundering": True,
        "Channel": {"desk": [1]},
    }
    expected = row | {
        "payment_format": None,
        "from_bank": 7,
        "to_bank": None,
        "is_laundering": True,
    }
    assert parse(spark, b" " + json.dumps(fields).encode() + b"\n") == [
        tuple(expected.values())
    ]


def test_unquoted_numbers_preserve_original_text(spark):
    payload = b'{"From Account":80012E345, "To\\u0020Account" : 12345678.5,"Payment Format":1.50,"Payment Currency":-0,'
    payload += b'"Amount Paid":1234567890123.00499,"Receiving Currency":"a,\\"To Account\\":1.50"}'
    (actual,) = parse(spark, payload)
    assert {name: value for name, value in zip(TRANSFER_COLUMNS, actual) if value} == {
        "from_account": "80012E345",
        "to_account": "12345678.5",
        "payment_format": "1.50",
        "payment_currency": "-0",
        "amount_paid": Decimal("1234567890123.00"),
        "receiving_currency": 'a,"To Account":1.50',
    }


def test_parse_landing_requires_numeric_amounts_and_preserves_precision(spark):
    expected = {
        '{"Amount_Received":"12,50","To_Account":"A"}': (None, "A"),
        '{"Amount\\u005FReceived" : "12.50","To_Account":"B"}': (None, "B"),
        '{"Amount_Received":1234567890123.00499,"To_Account":1.50}': (
            Decimal("1234567890123.00"),
            "1.50",
        ),
        '{"Amount_Received": 1.005e0,"To_Account":80012E345}': (
            Decimal("1.01"),
            "80012E345",
        ),
        '{"Amount_Received":1e-99999999}': (Decimal(0), None),
        '{"Amount_Received":1e99999999,"To_Account":"C"}': (None, "C"),
        '{"To_Bank":4,"Amount_Received":5},null] junk': (None, None),
    }
    lines_df = spark.createDataFrame([(text,) for text in expected], "line_text string")
    actual = rows(parse_landing(lines_df), "line_text", "amount_received", "to_account")
    assert {row[0]: row[1:] for row in actual} == expected


def test_only_nonstandard_landing_lines_need_normalization(spark):
    expected = {
        '{"Timestamp":"2024-04-01T00:00:00.000Z","To_Bank":650,"To_Account":"08E1","Amount_Paid":96.08}': False,
        '{"Timestamp":"2024-04-01T02:00:00.000+02:00","Amount_Received":-0.50,"Is_Laundering":false}': False,
        '{"Timestamp":"2024-04-01T00:00:00.000Z","To_Account":1.50}': True,
        '{"To_Account" :1.50}': True,
        '{"To_Account":-0}': True,
        '{"Amount_Paid":1e99999999}': True,
        "{" + '"Note":"x",' * 50_000 + '"To_Bank": 1}': False,
        '{"Amount_Paid":"12,50"}': True,
    }
    lines_df = spark.createDataFrame([(text,) for text in expected], "line string")
    assert (
        dict(rows(lines_df.withColumn("is_odd", needs_normalization(col("line")))))
        == expected
    )


def test_parse_landing_preserves_cents_and_distinguishes_empty_objects_from_malformed_lines(
    spark,
):
    row = make_transfer("A", "", 5, "9999999999999.99")
    lines = [
        to_landing_line(row),
        to_landing_line(row | {"to_bank": 2**31}),
        "{}",
        to_landing_line(row)[:-1],
        " ",
        "7",
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_no bigint, line_text string"
    )
    assert rows(parse_landing(lines_df), "line_no", "is_broken", *TRANSFER_COLUMNS) == [
        (0, False, *row.values()),
        (1, False, *(row | {"to_bank": None}).values()),
        (2, False, *NULL_ROW),
        (3, True, *NULL_ROW),
        (5, True, *NULL_ROW),
    ]


def test_split_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    alphabet = 'a ,"\\é'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(n % 13 + 2)]
        for n in range(300)
    ]
    records.append(['"' * 20_000, "x" * 200_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        lines.append(buffer.getvalue())
    split_df = spark.createDataFrame(
        list(enumerate(lines)), "n int, line string"
    ).select("n", split_csv_fields(col("line")))
    assert rows(split_df) == sort_rows(enumerate(records))
