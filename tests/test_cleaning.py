"""Tests for message repair and detection of account spelling variants. All corrupt inputs are synthetic."""

import json
from decimal import Decimal

from tests.support import at, sort_rows, to_feed_message, rows, run_sql, make_transfer
from wireloom.plans import history, ingestion, ingestion_sql
from wireloom.plans.inputs_sql import COLUMNS, MESSAGES
from wireloom.schema import FIELDS

VALID_TRANSFER = make_transfer("A", "B", 65, "1234.50")
REPAIRABLE_VALUES = {
    "ts": [
        "2024-03-04 01:05",
        "2024/3/4 1:05",
        "2024-03-04T01:05:59Z",
        " 2024.03.04 01:05 ",
    ],
    "from_bank": ["1.0"],
    "amount_paid": ["1,234.50", "1.234,50", "1234,50"],
}
UNREPAIRABLE_VALUES = {
    "ts": [
        "03/04/2024 01:05",
        "2024-02-30 01:05",
        "2024-03-04T01:05+02:00",
        "2024/03/04 01:5",
        "",
        None,
    ],
    "from_bank": ["1.9", "x", "3000000000"],
    "amount_paid": ["1,234", "12,34.50", "10,000,000,000,000.00"],
}


def make_message_cases(values_by_column: dict) -> list[tuple[str, bytes]]:
    message_keys = {field.column: field.message_key for field in FIELDS}
    base_message = json.loads(to_feed_message(VALID_TRANSFER))
    return [
        (column, json.dumps(base_message | {message_keys[column]: value}).encode())
        for column in values_by_column
        for value in values_by_column[column]
    ]


def test_repairs_malformed_values_and_rejects_ambiguous_or_invalid_values(spark, data):
    repairable = make_message_cases(REPAIRABLE_VALUES)
    unrepairable = make_message_cases(UNREPAIRABLE_VALUES)
    data.send(VALID_TRANSFER, *(payload for _, payload in repairable + unrepairable))
    assert [
        row[1:] for row in rows(ingestion.repair_quarantined_messages(spark, data.path))
    ] == [
        *((*VALID_TRANSFER.values(), column, "") for column, _ in repairable),
        *(
            (*(VALID_TRANSFER | {column: None}).values(), "", column)
            for column, _ in unrepairable
        ),
    ]


def test_matches_normalized_keys_unless_values_conflict(spark, data):
    nonstandard_message = {
        "TIMESTAMP": "2024/03/04 01:05",
        "amount_paid": 2.5,
        "From Account": "A",
        "from account": "other",
    }
    conflicting_message = {"to account": "B", "TO_ACCOUNT": "C", "From Account": ""}
    data.send(
        json.dumps(nonstandard_message).encode(),
        json.dumps(conflicting_message).encode(),
        b"\xff",
        None,
    )
    repaired_df = ingestion.repair_quarantined_messages(spark, data.path)
    assert rows(
        repaired_df,
        "msg_offset",
        "ts",
        "from_account",
        "to_account",
        "amount_paid",
        "repaired_columns",
    ) == [
        (0, at(65), "A", None, Decimal("2.50"), "ts,amount_paid"),
        (1, None, "", None, None, ""),
        (2, None, None, None, None, ""),
        (3, None, None, None, None, ""),
    ]


def test_repair_preserves_values_from_strict_parser(spark, larger_sample_dir):
    repaired_rows = rows(
        ingestion.repair_quarantined_messages(spark, larger_sample_dir)
    )
    sql = f"select msg_offset, {COLUMNS} from {MESSAGES} semi join ({ingestion_sql.QUARANTINE}) using (msg_offset)"
    for repaired_row, original_row in zip(
        repaired_rows, rows(run_sql(sql, larger_sample_dir)), strict=True
    ):
        assert all(
            before in (None, "", after)
            for before, after in zip(original_row, repaired_row)
        )
    assert any(bad_columns == "" for *_, bad_columns in repaired_rows)


def test_groups_account_spelling_variants_within_each_bank(spark, data):
    composed = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    decomposed = "cafe\N{COMBINING ACUTE ACCENT}"
    senders = ["ab1"] * 3 + [
        "AB1",
        " ab1\t",
        "ab 1",
        "cafe",
        composed,
        decomposed,
        "",
        None,
    ]
    data.add(
        transfers=[
            *(make_transfer(sender, "Z") for sender in senders),
            make_transfer("Z", "Ab1", to_bank=2),
        ]
    )
    assert rows(history.account_spelling_variants(spark, data.path)) == sort_rows(
        [
            (1, "ab1", 3, "ab1", 3),
            (1, "AB1", 1, "ab1", 3),
            (1, " ab1\t", 1, "ab1", 3),
            (1, composed, 1, decomposed, 2),
            (1, decomposed, 1, decomposed, 2),
        ]
    )
