"""Generate a small dataset of edge cases. All values are synthetic, including the corrupt ones.

The data is skewed: one account appears in over a third of the transfers. Timestamps and amounts have low
cardinality, so they often tie or fall exactly on a rule's boundary. Any value can be null, empty or borderline.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    START_TIME,
    DataFolder,
    at,
    to_landing_line,
    to_feed_message,
    enumerate_file_lines,
    make_transfer,
)

HUB = (1, "HUB")
ACCOUNTS = [HUB] * 8 + [
    (bank, name) for bank in (-1, 1, 20) for name in ("A", "a", "B+1", "É")
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "A ",
    "É",
    "\U0001f4b6",
    "￥",
    'say "hi", \\ ok',
    "tab\there",
]
AMOUNTS = [
    "100",
    "100",
    "99",
    "95",
    "90",
    "89.99",
    "81",
    "9000",
    "9500",
    "9999.99",
    "10000",
]
EDGE_CASE_AMOUNTS = [None, Decimal(0), Decimal("-5.25"), Decimal("9999999999999.99")]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 30),
    datetime(1583, 1, 1),
]
EDGE_CASES_BY_TYPE = {
    str: EDGE_CASE_STRINGS,
    Decimal: EDGE_CASE_AMOUNTS,
    datetime: EDGE_CASE_TIMESTAMPS,
}
MALFORMED_MESSAGES = [
    None,
    b"",
    b"foo",
    b"[1]",
    b"null",
    b"{}",
    b'{"Timestamp": "2024/03',
    b'{"To Account": "\xff"}',
]
BORDERLINE_FIELD_VALUES = {
    "Timestamp": [
        "2024/3/4 1:00",
        "2024/02/30 00:00",
        "2024-03-04 01:00",
        "2024/03/04 01:00:00",
        "",
    ],
    "From Bank": ["001", " 20 ", "1.9", "3000000000", "x"],
    "Amount Paid": ["1.005", "-1.005", "1e2", "1,000", "10000000000000", " 90"],
    "Is Laundering": ["yes", "T", " n ", "2"],
}


def fill(folder: DataFolder, seed: int) -> str:
    rng = random.Random(seed)
    history = _generate_history(rng)
    stream_rows = _transfers(rng, 300, step=15, steps=200)
    stream_rows += [
        _make_return_transfer(row, minutes)
        for row, minutes in zip(stream_rows, [0, 15, 120, 121] * 8)
        if row["ts"]
    ]
    csv_rows = rng.sample(history, 60) * 2 + _transfers(rng, 60, step=30, steps=100)
    landing_lines = [
        to_landing_line(row) for row in _transfers(rng, 120, step=120, steps=70)
    ]
    csv_lines = [_generate_csv_line(rng, row) for row in csv_rows]
    header = "Timestamp,From Bank,Account,To Bank,Account,Received,Currency,Paid,Currency,Format,Label"
    return folder.add(
        transfers=history,
        transfer_messages=_generate_messages(rng, stream_rows),
        csv_lines=enumerate_file_lines(
            {
                "march.csv": [
                    header,
                    *csv_lines[:150],
                    "",
                    "  ",
                    header,
                    "2024/03/04 00:00,1",
                    "," * 13,
                ],
                "no extension": ["a,b", *csv_lines[150:]],
                "only=header.v2.csv": [header],
                "blank-SORTED.csv": ["", "7,1.5,99999999999999999999"],
                "numbers.csv": [
                    "i,f,big,none",
                    " 7 ,1e3,99999999999999999999,",
                    "-8,2,1",
                ],
            }
        ),
        landing_lines=enumerate_file_lines(
            {
                "a.json": [*landing_lines[:70], "{}", "", "[]", landing_lines[0][:40]],
                "b.json": landing_lines[70:],
            }
        ),
        fact_batches=_generate_fact_batches(rng),
        account_total_lines=_generate_total_lines(),
        fx_rates=_rates(),
    )


def _transfers(rng: random.Random, count: int, step: float, steps: int) -> list[dict]:
    transfers = []
    for _ in range(count):
        (from_bank, sender), (to_bank, receiver) = rng.choice(ACCOUNTS), rng.choice(
            ACCOUNTS
        )
        currency = rng.choice(["Euro"] * 6 + ["Yen", "Rand"])
        row = make_transfer(
            sender, receiver, step * rng.randrange(steps), rng.choice(AMOUNTS)
        )
        row |= {
            "from_bank": from_bank,
            "to_bank": to_bank,
            "is_laundering": rng.random() < 0.03,
        }
        row |= {
            "payment_currency": currency,
            "receiving_currency": rng.choice([currency] * 9 + ["Yen"]),
        }
        for column, value in row.items():
            if rng.random() < 0.02:
                row[column] = rng.choice(EDGE_CASES_BY_TYPE.get(type(value), [None]))
        transfers.append(row)
    return (
        transfers
        + rng.sample(transfers, count // 10)
        + [dict.fromkeys(transfers[0])] * 2
    )


def _generate_history(rng: random.Random) -> list[dict]:
    microsecond = 1 / 60_000_000
    two_weeks = 14 * 24 * 60
    dormancy_cases = [
        make_transfer(account, rng.choice([account, "HUB"]), minutes, amount)
        for account, gap in (("WAKES", two_weeks), ("NAPS", two_weeks - microsecond))
        for amount, minutes in enumerate([0, gap, gap, gap + 1439, gap + 1440], 1)
    ]
    near_midnight = _transfers(rng, 60, step=1440 - microsecond, steps=4)
    return _transfers(rng, 900, step=120, steps=60) + dormancy_cases * 2 + near_midnight


def _make_return_transfer(row: dict, delay_minutes: int) -> dict:
    swapped = {"from_bank": row["to_bank"], "from_account": row["to_account"]}
    swapped |= {"to_bank": row["from_bank"], "to_account": row["from_account"]}
    return row | swapped | {"ts": row["ts"] + timedelta(minutes=delay_minutes)}


def _generate_field_strings(rng: random.Random, row: dict) -> dict:
    fields = json.loads(to_feed_message(row))
    if rng.random() < 0.15:
        key = rng.choice(list(BORDERLINE_FIELD_VALUES))
        fields[key] = rng.choice(BORDERLINE_FIELD_VALUES[key])
    return fields


def _generate_messages(rng: random.Random, transfers: list[dict]) -> list[tuple]:
    messages = [
        (
            max(row["ts"] or START_TIME, START_TIME)
            + timedelta(minutes=rng.choice([0, 0, 5, 60, 61, 1500])),
            json.dumps(_generate_field_strings(rng, row)).encode(),
        )
        for row in transfers
    ]
    messages += [(at(90), payload) for payload in MALFORMED_MESSAGES]
    messages.sort(key=lambda message: message[0])
    return [(index**3 - 5, *message) for index, message in enumerate(messages)]


def _generate_csv_line(rng: random.Random, row: dict) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        _generate_field_strings(rng, row).values()
    )
    return buffer.getvalue()


def _generate_fact_batches(rng: random.Random) -> list[tuple]:
    facts = [
        (
            rng.choice([-1, 0, 0, 0, 7, 2**40]),
            rng.choice([at(0), at(0), at(60), None]),
            rng.choice([at(60), at(60), at(120), None]),
            rng.choice([1, 1, None]),
            rng.choice(["A", "A", "", " ", None]),
            2,
            "B",
            rng.choice([1, 1, 2, None]),
        )
        for _ in range(150)
    ]
    return [*facts, (7, at(0), at(60), 1, "A", 2, "B", 0), (9, *[None] * 7)]


def _generate_total_lines() -> list[tuple]:
    valid = [
        "1+HUB\t14872.499999999998",
        "001+HUB\t-0.005",
        "20+B+1\t1.25e+16",
        "+A\t3",
        " -1 +\t 2. ",
        "1+HUB\t.5",
    ]
    malformed = [
        "1+A\tnan",
        "1+A",
        "1+A\t",
        "1+A\t1\t2",
        "1A\t5",
        "x+A\t5",
        "3000000000+A\t5",
        "1+A\t1e23",
        "7\t1e+2",
        "",
    ]
    return [
        (direction, "totals", line)
        for direction in ("in", "out", "out", "IN")
        for line in valid + malformed
    ]


def _rates() -> list[tuple]:
    quotes = [
        ("Yen", 1, "0.00600000", 0),
        ("Yen", 5, "0.00700000", 0),
        ("Yen", 5, "0.00650000", 9999),
        ("Yen", 5, "0.00640000", 9999),
        ("Yen", 6, "0", 0),
        ("Yen", 7, None, 0),
        ("Rand", 6, "0.95000000", 0),
        ("Rand", 8, "0.00005000", 0),
        ("Euro", 1, "2", 0),
    ]
    return [
        (currency, date(2024, 3, day), rate and Decimal(rate), at(minutes))
        for currency, day, rate, minutes in quotes
    ]
