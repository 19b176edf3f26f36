"""Field definitions, keys and schemas for transfers and related datasets."""

from typing import NamedTuple


class Field(NamedTuple):
    """A transfer field: its column name, SQL type and key in a feed message."""

    column: str
    sql_type: str
    message_key: str

    @property
    def landing_key(self) -> str:
        return self.message_key.replace(" ", "_")


class TransferSide(NamedTuple):
    """Column names for one side of a transfer (sender or receiver), including its aggregated total column."""

    direction: str
    bank: str
    account: str
    amount: str
    currency: str
    total: str

    @property
    def key(self) -> tuple[str, str]:
        return self.bank, self.account


AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
GRAND_TOTAL_TYPE = "decimal(35,2)"

# The feed's eleven fields, in the column order of the CSV extracts.
FIELDS = (
    Field("ts", "timestamp", "Timestamp"),
    Field("from_bank", "int", "From Bank"),
    Field("from_account", "string", "From Account"),
    Field("to_bank", "int", "To Bank"),
    Field("to_account", "string", "To Account"),
    Field("amount_received", AMOUNT_TYPE, "Amount Received"),
    Field("receiving_currency", "string", "Receiving Currency"),
    Field("amount_paid", AMOUNT_TYPE, "Amount Paid"),
    Field("payment_currency", "string", "Payment Currency"),
    Field("payment_format", "string", "Payment Format"),
    Field("is_laundering", "boolean", "Is Laundering"),
)

TRANSFER_COLUMNS = tuple(field.column for field in FIELDS)
TEXT_COLUMNS = tuple(field.column for field in FIELDS if field.sql_type == "string")

OUTBOUND = TransferSide(
    "out", "from_bank", "from_account", "amount_paid", "payment_currency", "total_paid"
)
INBOUND = TransferSide(
    "in",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "total_received",
)
SIDES = (OUTBOUND, INBOUND)

# Account numbers are not unique across banks, so accounts always use the composite key (bank, account).
ACCOUNT_KEY_COLUMNS = ("bank", "account")
SENDER_KEY = OUTBOUND.key
RECEIVER_KEY = INBOUND.key
PAIR_KEY = (*SENDER_KEY, *RECEIVER_KEY)

TRANSFER_SCHEMA = ", ".join(f"{field.column} {field.sql_type}" for field in FIELDS)
MESSAGE_SCHEMA = "msg_offset bigint, broker_ts timestamp, msg_value binary"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
TOTAL_LINE_SCHEMA = "direction string, file_name string, line_text string"
RATE_SCHEMA = "currency string, rate_date date, eur_per_unit decimal(18,8), published_at timestamp"
PAIR_SCHEMA = "from_bank int, from_account string, to_bank int, to_account string"
FACT_KEY_SCHEMA = f"window_start timestamp, window_end timestamp, {PAIR_SCHEMA}"
FACT_SCHEMA = f"{FACT_KEY_SCHEMA}, count bigint, batch_id bigint, soundness int"
FACT_BATCH_SCHEMA = f"batch_id bigint, {FACT_KEY_SCHEMA}, transfer_count bigint"
FACT_KEY = ("window_start", "window_end", *PAIR_KEY)
