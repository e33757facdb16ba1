"""Table schemas, column defaults and constraints."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
DAY = DateType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MONEY_MEAN = DecimalType(14, 6)
MONEY_SQUARES = DecimalType(38, 4)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Return ``base`` extended with ``columns``. Fields are nullable, as in any Parquet read."""
    return StructType(
        [*(base or ()), *(StructField(*column) for column in columns.items())]
    )


TRANSACTIONS = schema(
    id=ID, user_id=ID, amount=MONEY, transaction_date=TIME, is_fraud=FLAG
)
ACCOUNTS = schema(id=ID, username=TEXT, password_hash=TEXT, role=TEXT)
FEED = schema(TRANSACTIONS, committed_at=TIME)
PASSWORD_RESETS = schema(
    reset_id=ID, username=TEXT, password_hash=TEXT, requested_at=TIME
)
LOGIN_ATTEMPTS = schema(attempt_id=ID, username=TEXT, attempted_at=TIME, succeeded=FLAG)
RAW_ACCOUNTS = schema(line_id=ID, id=ID, username=TEXT, password_hash=TEXT, role=TEXT)
RAW_TRANSACTIONS = schema(
    line_id=ID,
    batch_id=ID,
    received_at=TIME,
    user_id=ID,
    amount=TEXT,
    transaction_date=TEXT,
    is_fraud=TEXT,
)

# Input table schemas, keyed by file name in the data directory.
INPUT_TABLES = {
    "user_transactions": TRANSACTIONS,
    "user_accounts": ACCOUNTS,
    "transaction_feed": FEED,
    "incoming_transactions": RAW_TRANSACTIONS,
    "incoming_accounts": RAW_ACCOUNTS,
    "password_resets": PASSWORD_RESETS,
    "login_attempts": LOGIN_ATTEMPTS,
}

# Default SQL expressions for omitted columns. They do not apply to explicit nulls.
TRANSACTION_DEFAULTS = {"transaction_date": "localtimestamp()", "is_fraud": "false"}
ACCOUNT_DEFAULTS = {"role": "'user'"}

# Sentinel for an omitted value in a raw line.
DEFAULT_MARKER = "DEFAULT"

# Maximum lengths of the account string columns, in Unicode code points.
ACCOUNT_LENGTHS = {"username": 50, "password_hash": 100, "role": 20}
ACCOUNT_REQUIRED = ("id", "username", "password_hash")
