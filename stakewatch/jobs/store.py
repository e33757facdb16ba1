"""The account and transaction tables, with their initialization and write operations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stakewatch import schemas
from stakewatch.functions.literals import literal_dataframe
from stakewatch.operators import quality
from stakewatch.operators.conform import conform_table, get_max_id
from stakewatch.partitioning.joins import filter_by_key_range
from stakewatch.partitioning.sizing import repartition_if_large
from stakewatch.rules import FILL_ROWS
from stakewatch.schemas import COUNT, FLAG, ID, TEXT, TIME, schema
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import cached
from stakewatch.sources.synthetic import generate_transactions
from stakewatch.sources.table import INSERT, UPSERT, Table

logger = logging.getLogger(__name__)

_COLUMN_DEFAULT_SCHEMA = schema(table_name=TEXT, column_name=TEXT, default=TEXT)
_VIOLATION_SCHEMA = schema(
    table_name=TEXT, column_name=TEXT, rule_name=TEXT, violations=COUNT
)
_CONFLICT_SCHEMA = schema(
    id=ID, delivered=schemas.TRANSACTIONS, stored=schemas.TRANSACTIONS
)


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.transactions = Table(
            spark,
            f"{path}/user_transactions",
            schemas.TRANSACTIONS,
            key=["id"],
            audit=schema(line_id=ID, batch_id=ID, change_type=TEXT, is_local=FLAG),
        )
        self.accounts = Table(
            spark,
            f"{path}/user_accounts",
            schemas.ACCOUNTS,
            key=["id"],
            audit=schema(line_id=ID, reset_id=ID, requested_at=TIME),
        )
        self.column_defaults = Table(
            spark, f"{path}/column_defaults", _COLUMN_DEFAULT_SCHEMA
        )
        self.rule_violations = Table(
            spark, f"{path}/rule_violations", _VIOLATION_SCHEMA
        )
        self.id_clashes = Table(spark, f"{path}/id_clashes", _CONFLICT_SCHEMA)
        self._profiles: dict[tuple, DataFrame] = {}

    def profile_of(self, table: Table) -> DataFrame:
        """Return a table's column profile, cached until the next write to that table."""
        cache_key = (table.path, *table.current())
        if cache_key not in self._profiles:
            self._profiles[cache_key] = quality.column_profile(table.read())
        return self._profiles[cache_key]

    def profile(self) -> DataFrame:
        """Return one row per column of the two main tables, with counts and the table's next id."""
        return quality.union_with_table_name(
            user_accounts=self.profile_of(self.accounts),
            user_transactions=self.profile_of(self.transactions),
        )


def init_store(store: Store, accounts: DataFrame, transactions: DataFrame) -> None:
    """Create and populate any missing tables. This is idempotent.

    Rows are stored unchanged. Constraint violations are counted in ``rule_violations`` and logged.
    Validation caches both table profiles, so :meth:`Store.profile` needs no further scan.
    """
    defaults = [
        *(("user_accounts", *default) for default in schemas.ACCOUNT_DEFAULTS.items()),
        *(
            ("user_transactions", *default)
            for default in schemas.TRANSACTION_DEFAULTS.items()
        ),
    ]
    accounts = conform_table(accounts, schemas.ACCOUNTS, schemas.ACCOUNT_DEFAULTS)
    transactions = conform_table(
        transactions, schemas.TRANSACTIONS, schemas.TRANSACTION_DEFAULTS
    )
    defaults_df = literal_dataframe(store.spark, defaults, store.column_defaults.schema)
    run_concurrently(
        store.spark,
        lambda: store.accounts.create(accounts),
        lambda: store.transactions.create(transactions),
        lambda: store.column_defaults.create(defaults_df),
    )
    if store.rule_violations.exists():
        return
    accounts = store.accounts.read()
    report = quality.union_with_table_name(
        user_accounts=quality.account_violations(
            accounts, store.profile_of(store.accounts)
        ),
        user_transactions=quality.constraint_report(
            store.transactions.read(),
            key="id",
            not_null=["id"],
            accounts=accounts,
            profile=store.profile_of(store.transactions),
        ),
    )
    for violation in (
        store.rule_violations.replace(report).filter(col("violations") > 0).collect()
    ):
        logger.warning("%s.%s breaks its %s rule in %d rows", *violation)


def append_synthetic_transactions(
    store: Store,
    accounts: DataFrame,
    rows: int = FILL_ROWS,
    seed: int = 42,
    label: str = "",
) -> DataFrame:
    """Atomically append synthetic transactions for the first account and return them.

    Each call adds new rows. With a ``label``, the call is idempotent: repeating it returns the rows
    written by the first call.
    """
    first_user_id = accounts.agg(F.min("id")).first()[0]
    first_id = get_max_id(store.transactions.read()) + 1
    synthetic_df = generate_transactions(
        store.spark, rows, seed=seed, first_id=first_id, first_user=first_user_id
    )
    flagged_df = synthetic_df.withColumn("is_local", lit(True))
    return store.transactions.append(flagged_df, label).select(synthetic_df.columns)


def merge_feed(store: Store, feed: DataFrame, keep_local: bool = False) -> DataFrame:
    """Upsert feed rows by id and return those that were ``inserted`` or ``updated``.

    Only the feed's id range is read and only changed rows are written, so the cost scales with the
    feed rather than the table.

    Loaded and synthetic rows get their ids from the store, so the source may later assign the same
    id to another transaction. Both conflicting rows are recorded in ``id_clashes``. The feed row
    then overwrites the stored row, unless ``keep_local`` is set.
    """
    columns = schemas.TRANSACTIONS.names
    existing_df = filter_by_key_range(store.transactions.read(audit=True), feed).select(
        "id", struct(*columns).alias("stored"), "line_id", "batch_id", "is_local"
    )
    is_new = col("stored").isNull()
    is_conflict = col("is_local").eqNullSafe(True)
    row_count = feed.count() + existing_df.count()
    diff_df = (
        repartition_if_large(feed.select(columns), row_count, "id")
        .distinct()
        .join(repartition_if_large(existing_df, row_count, "id"), "id", "left")
        .withColumn("delivered", struct(*columns))
        .filter(~col("stored").eqNullSafe(col("delivered")))
        .withColumn("change_type", when(is_new, "inserted").otherwise("updated"))
    )
    with cached(diff_df) as changes:
        if conflict_count := changes.filter(is_conflict).count():
            store.id_clashes.append_unseen(changes.filter(is_conflict))
            logger.warning(
                "%d delivered ids were already given out here", conflict_count
            )
        accepted_df = (changes.filter(~is_conflict) if keep_local else changes).drop(
            "is_local"
        )
        written_df = store.transactions.apply(
            accepted_df, when(is_new, INSERT).otherwise(UPSERT)
        )
    return written_df.select(*columns, "change_type")
