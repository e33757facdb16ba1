"""Jobs that load and update the stored tables.

Tables missing from ``output_dir`` are initialized from the data directory. Existing tables are
reused, so these jobs can run in sequence against the same store.
"""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.jobs import compaction
from stakewatch.jobs import store as store_jobs
from stakewatch.jobs.account_loads import AccountLoader, PasswordResetLoader
from stakewatch.jobs.feed_store import FeedStore
from stakewatch.jobs.load_run import run_loads
from stakewatch.jobs.spike_table import SpikeTable
from stakewatch.jobs.store import Store
from stakewatch.jobs.transaction_loads import BatchLoader, LineLoader
from stakewatch.jobs.user_stats import UserStats
from stakewatch.operators import conform
from stakewatch.plans.behaviour import JUDGED_ROWS_SQL, JUDGED_TRANSACTIONS_SQL
from stakewatch.plans.quality import TYPED_LINES_SQL, UNKNOWN_USER_SQL
from stakewatch.rules import FILL_ROWS
from stakewatch.schemas import TRANSACTIONS
from stakewatch.sources.inputs import (
    read_accounts,
    read_feed,
    read_input,
    read_transactions,
)
from stakewatch.sources.scratch import materialize, output_path

# Reusable subqueries: feed rows not yet stored, and their union with the stored table.
NEW_FEED_ROWS_SQL = """
SELECT DISTINCT id, user_id, amount, transaction_date, is_fraud
FROM transaction_feed ANTI JOIN user_transactions USING (id)
"""
APPEND_ROWS_SQL = f"SELECT * FROM user_transactions UNION ALL {NEW_FEED_ROWS_SQL}"


def _store_with_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_path(spark, output_dir))
    store.transactions.create(read_transactions(spark, data_dir))
    return store


def _store_with_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_path(spark, output_dir))
    store.accounts.create(read_accounts(spark, data_dir))
    return store


def _current_accounts(store: Store, data_dir: str) -> DataFrame:
    return read_accounts(
        store.spark, store.path if store.accounts.exists() else data_dir
    )


def init_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and populate the account and transaction tables on first run, and profile them.

    Initialization runs twice to simulate a restart. It is idempotent, so the second run is a no-op.
    """
    store = Store(spark, output_path(spark, output_dir))
    accounts = read_accounts(spark, data_dir)
    transactions = read_transactions(spark, data_dir)
    store_jobs.init_store(store, accounts, transactions)
    store_jobs.init_store(store, accounts, transactions)
    return store.profile()


INIT_STORE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           coalesce(max(id), 0) + 1 AS next_id
    FROM {table}
    """
    for table, columns in {
        "user_accounts": ("id", "username", "password_hash", "role"),
        "user_transactions": (
            "id",
            "user_id",
            "amount",
            "transaction_date",
            "is_fraud",
        ),
    }.items()
    for column in columns
)


def bulk_fill_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = FILL_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Append synthetic, rule-labelled transactions (100000 by default) for the first account."""
    store = _store_with_transactions(spark, data_dir, output_dir)
    return store_jobs.append_synthetic_transactions(
        store, _current_accounts(store, data_dir), rows, seed
    )


def append_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed rows with new ids to the stored transactions, leaving existing rows unchanged."""
    table = _store_with_transactions(spark, data_dir, output_dir).transactions
    table.append_unseen(conform.conform_table(read_feed(spark, data_dir), TRANSACTIONS))
    return table.read()


def merge_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored transactions and return each row with its change type."""
    store = _store_with_transactions(spark, data_dir, output_dir)
    store_jobs.merge_feed(store, read_feed(spark, data_dir))
    merged = store.transactions.read(audit=True).select(
        *TRANSACTIONS.names, "change_type"
    )
    return merged.fillna({"change_type": "unchanged"})


MERGE_FEED_SQL = """
SELECT DISTINCT f.* EXCLUDE (committed_at),
       CASE WHEN t.id IS NULL THEN 'inserted'
            WHEN (f.user_id, f.amount, f.transaction_date, f.is_fraud) IS DISTINCT FROM
                 (t.user_id, t.amount, t.transaction_date, t.is_fraud) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM transaction_feed f
LEFT JOIN user_transactions t ON t.id = f.id
UNION ALL
SELECT *, 'unchanged' FROM user_transactions ANTI JOIN transaction_feed USING (id)
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to all distinct raw lines, starting after the maximum stored id."""
    line_ids = (
        read_input(spark, data_dir, "incoming_transactions")
        .select("line_id")
        .distinct()
    )
    start_id = conform.get_max_id(read_transactions(spark, data_dir)) + 1
    return conform.assign_ids(materialize(line_ids), ["line_id"], start_id)


ASSIGN_IDS_SQL = """
SELECT line_id,
       (SELECT coalesce(max(id), 0) FROM user_transactions) + rank() OVER (ORDER BY line_id) AS id
FROM incoming_transactions
GROUP BY line_id
"""


def load_transactions_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines, load the valid ones and quarantine the rest with a reason."""
    store = Store(spark, output_path(spark, output_dir))
    loader = LineLoader(store)
    raw_lines = read_input(spark, data_dir, "incoming_transactions")
    loader.load(raw_lines, _current_accounts(store, data_dir))
    return loader.outcomes()


LOAD_TRANSACTIONS_WITH_QUARANTINE_SQL = f"""
SELECT line_id, batch_id, user_id, typed_amount AS amount, typed_date AS transaction_date,
       typed_label AS is_fraud,
       CASE WHEN l.amount IS NOT NULL AND typed_amount IS NULL THEN 'bad_amount'
            WHEN l.transaction_date IS NOT NULL AND typed_date IS NULL THEN 'bad_date'
            WHEN l.is_fraud IS NOT NULL AND typed_label IS NULL THEN 'bad_label'
            WHEN {UNKNOWN_USER_SQL} THEN 'unknown_user'
            ELSE 'loaded' END AS status
FROM ({TYPED_LINES_SQL}) l
"""


def load_transaction_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert raw batches, enforcing table constraints; one invalid line rejects its whole batch."""
    store = _store_with_transactions(spark, data_dir, output_dir)
    loader = BatchLoader(store)
    raw_lines = read_input(spark, data_dir, "incoming_transactions")
    loader.load(raw_lines, _current_accounts(store, data_dir))
    return loader.loaded()


LOAD_TRANSACTION_BATCHES_SQL = f"""
WITH sound AS (
    SELECT * FROM ({LOAD_TRANSACTIONS_WITH_QUARANTINE_SQL})
    QUALIFY bool_and(status = 'loaded') OVER (PARTITION BY batch_id)
)
SELECT line_id, batch_id,
       (SELECT coalesce(max(id), 0) FROM user_transactions) + rank() OVER (ORDER BY line_id) AS id,
       user_id, amount, transaction_date, is_fraud
FROM sound
"""


def load_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert raw accounts that satisfy the table constraints and quarantine the rest."""
    loader = AccountLoader(_store_with_accounts(spark, data_dir, output_dir))
    loader.load(read_input(spark, data_dir, "incoming_accounts"))
    return loader.outcomes()


LOAD_ACCOUNTS_SQL = """
WITH checked AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN username IS NULL THEN 'null_username'
                   WHEN length(username) > 50 THEN 'long_username'
                   WHEN password_hash IS NULL THEN 'null_hash'
                   WHEN length(password_hash) > 100 THEN 'long_hash'
                   WHEN length(role) > 20 THEN 'long_role'
                   WHEN id IN (SELECT id FROM user_accounts) THEN 'id_taken' END AS problem
    FROM incoming_accounts
)
SELECT line_id, id, username, CASE role WHEN 'DEFAULT' THEN 'user' ELSE role END AS role,
       coalesce(problem, CASE WHEN line_id > min(line_id) OVER (PARTITION BY id, problem)
                              THEN 'id_repeated' ELSE 'loaded' END) AS status
FROM checked
"""


def apply_password_resets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored password hashes by username, and read them back."""
    loader = PasswordResetLoader(_store_with_accounts(spark, data_dir, output_dir))
    loader.apply(read_input(spark, data_dir, "password_resets"))
    return loader.stored_hashes()


APPLY_PASSWORD_RESETS_SQL = """
SELECT id, a.username, coalesce(r.password_hash, a.password_hash) AS password_hash, role, reset_id
FROM user_accounts a
LEFT JOIN password_resets r ON r.username = a.username AND length(r.password_hash) <= 100
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, reset_id DESC) = 1
"""


def full_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load accounts, resets, the feed and raw batches in one run, and reconcile row counts."""
    return run_loads(Store(spark, output_path(spark, output_dir)), data_dir)


def release_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw accounts and release quarantined transactions whose account now exists.

    Shares its tables with ``stream_ingest_transactions``, so the two must not run concurrently.
    """
    store = _store_with_accounts(spark, data_dir, output_dir)
    feed_store = FeedStore(spark, f"{store.path}/stream_ingest_transactions")
    feed_store.admit(read_feed(spark, data_dir), store.accounts.read())
    AccountLoader(store).load(read_input(spark, data_dir, "incoming_accounts"))
    feed_store.release(store.accounts.read())
    return feed_store.ever_held()


RELEASE_QUARANTINE_SQL = f"""
SELECT DISTINCT *,
       CASE WHEN user_id IN (SELECT id FROM ({LOAD_ACCOUNTS_SQL}) WHERE status = 'loaded')
            THEN 'released' ELSE 'held' END AS status
FROM transaction_feed
WHERE {UNKNOWN_USER_SQL}
"""


def compact_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed by week, compact the table and report which directories can be deleted."""
    table = _store_with_transactions(spark, data_dir, output_dir).transactions
    compaction.upsert_by_week(table, read_feed(spark, data_dir))
    compaction.compact_if_needed(table)
    return compaction.get_write_log(table)


def incremental_spike_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored spike table from the feed and return the changes."""
    spike_table = SpikeTable(spark, f"{output_path(spark, output_dir)}/spikes")
    spike_table.start(read_transactions(spark, data_dir))
    return spike_table.add(read_feed(spark, data_dir))


INCREMENTAL_SPIKE_UPDATE_SQL = f"""
SELECT n.id, n.user_id, n.amount, n.transaction_date, n.avg_last_3,
       CASE WHEN n.is_spike AND o.is_spike IS NOT TRUE THEN 'added'
            WHEN o.is_spike AND NOT n.is_spike THEN 'removed'
            WHEN o.is_spike AND o.avg_last_3 <> n.avg_last_3 THEN 'revised' END AS change_type
FROM ({JUDGED_ROWS_SQL.format(rows=f"({APPEND_ROWS_SQL})")}) n
LEFT JOIN ({JUDGED_TRANSACTIONS_SQL}) o ON o.id = n.id
WHERE change_type IS NOT NULL
"""


def incremental_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-user counts, means and volatility from new days in the feed."""
    history = read_transactions(spark, data_dir)
    stats = UserStats(spark, f"{output_path(spark, output_dir)}/user_stats")
    stats.start(history)
    stats.add(history, read_feed(spark, data_dir))
    return stats.current()


INCREMENTAL_USER_STATS_SQL = f"""
SELECT user_id, count(*) AS row_count,
       count(*) FILTER (id NOT IN (SELECT id FROM user_transactions)) AS added_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       avg(amount) AS avg_amount, stddev_samp(amount) AS std
FROM ({APPEND_ROWS_SQL})
GROUP BY user_id
"""
