"""Run all loads into a store as one restartable job, with an audit ledger of every input row."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stakewatch.functions.columns import all_not_null
from stakewatch.jobs.account_loads import AccountLoader, PasswordResetLoader
from stakewatch.jobs.store import Store, merge_feed
from stakewatch.jobs.transaction_loads import BatchLoader
from stakewatch.operators.conform import LOADED
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.partitioning.sizing import repartition_if_large
from stakewatch.session import run_concurrently
from stakewatch.sources.inputs import read_input
from stakewatch.sources.table import publish


def _build_ledger_entries(
    table_name: str,
    input_df: DataFrame,
    stored_count: int,
    *outcome_dfs: DataFrame,
    otherwise: str,
) -> DataFrame:
    """Build the ledger entries for one input table, keyed by its first column.

    Each of ``outcome_dfs`` maps unique keys to an outcome, and the first match takes precedence.
    Partitions are sized for the input plus the ``stored_count`` rows of its target table.
    """
    row_count = input_df.count() + stored_count

    def partition_by_key(df: DataFrame, *value_columns: str) -> DataFrame:
        return repartition_if_large(
            df.toDF("input_id", *value_columns), row_count, "input_id"
        )

    grouped_keys = partition_by_key(input_df.select(input_df.columns[0])).groupBy(
        "input_id"
    )
    entries_df = grouped_keys.agg(count("*").alias("deliveries"))
    outcome_columns = [f"outcome_{i}" for i in range(len(outcome_dfs))]
    for column, outcome_df in zip(outcome_columns, outcome_dfs):
        entries_df = entries_df.join(
            partition_by_key(outcome_df, column), "input_id", "left"
        )
    outcome = coalesce(*outcome_columns, lit(otherwise)).alias("outcome")
    return entries_df.select(
        lit(table_name).alias("input_table"), "input_id", "deliveries", outcome
    )


def _build_ledger(store: Store, data_dir: str) -> DataFrame:
    """Determine each input row's load outcome using only the contents of the store."""
    read_source = partial(read_input, store.spark, data_dir)
    accounts_df = store.accounts.read(audit=True)
    transactions_df = store.transactions.read(audit=True)
    account_count = accounts_df.count()
    transaction_count = transactions_df.count()
    upstream_df = transactions_df.filter(col("is_local").isNull())
    unmatched_resets_df = skew_safe_join(
        read_source("password_resets"),
        accounts_df.select("username").distinct(),
        ["username"],
        "left_anti",
        row_id="reset_id",
    )

    def label_keys(df: DataFrame, key: str, outcome: Column | str) -> DataFrame:
        return df.filter(all_not_null(key)).select(key, lit(outcome))

    def build_entries(
        table_name: str,
        stored_count: int,
        *outcome_dfs: DataFrame,
        otherwise: str = "missing",
    ) -> DataFrame:
        return _build_ledger_entries(
            table_name,
            read_source(table_name),
            stored_count,
            *outcome_dfs,
            otherwise=otherwise,
        )

    ledger_dfs = [
        build_entries(
            "user_accounts", account_count, label_keys(accounts_df, "id", "stored")
        ),
        build_entries(
            "user_transactions",
            transaction_count,
            label_keys(upstream_df, "id", "stored"),
        ),
        build_entries(
            "incoming_accounts",
            account_count,
            AccountLoader(store).outcomes().select("line_id", "status"),
        ),
        build_entries(
            "password_resets",
            account_count,
            label_keys(accounts_df, "reset_id", "applied").distinct(),
            PasswordResetLoader(store).unusable.read().select("reset_id", "reason"),
            label_keys(unmatched_resets_df, "reset_id", "unknown_name").distinct(),
            otherwise="superseded",
        ),
        build_entries(
            "transaction_feed",
            transaction_count,
            label_keys(upstream_df, "id", coalesce("change_type", lit("unchanged"))),
            label_keys(store.id_clashes.read(), "id", "id_clash"),
        ),
        build_entries(
            "incoming_transactions",
            transaction_count,
            label_keys(transactions_df, "line_id", LOADED),
            otherwise="batch_rejected",
        ),
    ]
    return reduce(DataFrame.union, ledger_dfs)


def run_loads(store: Store, data_dir: str) -> DataFrame:
    """Load all inputs in the data directory, publish the ``ledger`` and return its totals.

    Accounts are loaded before the resets and raw lines that reference them. The feed is loaded
    before the raw batches, so their generated ids follow the feed's. If a later feed row collides
    with a generated id, it goes to ``id_clashes`` and the stored transaction is kept. Every step
    skips completed work, so an interrupted run can be resumed by rerunning it.

    The totals have one row per input table and outcome. ``row_count`` includes duplicate
    deliveries, so it sums to the input table's row count.
    """
    read_source = partial(read_input, store.spark, data_dir)

    def load_accounts() -> None:
        store.accounts.create(read_source("user_accounts"))
        AccountLoader(store).load(read_source("incoming_accounts"))
        PasswordResetLoader(store).apply(read_source("password_resets"))

    def load_feed() -> None:
        store.transactions.create(read_source("user_transactions"))
        merge_feed(store, read_source("transaction_feed"), keep_local=True)

    run_concurrently(store.spark, load_accounts, load_feed)
    BatchLoader(store).load(read_source("incoming_transactions"), store.accounts.read())
    return (
        publish(_build_ledger(store, data_dir), f"{store.path}/ledger")
        .groupBy("input_table", "outcome")
        .agg(F.sum("deliveries").alias("row_count"), count("*").alias("distinct_count"))
    )
