"""Update the accounts table: import new accounts and apply password resets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from stakewatch.functions.columns import all_not_null
from stakewatch.jobs.store import Store
from stakewatch.operators.accounts import latest_resets, reset_problem
from stakewatch.operators.conform import LOADED, validate_account_lines
from stakewatch.partitioning.joins import skew_safe_join, get_new_rows
from stakewatch.schemas import ACCOUNTS, ID, RAW_ACCOUNTS, TEXT, TIME, schema
from stakewatch.sources.scratch import materialize
from stakewatch.sources.table import Table

_QUARANTINED_ACCOUNT_SCHEMA = schema(RAW_ACCOUNTS, status=TEXT)
_REJECTED_RESET_SCHEMA = schema(
    reset_id=ID, username=TEXT, requested_at=TIME, reason=TEXT
)


class AccountLoader:
    """Loads raw accounts that meet the table's constraints and writes the rest to ``quarantine``."""

    def __init__(self, store: Store):
        self.accounts = store.accounts
        self.quarantine = Table(
            store.spark,
            f"{store.path}/quarantined_accounts",
            _QUARANTINED_ACCOUNT_SCHEMA,
        )

    def load(self, raw_df: DataFrame) -> None:
        """Validate unprocessed lines, then load or quarantine each one."""
        new_df = get_new_rows(raw_df, self.outcomes(), "line_id")
        validated_df = materialize(validate_account_lines(new_df, self.accounts.read()))
        # Quarantine first, so a retry can't misreport a duplicate id as one that is already taken.
        self.quarantine.append(validated_df.filter(col("status") != LOADED))
        self.accounts.append(validated_df.filter(col("status") == LOADED))

    def outcomes(self) -> DataFrame:
        """Return every processed line with its ``status``, excluding the password hash."""
        columns = ["line_id", "id", "username", "role"]
        loaded_df = self.accounts.read(audit=True).filter(all_not_null("line_id"))
        quarantined_df = self.quarantine.read().select(*columns, "status")
        return quarantined_df.union(loaded_df.select(*columns, lit(LOADED)))


class PasswordResetLoader:
    """Applies password resets to all accounts with a matching username. Hashes are opaque."""

    def __init__(self, store: Store):
        self.accounts = store.accounts
        self.unusable = Table(
            store.spark, f"{store.path}/unusable_resets", _REJECTED_RESET_SCHEMA
        )

    def apply(self, resets_df: DataFrame) -> None:
        """Upsert each account's latest valid hash and record invalid requests in ``unusable``.

        Each account stores its last applied request, so replaying that or an older one is a no-op.
        """
        rejected_df = resets_df.withColumn("reason", reset_problem()).filter(
            all_not_null("reason")
        )
        self.unusable.append_unseen(rejected_df, "reset_id")
        accounts_df = self.accounts.read(audit=True)
        matched_df = skew_safe_join(accounts_df, latest_resets(resets_df), ["username"])
        last_applied = struct("requested_at", "reset_id")
        is_newer = struct("winner.requested_at", "winner.reset_id") > last_applied
        updates_df = matched_df.filter(is_newer).select(
            "id", "username", "role", "line_id", "winner.*"
        )
        self.accounts.upsert(updates_df)

    def stored_hashes(self) -> DataFrame:
        """Return the stored accounts with the ``reset_id``, if any, that set each hash."""
        return self.accounts.read(audit=True).select(*ACCOUNTS.names, "reset_id")
