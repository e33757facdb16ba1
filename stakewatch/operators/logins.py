"""Account lookup, brute-force detection and takeover detection for login attempts.

Usernames are matched exactly. They are heavily skewed, and one username may map to many accounts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, min_by, stack, when, zeroifnull

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import is_above, to_cents, from_cents
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.partitioning.running import running_totals
from stakewatch.partitioning.slices import IS_OVERLAP, Slices
from stakewatch.rules import BRUTE_FORCE_MIN_FAILURES, HIGH_VALUE, TAKEOVER_PERIOD
from stakewatch.schemas import MONEY_TOTAL
from stakewatch.sources.scratch import materialize

_ATTEMPT_ORDER = ("attempted_at", "attempt_id")

# Tie-breakers for equal timestamps: period start, then transactions, then period end. They also act
# as signs, so summing the signed running totals at both boundaries gives the period's total.
_OPENS, _TRANSACTION, _CLOSES = -1, 0, 1


def account_lookup(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per attempt with its match status and lowest-id matching account.

    The status is ``unknown``, ``found`` or ``ambiguous``. Accounts are aggregated to one row per
    username first, so shared usernames cause no join fan-out.
    """
    accounts_by_username = accounts.groupBy("username").agg(
        F.count("*").alias("account_count"),
        F.min("id").alias("user_id"),
        min_by("role", "id").alias("role"),
    )
    logins = attempts.select("attempt_id", "username", "attempted_at")
    joined = skew_safe_join(
        logins,
        materialize(accounts_by_username),
        ["username"],
        "left",
        row_id="attempt_id",
    )
    count = zeroifnull("account_count")
    status = (
        when(count == 0, "unknown").when(count == 1, "found").otherwise("ambiguous")
    )
    return joined.distinct().select(
        *logins.columns,
        status.alias("status"),
        count.alias("account_count"),
        "user_id",
        "role"
    )


def detect_brute_force_logins(
    attempts: DataFrame, min_failures: int = BRUTE_FORCE_MIN_FAILURES
) -> DataFrame:
    """Return successful logins that directly follow at least ``min_failures`` consecutive failures.

    Attempts with a null username or outcome are ignored. ``failed_count`` is the difference between
    a username's running failure counts at two consecutive successful logins.
    """
    partition_cols = ["username"]
    valid_attempts = materialize(
        attempts.filter(all_not_null("username", "succeeded")).distinct()
    )
    failure_flags = {"failures": (~col("succeeded")).cast("int")}
    running_counts = running_totals(
        valid_attempts, _ATTEMPT_ORDER, failure_flags, partition_cols
    )
    successes = materialize(running_counts.filter("succeeded"))
    slices = Slices.plan(successes, partition_cols, _ATTEMPT_ORDER, lookback=1)
    failed_count = col("failures") - lag("failures", default=0).over(slices.window)
    return (
        slices.with_lookback(successes)
        .withColumn("failed_count", failed_count)
        .filter(~col(IS_OVERLAP) & (col("failed_count") >= min_failures))
        .select("attempt_id", "username", "attempted_at", "failed_count")
    )


def _with_post_login_activity(
    cases: DataFrame, transactions: DataFrame, period: timedelta
) -> DataFrame:
    """Add each case's transaction metrics for the ``period`` starting at ``attempted_at``.

    Period boundaries and transactions are sorted into one timeline per account. Each metric is the
    difference between the running totals at the two boundaries, so the cost scales with cases plus
    transactions, no matter how many periods overlap.
    """
    start = col("attempted_at")
    boundaries = stack(lit(2), lit(_OPENS), start, lit(_CLOSES), start + lit(period))
    valid_txns = transactions.filter(all_not_null("user_id", "transaction_date"))
    case_txns = skew_safe_join(
        valid_txns, cases.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    timeline = cases.select(
        "*", boundaries.alias("rank", "time"), col("attempt_id").alias("id")
    )
    timeline = timeline.unionByName(
        case_txns.select(
            "id", "user_id", "amount", col("transaction_date").alias("time")
        ),
        allowMissingColumns=True,
    ).fillna({"rank": _TRANSACTION})
    metrics = {
        "row_count": col("rank") == _TRANSACTION,
        "high_value_count": is_above(HIGH_VALUE),
        "amount_count": all_not_null("amount"),
        "total_cents": to_cents(),
    }
    increments = {
        name: zeroifnull(value.cast("long")) for name, value in metrics.items()
    }
    total = when(col("amount_count") > 0, from_cents(col("total_cents"), MONEY_TOTAL))
    return (
        running_totals(
            materialize(timeline), ["time", "rank", "id"], increments, ["user_id"]
        )
        .filter(col("rank") != _TRANSACTION)
        .groupBy(cases.columns)
        .agg(*(F.sum(col("rank") * col(name)).alias(name) for name in metrics))
        .select(
            *cases.columns, "row_count", "high_value_count", total.alias("total_amount")
        )
    )


def detect_account_takeovers(
    attempts: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    min_failures: int = BRUTE_FORCE_MIN_FAILURES,
    period: timedelta = TAKEOVER_PERIOD,
) -> DataFrame:
    """Join :func:`detect_brute_force_logins` to accounts on username and add post-login activity.

    The ``period`` is inclusive at both ends. Cases with no transactions are retained.
    """
    logins = materialize(detect_brute_force_logins(attempts, min_failures))
    users = accounts.select(col("id").alias("user_id"), "username")
    cases = skew_safe_join(users, logins, ["username"], row_id="user_id")
    columns = ["attempt_id", "user_id", "attempted_at", "failed_count"]
    return _with_post_login_activity(
        materialize(cases.select(columns)), transactions, period
    )
