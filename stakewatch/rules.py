"""Business constants used as operator defaults. Amount thresholds are exclusive."""

from datetime import timedelta
from decimal import Decimal

# An anomaly lies more than this many standard deviations from the mean.
Z_THRESHOLD = 3
TOP_ANOMALIES = 50

# A spike exceeds SPIKE_FACTOR times the mean of the user's previous HISTORY_ROWS rows.
HISTORY_ROWS = 3
SPIKE_FACTOR = 5
TOP_SPIKES = 100

# Amount clustering settings. Tier names are in ascending centroid order.
CLUSTER_COUNT = 3
CLUSTER_SEED = 1
TIER_NAMES = ("small", "medium", "vip_or_suspect")

# Amount thresholds, tax rate and page size.
HIGH_VALUE = 4000
FRAUD_THRESHOLD = 4500
TAX_RATE = Decimal("0.19")
PAGE_SIZE = 25

# Row count and amount range for synthetic transactions.
FILL_ROWS = 100_000
FILL_MIN_AMOUNT = 10
FILL_MAX_AMOUNT = 5000

# An inactivity gap longer than this ends a betting session.
SESSION_GAP = timedelta(minutes=30)

# A burst is at least BURST_ROWS transactions by one user within BURST_PERIOD.
BURST_ROWS = 10
BURST_PERIOD = timedelta(minutes=5)

# Minimum consecutive failures that make a login suspicious, and the window monitored after it.
BRUTE_FORCE_MIN_FAILURES = 5
TAKEOVER_PERIOD = timedelta(hours=24)
