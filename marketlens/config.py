"""Default parameters, cache keys and user-facing messages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# Clock used when a caller gives no `as_of`: the end of the landed data span.
DEFAULT_AS_OF = datetime(2026, 12, 1, 0, 0, 0, tzinfo=UTC)
# Time stamped on stage rows whose poller left `ingestion_time` empty; after all polls.
DEFAULT_LOAD_TIME = datetime(2026, 12, 3, 0, 0, 0, tzinfo=UTC)
# The warehouse load looks back this far on ingestion time.
DEFAULT_LOOKBACK = timedelta(minutes=10)
# Price series and comparisons default to this range ending at `date_to`.
DEFAULT_SERIES_SPAN = timedelta(days=7)
# Number of movers kept per scope, and of stocks picked from the universe.
DEFAULT_TOP_N = 10
# Start of the landed span; the incremental replay starts its runs here.
SPAN_START = datetime(2026, 6, 1, 0, 0, 0, tzinfo=UTC)

ASSET_TYPES = ("crypto", "stock")
MOVER_SCOPES = ("crypto", "stock", "all")

# Keys under which the served results are stored, as the dashboard API reads them.
LATEST_BATCH_KEYS = {
    "crypto": "asset:latest_batch:crypto",
    "stock": "asset:latest_batch:stock",
}
TOP_MOVERS_KEYS = {
    "crypto": "asset:top_movers:crypto",
    "stock": "asset:top_movers:stock",
    "all": "asset:top_movers:all",
}
SERVED_KEYS = (
    LATEST_BATCH_KEYS["crypto"],
    LATEST_BATCH_KEYS["stock"],
    TOP_MOVERS_KEYS["crypto"],
    TOP_MOVERS_KEYS["stock"],
    TOP_MOVERS_KEYS["all"],
)

# User-facing error messages shown when a stored result is unusable.
RETRY_HINT = " Please wait a few minutes and refresh the dashboard."
ERROR_MESSAGES = {
    LATEST_BATCH_KEYS["crypto"]: "Error loading crypto data from cache." + RETRY_HINT,
    LATEST_BATCH_KEYS["stock"]: "Error loading stocks data from cache." + RETRY_HINT,
    TOP_MOVERS_KEYS["crypto"]: "Error loading crypto top movers from cache." + RETRY_HINT,
    TOP_MOVERS_KEYS["stock"]: "Error loading stock top movers from cache." + RETRY_HINT,
    TOP_MOVERS_KEYS["all"]: "Error loading all top movers from cache." + RETRY_HINT,
}

# A side is broadcast only when it has at most this many rows; larger sides shuffle.
BROADCAST_MAX_ROWS = 500_000
