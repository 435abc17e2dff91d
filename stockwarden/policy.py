"""The warehouse's business parameters. Jobs use them as defaults that a caller can override."""

from datetime import date
from decimal import Decimal

# The opening tables are a snapshot as of the start of this day. Jobs never read the wall clock,
# so reruns are deterministic; pass `today` to process another date.
OPENING_DATE = date(2026, 1, 1)

# Closing date of the first period after the opening date.
FIRST_CLOSE = date(2026, 2, 1)

# A batch is near expiry when it expires in 1 to this many days.
EXPIRY_WINDOW_DAYS = 60

# A physical count may differ from the system count by this many units without raising an alert.
COUNT_TOLERANCE = 5

DEFAULT_LEAD_TIME_DAYS = 7

# Lookback window for estimating a product's current sales rate.
RECENT_SALES_DAYS = 90

# Summer products above capacity count as overstock in these months.
OFF_SEASON_MONTHS = (12, 1, 2)

# Multiplier the monthly review applies to a summer product's reorder point, by calendar month.
SEASON_FACTORS = {
    **dict.fromkeys((6, 7, 8), Decimal("1.5")),
    **dict.fromkeys((9, 10, 11), Decimal("1.2")),
    **dict.fromkeys((12, 1, 2, 3, 4, 5), Decimal("0.8")),
}
