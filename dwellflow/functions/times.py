"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc`` and ``unix_micros`` convert through the session time zone and shift timestamps around
daylight-saving transitions, so these helpers use interval arithmetic instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MINUTE, HOUR, DAY = 60, 3_600, 86_400


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime | str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return expr(f"CAST(CAST({end} - {start} AS decimal(20, 6)) AS double)")


def _period_index_sql(column: str, period_seconds: int) -> str:
    # Measuring from midnight of the same day keeps the division exact for timestamps before 1970 too.
    day = f"CAST({column} AS date)"
    epoch_seconds = f"unix_date({day}) * {DAY}L + CAST({column} - CAST({day} AS timestamp_ntz) AS bigint)"
    return f"floor(({epoch_seconds}) / {period_seconds})"


def period_index(column: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return expr(_period_index_sql(column, period_seconds))


def period_start(column: str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its minute, hour or other fixed-length period."""
    return expr(
        f"{EPOCH} + INTERVAL '{period_seconds}' SECOND * {_period_index_sql(column, period_seconds)}"
    )


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def ntz_to_instant(column: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, the type required by watermarks and Kafka."""
    return expr(f"timestamp_seconds(CAST({column} - {EPOCH} AS decimal(20, 6)))")


def instant_to_ntz(column: str) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to a UTC ``TIMESTAMP_NTZ``."""
    return expr(f"{EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({column})")
