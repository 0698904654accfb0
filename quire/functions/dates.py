"""Date and timestamp expressions.

Jobs run with the session time zone set to UTC (see ``quire.session.prepare``),
so ``to_date`` of a timestamp is its UTC calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 9999-12-31T23:59:59.999Z, the last instant of year 9999.
MAX_EPOCH_MILLIS = 253402300799999


def strict_iso_date(col: Column) -> Column:
    """The text as a date only when it is a valid calendar date written yyyy-MM-dd."""
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )


def multi_format_date(col: Column) -> Column:
    """Search-index date rule: yyyy-MM-dd, yyyy-MM, yyyy, then epoch milliseconds."""
    as_long = F.when(col.rlike(r"^[0-9]+$"), col.try_cast("bigint"))
    return F.coalesce(
        strict_iso_date(col),
        F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(col, F.lit("-01")), "yyyy-MM-dd")),
        F.when(col.rlike(r"^[0-9]{4}$"), F.try_to_date(F.concat(col, F.lit("-01-01")), "yyyy-MM-dd")),
        F.when(as_long <= F.lit(MAX_EPOCH_MILLIS), F.to_date(F.timestamp_millis(as_long))),
    )


def naive_utc_timestamp(col: Column) -> Column:
    """Parse zone-less ISO text as a UTC timestamp; NULL when unparseable."""
    return F.try_to_timestamp(col)


def iso_naive_text(col: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ss.SSSSSS' without zone (UTC)."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
