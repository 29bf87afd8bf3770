"""Column expressions shared by the models and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that take an order out of revenue reporting ("live" orders are the rest).
DEAD_STATUSES = ("canceled", "unavailable")
DELIVERED = "delivered"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: str | Column) -> Column:
    """Round a double half away from zero to 2 decimals, by its shortest decimal form: 1.005 gives 1.01."""
    return F.round(col(x), 2)


def round6(x: str | Column) -> Column:
    """Round a ratio to 6 decimals so that summation order cannot show."""
    return F.round(col(x), 6)


def to_double(x: str | Column) -> Column:
    return col(x).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(to_double(num), to_double(den))


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * to_double(num), to_double(den))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """A mean from an exact total and a count, divided once in double."""
    return ratio(total, count)


def is_live(status: str | Column = "order_status") -> Column:
    """True for orders that count as revenue: not cancelled or unavailable.

    A NULL status gives NULL, which a filter treats as not live.
    """
    return ~col(status).isin(*DEAD_STATUSES)


def is_delivered(status: str | Column = "order_status") -> Column:
    return F.coalesce(col(status) == F.lit(DELIVERED), F.lit(False))


def date_anomaly(purchased: str | Column, approved: str | Column,
                 delivered: str | Column) -> Column:
    """True when the dates are in an impossible order; never NULL.

    Delivered before purchase, approved before purchase, or delivered before
    approval. A comparison with a NULL side does not count.
    """
    p, a, d = col(purchased), col(approved), col(delivered)
    return F.coalesce((d < p) | (a < p) | (d < a), F.lit(False))


def late_delivery(delivered: str | Column, estimated: str | Column) -> Column:
    """NULL when not delivered; true when delivered strictly after the estimate.

    Full timestamps are compared, so noon on a midnight estimate is late. A
    delivered order without an estimate is not late.
    """
    d, e = col(delivered), col(estimated)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(d > e, F.lit(False)))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def purchase_period(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start 00:00 <= ts < (end + 1 day) 00:00``: the whole end day counts.

    The bounds are zone-less timestamp literals compared with the bare column,
    so the predicate reaches the Parquet scan.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    c = col(ts)
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock time of ``value``.

    Built from ISO text, so neither the Python process's time zone nor the
    session's can shift it.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def sum_money(c: str | Column) -> Column:
    """Sum of an exact money column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a BIGINT (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def bigint(c: str | Column) -> Column:
    return col(c).cast("bigint")
