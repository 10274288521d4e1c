"""Null-aware numeric column expressions shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, on the binary value.

    Scales by 10**places and applies ``rint`` so that results agree with
    NumPy-style array rounding (``np.round``) rather than decimal-string rounding.
    """
    scale = float(10 ** places)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Bound a value to [lo, hi]; a null stays null (``least``/``greatest`` would drop it)."""
    x = col_(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def ln1p(c: Column | str) -> Column:
    """ln(1 + x) as double; null for null input or x <= -1."""
    return F.ln(F.lit(1.0) + col_(c).cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def nan_to_null(c: Column | str) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def zero_if_null(c: Column | str) -> Column:
    """Null or NaN -> 0, keeping the column type."""
    x = col_(c)
    return F.coalesce(F.nanvl(x, F.lit(0)), F.lit(0)).cast("double")


def pearson_r(a: Column | str, b: Column | str) -> Column:
    """Pairwise-complete Pearson r as an aggregate; null when a side is constant or n < 2.

    Built from population moments over the rows where both values are present;
    a side is constant when its minimum equals its maximum (exact, unlike a
    deviation that floating-point noise can leave slightly above zero).
    """
    x, y = col_(a).cast("double"), col_(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xp, yp = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_pop(xp, yp), F.stddev_pop(xp) * F.stddev_pop(yp))
    varying = (F.min(xp) < F.max(xp)) & (F.min(yp) < F.max(yp))
    return F.when((F.count(xp) >= 2) & varying, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def utc_date(ts: str | Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
