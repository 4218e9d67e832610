"""Calendar helpers: date parts and month buckets for report columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def date_parts(col: Column | str, prefix: str, parts=("year", "quarter", "month")) -> list[Column]:
    """``<prefix>_year``, ``<prefix>_quarter``, ``<prefix>_month`` of a date/time."""
    c = F.col(col) if isinstance(col, str) else col
    fns = {"year": F.year, "quarter": F.quarter, "month": F.month, "day": F.dayofmonth}
    return [fns[p](c).alias(f"{prefix}_{p}") for p in parts]


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First-of-month ``d`` moved by ``n`` months."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def month_label(d: dt.date) -> str:
    """English month-year label, for example ``Jul_2023``."""
    return f"{MONTH_ABBR[d.month - 1]}_{d.year}"


def calendar_month_bins(as_of: dt.date, months: int = 12) -> list[tuple[str, dt.date, dt.date]]:
    """The ``months`` whole calendar months before the month of ``as_of``.

    Returns ``(label, start, end)`` oldest first, ``end`` exclusive; the label
    names the month the bin covers.
    """
    this_month = first_of_month(as_of)
    bins = []
    for back in range(months, 0, -1):
        start = add_months(this_month, -back)
        bins.append((month_label(start), start, add_months(start, 1)))
    return bins


def stepped30_month_bins(as_of: dt.date, months: int = 12) -> list[tuple[str, dt.date, dt.date]]:
    """Month bins built in 30-day steps back from ``as_of``.

    Bin ``i`` runs from the first day of the month of ``as_of - 30(i+1)`` days
    to the first day of the month of ``as_of - 30i`` days and is labelled with
    the month of its end point.  Steps of 30 days can skip or repeat a month,
    so some bins are empty or two months wide and labels can repeat; see
    :func:`unique_names` for turning them into column names.
    """
    bins = []
    for i in range(months):
        hi = as_of - dt.timedelta(days=30 * i)
        lo = as_of - dt.timedelta(days=30 * (i + 1))
        bins.append((month_label(hi), first_of_month(lo), first_of_month(hi)))
    return bins


def unique_names(names: list[str]) -> list[str]:
    """Suffix repeated names with ``_2``, ``_3`` ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        seen[name] = seen.get(name, 0) + 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out
