"""Calendar arithmetic on dates and reporting periods, which are pairs of ``anio`` (year) and ``mes`` (month)."""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Period(NamedTuple):
    """A reporting month."""

    anio: int
    mes: int

    @classmethod
    def of(cls, date: datetime.date) -> Period:
        return cls(date.year, date.month)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a ``yyyy-MM`` string such as ``2026-04``."""
        return cls.of(datetime.date.fromisoformat(f"{text}-01"))

    @property
    def previous(self) -> Period:
        return (
            Period(self.anio, self.mes - 1)
            if self.mes > 1
            else Period(self.anio - 1, 12)
        )


def get_distinct_periods(df: DataFrame) -> list[Period]:
    """Collect the distinct periods in ``df``, which is assumed to contain only valid months."""
    return [Period(*row) for row in df.select(*Period._fields).distinct().collect()]


def full_months_between(end: str, start: str) -> str:
    """Build SQL for the full months from ``start`` to ``end``, rounded down. Month end to month end counts as full."""
    calendar_months = (
        f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"
    )
    both_month_ends = f"{end} = last_day({end}) AND {start} = last_day({start})"
    return f"bigint({calendar_months} - int(day({end}) < day({start}) AND NOT ({both_month_ends})))"


def in_period(period: Period) -> Column:
    """Return a null-safe predicate that is true for rows in ``period`` and false otherwise."""
    return F.col("anio").eqNullSafe(period.anio) & F.col("mes").eqNullSafe(period.mes)


def in_periods(periods: Iterable[Period]) -> Column:
    """Return a predicate for rows in any of ``periods``, ignoring periods with a null year or month.

    Supports partition pruning in a zone and row group skipping in an unpartitioned table.
    """
    months_by_year = defaultdict(list)
    for year, month in periods:
        if year is not None and month is not None:
            months_by_year[year].append(f"{month:d}")
    predicates = [
        f"(anio = {year:d} AND mes IN ({', '.join(months)}))"
        for year, months in months_by_year.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def up_to_period(period: Period) -> Column:
    """Return a predicate for rows up to and including ``period``."""
    return (F.col("anio") < period.anio) | (
        (F.col("anio") == period.anio) & (F.col("mes") <= period.mes)
    )


def is_calendar_period() -> Column:
    """Check whether the period is a valid calendar month."""
    return F.col("anio").isNotNull() & F.col("mes").between(1, 12)


def month_number() -> Column:
    """Convert the period to a sequential month index, so December and the next January differ by one."""
    return F.col("anio").cast("bigint") * 12 + F.col("mes") - 1


def period_columns(month_index: Column) -> list[Column]:
    """Convert a :func:`month_number` back to ``anio`` and ``mes`` columns."""
    month_offset = F.pmod(month_index, F.lit(12))
    return [
        ((month_index - month_offset) / 12).cast("int").alias("anio"),
        (month_offset + 1).cast("int").alias("mes"),
    ]


def is_reportable_period() -> Column:
    """Check whether the period is a month that a correction may restate. Never returns null."""
    return F.coalesce(
        F.col("anio").between(1900, 9999) & F.col("mes").between(1, 12), F.lit(False)
    )


def period_end() -> Column:
    """Return the last day of the row's period, or null if that period is not reportable."""
    return F.when(
        is_reportable_period(), F.last_day(F.make_date("anio", "mes", F.lit(1)))
    )
