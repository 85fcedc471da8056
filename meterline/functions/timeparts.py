"""Time parts and rounding as the reports define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first; index = day_of_week_num.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 of a wall-clock time, as a 64-bit integer."""
    return F.hour(ts).cast("long")


def day_of_week_num(ts: Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("long")


def day_name(day_num: Column) -> Column:
    """English weekday name for a Sunday-0 day number; null outside 0..6."""
    expr = None
    for i, name in enumerate(DAY_NAMES):
        expr = F.when(day_num == i, F.lit(name)) if expr is None else expr.when(day_num == i, F.lit(name))
    return expr


def week_start(ts: Column, first_day: int = 0) -> Column:
    """The date on which the week holding ``ts`` starts; ``first_day`` is 0 for Sunday."""
    back = (F.dayofweek(ts) - 1 - F.lit(first_day) + 7) % 7
    return F.date_sub(F.to_date(ts), back.cast("int"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Scale, round half to even, scale back: the floating-point rounding pandas and NumPy use."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def midnight(date_col: Column) -> Column:
    """A date as the wall-clock timestamp of its midnight."""
    return date_col.cast("timestamp_ntz")
