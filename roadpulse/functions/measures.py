"""Column expressions over the measured values of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.util import as_column

# Occupancy rule of the sensors: percent = vehicle count times 1.5, with the
# fraction dropped, capped at 100.
OCCUPANCY_FACTOR = 1.5
OCCUPANCY_CAP = 100


def estimated_occupancy(
    vehicle_count: Column | str,
    factor: float = OCCUPANCY_FACTOR,
    cap: int = OCCUPANCY_CAP,
) -> Column:
    """``min(cap, trunc(count * factor))`` as int; null for a null count.

    Truncation is toward zero.  ``least`` skips nulls, so the null guard keeps a
    missing count from turning into the cap.
    """
    n = as_column(vehicle_count)
    scaled = (n * F.lit(float(factor))).try_cast("long")
    return F.when(n.isNotNull(), F.least(F.lit(int(cap)).cast("long"), scaled).try_cast("int"))


def rounded_speed(speed: Column | str, scale: int = 2) -> Column:
    """Speed rounded to ``scale`` decimals, an exact tie going to the even digit."""
    return F.bround(as_column(speed), scale)


def exact_speed(speed: Column | str) -> Column:
    """A speed as a decimal with six fraction digits.

    Decimals add up exactly, so means do not depend on the order in which
    partitions are added, and reruns and other engines give the same result.
    NaN and infinite values have no decimal: they give null and are skipped like
    missing speeds.
    """
    return as_column(speed).try_cast("decimal(18,6)")


def speed_mean(speed_sum: Column, speeds: Column) -> Column:
    """Mean speed from an exact sum and the number of known speeds."""
    return F.try_divide(speed_sum.cast("double"), speeds)
