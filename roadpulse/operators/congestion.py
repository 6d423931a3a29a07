"""When zones are congested: past spells, and a forecast for the coming hours.

Both start from one row per zone and clock hour, a two-phase aggregation over the
readings.  What follows runs over those rows alone, as many as the network has
zones and the history has hours.  Readings without a valid event time have no
hour and are left out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import functions as RF
from roadpulse.operators import means as M

# Mean occupancy, in percent, from which an hour counts as congested.
CONGESTED_PERCENT = 50.0

_SUM, _KNOWN = M.OCCUPANCY_SUMS


def hourly_occupancy(readings: DataFrame) -> DataFrame:
    """Occupancy sums per zone and clock hour."""
    hourly = readings.withColumn("event_hour", RF.event_hour("event_time"))
    return M.measure_sums(hourly, ["zone", "event_hour"], [M.OCCUPANCY])


def congestion_spells(readings: DataFrame, threshold: float = CONGESTED_PERCENT) -> DataFrame:
    """The longest unbroken runs of congested hours in each zone: start, end and peak.

    An hour is congested when its mean occupancy is at least ``threshold``.  An
    hour below it, or without a known occupancy, ends the spell; midnight does
    not.  The peak is the hour with the greatest mean, the earliest on a tie.
    """
    mean = M.mean_column(M.OCCUPANCY).alias("mean")
    hours = hourly_occupancy(readings).select("zone", "event_hour", mean).where(F.col("mean") >= threshold)
    # Hours in a row all lie equally far from their place among the zone's congested hours.
    number = F.floor(RF.utc_micros("event_hour") / 3_600_000_000)
    place = F.row_number().over(Window.partitionBy("zone").orderBy("event_hour"))
    spells = hours.where(F.col("event_hour").isNotNull()).withColumn("spell", number - place)
    peak = F.min_by("event_hour", F.struct(-F.col("mean"), "event_hour"))
    return spells.groupBy("zone", "spell").agg(
        F.min("event_hour").alias("spell_start"),
        (F.max("event_hour") + F.expr("INTERVAL 1 HOUR")).alias("spell_end"),
        peak.alias("peak_hour"), F.max("mean").alias("peak_occupancy_rate"),
    ).drop("spell")


# Days of a forecast, and how many readings' worth of trust the broader mean keeps when a
# narrower one is known: few readings say little about a zone or a weekday of their own.
FORECAST_DAYS = 7
TRUST_IN_ALL_ZONES = 2.0
TRUST_IN_ALL_DAYS = 100.0


def _narrowed(total: Column, known: Column, broader: Column, trust: float) -> Column:
    """The mean of ``known`` values, drawn towards a broader mean; that one without any."""
    return (F.coalesce(total, F.lit(0)) + trust * broader) / (F.coalesce(known, F.lit(0)) + trust)


def fit_congestion(hourly: DataFrame, before: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Learn the usual occupancy from the hours before a day.

    Returns the mean of each hour of the day in each zone, and the sums of that
    hour on each weekday.  Both have a fixed number of rows per zone.
    """
    past = hourly.where(F.to_date("event_hour") < F.lit(before)).select(
        "zone", F.hour("event_hour").alias("hour"), F.weekday("event_hour").alias("weekday"), _SUM, _KNOWN
    )
    sums = [F.sum(_SUM).alias("total"), F.sum(_KNOWN).alias("known")]
    weekdays = past.groupBy("zone", "hour", "weekday").agg(*sums)
    zones = weekdays.groupBy("zone", "hour").agg(F.sum("total").alias("total"), F.sum("known").alias("known"))
    everywhere = Window.partitionBy("hour")
    network = F.try_divide(F.sum("total").over(everywhere), F.sum("known").over(everywhere))
    usual = zones.withColumn("network", network).where(F.col("network").isNotNull()).select(
        "zone", "hour", "network", _narrowed(F.col("total"), F.col("known"), F.col("network"), TRUST_IN_ALL_ZONES).alias("usual")
    )
    return usual, weekdays


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``table``; null keys match null keys."""
    renamed = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def forecast_congestion(hours: DataFrame, usual: DataFrame, weekdays: DataFrame) -> DataFrame:
    """``hours`` (zone, event_hour, ...) with ``forecast_occupancy_rate``, from 0 to 100.

    A zone-hour takes the zone's usual occupancy at that hour, moved towards that
    of the weekday as far as there are readings to tell.  A zone never seen at
    that hour takes the network's, an hour never seen the mean of all hours.
    """
    wanted = hours.withColumn("hour", F.hour("event_hour")).withColumn("weekday", F.weekday("event_hour"))
    # One row per hour of the day, and one row in all.
    network = usual.groupBy("hour").agg(F.first("network").alias("network"))
    overall = usual.agg(F.avg("network").alias("m")).first()["m"]
    known = _look_up(wanted, usual.drop("network"), ["zone", "hour"])
    known = _look_up(known, weekdays, ["zone", "hour", "weekday"])
    known = known.join(F.broadcast(network), "hour", "left")
    broad = F.coalesce("usual", "network", F.lit(50.0 if overall is None else overall))
    forecast = _narrowed(F.col("total"), F.col("known"), broad, TRUST_IN_ALL_DAYS)
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(100.0), forecast))
    return known.select(*hours.columns, bounded.alias("forecast_occupancy_rate"))


def backtest_forecast(hourly: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the last ``days`` days of the history from what came before, beside the
    occupancy measured, to judge the forecast.

    ``hourly`` are the sums of :func:`hourly_occupancy`; they are read several
    times, so callers store them first.
    """
    hourly = hourly.where(F.col("event_hour").isNotNull() & (F.col(_KNOWN) > 0))
    last = hourly.agg(F.max(F.to_date("event_hour")).alias("d")).first()["d"]
    last = last or _dt.date(1970, 1, 1)  # without hours any day will do
    first = last - _dt.timedelta(days=days - 1)
    measured = hourly.where(F.to_date("event_hour") >= F.lit(first)).select(
        "zone", "event_hour", M.mean_column(M.OCCUPANCY).alias("avg_occupancy_rate")
    )
    return forecast_congestion(measured, *fit_congestion(hourly, first))
