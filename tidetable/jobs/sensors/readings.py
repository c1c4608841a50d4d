"""Shared constants and helpers for the sensor jobs. Duplicate readings and outliers are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidetable.functions.measures import Measures, count, maximum, minimum, mean
from tidetable.functions.time import is_valid_event_time
from tidetable.functions.values import is_finite
from tidetable.operators.windows import Windows

SENSOR_KEY = ("sensor_id",)
ONE_MINUTE = Windows("1 minute")

WATERMARK_DELAY = "5 seconds"
"""How long, in event time, the jobs wait for out-of-order readings."""


def filter_valid_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Keep readings with a sensor ID and a finite temperature, selecting those fields and ``columns``."""
    is_valid = col("sensor_id").isNotNull() & is_finite("temperature")
    return readings.filter(is_valid).select("sensor_id", "temperature", *columns)


def filter_timestamped_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Keep valid readings that also have a valid event time."""
    return filter_valid_readings(readings, "event_ms", *columns).filter(
        is_valid_event_time("event_ms")
    )


def average_measures() -> Measures:
    """Return the ``n_readings`` and ``avg_temperature`` measures."""
    return Measures(n_readings=count(), avg_temperature=mean("temperature"))


def min_max_measures() -> Measures:
    """Return the ``min_temperature`` and ``max_temperature`` measures."""
    return Measures(
        min_temperature=minimum("temperature"), max_temperature=maximum("temperature")
    )
