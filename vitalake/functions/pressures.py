"""Derived blood-pressure values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_pressures(events: DataFrame) -> DataFrame:
    """Pulse pressure and mean arterial pressure per event with both readings.

    ``map_standard`` is the usual clinical estimate (sys + 2·dia)/3;
    ``map_template`` is the variant written in the blood-pressure template's
    prose, (2·sys + dia)/3. Recorded values are compared, never corrected.
    """
    s, d = F.col("systolic"), F.col("diastolic")
    pulse = s - d
    map_std = (s + 2 * d) / 3
    return events.where(s.isNotNull() & d.isNotNull()).select(
        "uid",
        "event_path",
        pulse.alias("pulse_pressure"),
        map_std.alias("map_standard"),
        ((2 * s + d) / 3).alias("map_template"),
        F.when(F.col("pulse_pressure").isNotNull(), F.col("pulse_pressure") == pulse).alias("recorded_pulse_agrees"),
        F.when(F.col("mean_pressure").isNotNull(), F.abs(F.col("mean_pressure") - map_std) <= 0.05).alias(
            "recorded_map_agrees"
        ),
    )
