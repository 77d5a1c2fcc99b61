"""Freight calculations based on route distance and weight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockledger.functions.numbers import non_negative

# Delays scale linearly with distance relative to a standard route, with a floor of half the standard delay.
STANDARD_ROUTE_KM = 400
MIN_DELAY_FACTOR = 0.5


def scaled_delay(base_days: Column | int, distance_km: Column) -> Column:
    """Scale a standard-route delay to the given distance, truncated to whole days."""
    factor = F.greatest(distance_km / STANDARD_ROUTE_KM, F.lit(MIN_DELAY_FACTOR))
    return F.when(distance_km.isNotNull(), (factor * base_days).cast("bigint"))


def unit_grams(weight_kg: Column) -> Column:
    """Convert a unit weight to whole grams, rounding half up. Null or negative weights become 0."""
    return F.round(non_negative(weight_kg) * 1000).cast("bigint")


def tonne_km(quantity: Column, weight_kg: Column, distance_km: Column) -> Column:
    """Return a shipment's tonne-kilometres; null unless weight and distance are both positive."""
    return F.when(
        (weight_kg > 0) & (distance_km > 0), quantity * weight_kg * distance_km / 1000
    )
