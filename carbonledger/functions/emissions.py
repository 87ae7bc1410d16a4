"""Emission formulas of business trips, as column expressions.

All formulas give kilograms of CO2e for one trip; ``r`` is 2 for a round trip
and 1 otherwise.  The factors are the organisation's published ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TripFactors:
    """Emission factors and distance conventions (kg CO2e per passenger-km)."""

    # Flights: a fixed 95 km is added to the route for take-off, landing and
    # detours, and the per-km factor falls with the flight length.
    flight_extra_km: float = 95.0
    flight_short_limit_km: float = 1000.0
    flight_medium_limit_km: float = 3500.0
    flight_short_factor: float = 0.2586
    flight_medium_factor: float = 0.1875
    flight_long_factor: float = 0.152
    # Road and rail: the route is lengthened by a detour factor of 1.2.
    detour_factor: float = 1.2
    # Taxi: factor per km, and a fixed x2 for the empty return of the car.
    taxi_factor: float = 0.2156
    taxi_empty_return: float = 2.0
    # Public transit: mean of three detour factors (1.2, 1.7, 1.5) times 0.047.
    transit_detours: tuple[float, ...] = (1.2, 1.7, 1.5)
    transit_factor: float = 0.047
    # Train: short trips (under 200 km, before the detour) use the regional factor.
    train_short_limit_km: float = 200.0
    train_short_factor: float = 0.018
    train_long_factor: float = 0.0033
    # A trip within one city counts as 5 km for ground transport.
    same_city_km: float = 5.0


DEFAULT_FACTORS = TripFactors()

# Transport labels exactly as the feeds write them.
FLIGHT = "Avion"
TAXI = "Taxi"
TRANSIT = "Transports en commun"
TRAIN = "Train"
GROUND_MODES = (TAXI, TRANSIT, TRAIN)
KNOWN_MODES = (FLIGHT,) + GROUND_MODES


def round_trip_multiplier(round_trip: Column) -> Column:
    return F.when(round_trip, F.lit(2.0)).otherwise(F.lit(1.0))


def flight_band_factor(flight_km: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    return (F.when(flight_km < k.flight_short_limit_km, F.lit(k.flight_short_factor))
            .when(flight_km < k.flight_medium_limit_km, F.lit(k.flight_medium_factor))
            .otherwise(F.lit(k.flight_long_factor)))


def flight_kg(distance_km: Column, round_trip: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    """Flight emissions; an unknown distance gives 0."""
    x = distance_km + F.lit(k.flight_extra_km)
    kg = x * flight_band_factor(x, k) * round_trip_multiplier(round_trip)
    return F.coalesce(kg, F.lit(0.0))


def taxi_kg(distance_km: Column, round_trip: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    return (distance_km * F.lit(k.detour_factor) * F.lit(k.taxi_empty_return)
            * F.lit(k.taxi_factor) * round_trip_multiplier(round_trip))


def transit_kg(distance_km: Column, round_trip: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    mean_detour = sum(k.transit_detours) / len(k.transit_detours)
    return distance_km * F.lit(mean_detour) * F.lit(k.transit_factor) * round_trip_multiplier(round_trip)


def train_kg(distance_km: Column, round_trip: Column, k: TripFactors = DEFAULT_FACTORS) -> Column:
    factor = F.when(distance_km < k.train_short_limit_km, F.lit(k.train_short_factor)) \
        .otherwise(F.lit(k.train_long_factor))
    return distance_km * F.lit(k.detour_factor) * factor * round_trip_multiplier(round_trip)


def ground_distance(route_km: Column, origin: Column, destination: Column,
                    k: TripFactors = DEFAULT_FACTORS) -> Column:
    """Distance used by ground modes: 5 km within one city, else the route."""
    same_city = origin.isNotNull() & destination.isNotNull() & (origin == destination)
    return F.when(same_city, F.lit(k.same_city_km)).otherwise(route_km)


def trip_kg(transport: Column, distance_km: Column, round_trip: Column,
            k: TripFactors = DEFAULT_FACTORS) -> Column:
    """Dispatch on the exact transport label; NULL for an unknown mode."""
    return (F.when(transport == FLIGHT, flight_kg(distance_km, round_trip, k))
            .when(transport == TAXI, taxi_kg(distance_km, round_trip, k))
            .when(transport == TRANSIT, transit_kg(distance_km, round_trip, k))
            .when(transport == TRAIN, train_kg(distance_km, round_trip, k)))
