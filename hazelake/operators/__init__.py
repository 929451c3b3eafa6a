"""Reusable DataFrame operators: reshaping, the station join, partial
aggregates and declarative data checks."""

from hazelake.operators.aggregates import city_means, reading_partials, unpivot_partials
from hazelake.operators.checks import CheckSpec, not_null_failures, run_checks, unique_failures
from hazelake.operators.joins import join_stations
from hazelake.operators.reshape import unpivot_readings

__all__ = [
    "CheckSpec",
    "city_means",
    "join_stations",
    "not_null_failures",
    "reading_partials",
    "run_checks",
    "unique_failures",
    "unpivot_partials",
    "unpivot_readings",
]
