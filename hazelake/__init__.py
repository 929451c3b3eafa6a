"""hazelake: air-quality analytics on Spark.

Turns per-station export files of hourly pollutant readings into a typed,
long-form fact table, joins station metadata, checks data quality and
produces yearly and monthly pollution reports and dashboard datasets.

Everything is expressed as DataFrame transformations so that Spark's
optimizer can prune columns, push filters into scans and aggregate
partially before any shuffle.
"""

from hazelake.pollutants import POLLUTANTS, Pollutant

__all__ = ["POLLUTANTS", "Pollutant"]
