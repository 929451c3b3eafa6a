"""Forecasts of monthly pollution, and what the same method would have said in every past year.

A forecast is the usual level of that calendar month times how the latest year compares
with its own usual months. Medians keep single broken sensors out of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazelake.plans.curated import CURATED_READINGS_SQL

# The latest year raises or lowers a forecast by this factor at most.
MOST_CHANGE = 2.0


def monthly_means(curated: DataFrame) -> DataFrame:
    """Plain mean of the readings of every city, pollutant, year and calendar month."""
    return (
        curated.where("city IS NOT NULL")
        .groupBy("city", "parameter", F.year("datetime").alias("year"), F.month("datetime").alias("month_of_year"))
        .agg(F.avg("value").alias("actual"))
    )


def city_month_forecasts(monthly: DataFrame) -> DataFrame:
    """Forecast and actual mean of each month, up to the year after the latest reading.

    A month has a row if an earlier year has readings of the same calendar month. `naive`
    repeats the latest of these, for comparison. A forecast uses earlier years only, so it is
    what would have been said at the start of its year. Infinite and NaN means teach nothing;
    a month with no others is forecast as 0.

    Every mean is sent to all later years, so the work grows with the number of cities
    and the square of the number of years, not with the readings.
    """
    last = monthly.agg((F.max("year") + 1).alias("year")).scalar()
    number = F.when(F.abs("actual") < float("inf"), F.col("actual"))
    past = monthly.withColumn("number", number).withColumn("later", F.explode(F.sequence(F.col("year") + 1, last)))
    usual = past.groupBy("city", "parameter", "month_of_year", F.col("later").alias("year")).agg(
        F.median("number").alias("usual"),
        F.max_by("actual", "year").alias("naive"),
        F.max_by("number", "year").alias("latest"),
        F.max("year").alias("latest_year"),
    )
    same_year = Window.partitionBy("city", "parameter", "year")
    newest = F.col("latest_year") == F.max("latest_year").over(same_year)
    change = F.median(F.when(F.col("newest") & (F.col("usual") > 0), F.col("latest") / F.col("usual"))).over(same_year)
    change = F.least(F.greatest(F.coalesce(change, F.lit(1.0)), F.lit(1 / MOST_CHANGE)), F.lit(MOST_CHANGE))
    return (
        usual.withColumn("newest", newest)
        .withColumn("forecast", F.coalesce(F.col("usual") * change, F.lit(0.0)))
        .join(monthly, ["city", "parameter", "year", "month_of_year"], "left")
        .select(
            "city",
            "parameter",
            F.make_timestamp("year", "month_of_year", F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("month"),
            "actual",
            "naive",
            "forecast",
        )
    )


# Reference SQL (DuckDB dialect) over the input tables registered by name.
CITY_MONTH_FORECASTS_SQL = (
    "WITH monthly AS (SELECT city, parameter, year(datetime) AS year, month(datetime) AS m, avg(value) AS actual "
    f"FROM ({CURATED_READINGS_SQL}) WHERE city IS NOT NULL GROUP BY ALL), "
    "years AS (SELECT unnest(range((SELECT min(year) + 1 FROM monthly), (SELECT max(year) + 2 FROM monthly))) AS year), "
    "usual AS (SELECT city, parameter, y.year, m, median(actual) AS usual, arg_max(actual, p.year) AS naive, "
    "max(p.year) AS latest FROM monthly p JOIN years y ON p.year < y.year GROUP BY ALL), "
    "newest AS (SELECT *, latest = max(latest) OVER (PARTITION BY city, parameter, year) AS newest FROM usual), "
    "changes AS (SELECT city, parameter, year, median(naive / usual) AS change FROM newest "
    "WHERE newest AND usual > 0 GROUP BY ALL) "
    "SELECT u.city, u.parameter, make_date(u.year, u.m, 1)::TIMESTAMP AS month, actual, naive, "
    f"usual * least(greatest(coalesce(change, 1), {1 / MOST_CHANGE}), {MOST_CHANGE}) AS forecast "
    "FROM usual u LEFT JOIN changes USING (city, parameter, year) LEFT JOIN monthly USING (city, parameter, year, m)"
)
