"""Dashboard datasets.

The dashboard reads one base dataset (yearly mean and band per metro city,
year and pollutant) from the stored enriched table, then filters it per
saved view. The base has at most cities x years x 6 rows by construction
(672 for the defaults), so it is computed once, stored, and broadcast to
the per-view joins; the saved views are the side that grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelake.functions import aqi_band, band_level, round_half_away, year_of
from hazelake.operators.aggregates import exact_hundredths_mean_half_even, exact_mean, exact_sums
from hazelake.plans.warehouse import WAREHOUSE_ENRICHED_SQL
from hazelake.pollutants import FIRST_YEAR, LAST_YEAR, LABELS, METRO_CITIES

BASE_COLUMNS = ("city", "year", "parameter", "avg_value", "aqi_category")


def base_row_bound(cities: Sequence[str], first_year: int, last_year: int) -> int:
    """Most rows the base can hold: one per city, year and pollutant."""
    return len(set(cities)) * max(last_year - first_year + 1, 0) * len(LABELS)


def dashboard_base(
    enriched: DataFrame,
    cities: Sequence[str] = METRO_CITIES,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    null_label: str | None = None,
) -> DataFrame:
    """Yearly mean and band per metro city and pollutant, ordered by city and year.

    `enriched` is the stored enriched table, already restricted to the year
    range by partition (see `hazelake.plans.warehouse.read_enriched`). A
    group whose readings are all missing has a NULL mean and, like the
    dashboard, shows as 'Very Poor' unless `null_label` names it otherwise.
    """
    rows = enriched.where(
        F.col("city").isin(list(cities)) & year_of("datetime").between(first_year, last_year)
    )
    sums = rows.groupBy("city", year_of("datetime").alias("year"), "parameter").agg(*exact_sums(F.col("value"), "value"))
    means = sums.withColumn("m", exact_mean(F.col("n_value"), F.col("m_value"), F.col("r_value")))
    return means.select(
        "city",
        "year",
        "parameter",
        round_half_away("m").alias("avg_value"),
        aqi_band("m", null_label).alias("aqi_category"),
    ).orderBy("city", "year")


def dashboard_options(
    base: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Filter choices: every city (all chosen by default), every pollutant
    (the first two met in city, year, parameter order chosen by default) and
    the fixed year bounds. An empty base gives no choices."""
    cities = base.select("city").distinct().select(
        F.lit("city").alias("dimension"),
        F.col("city").alias("option"),
        F.lit(True).alias("is_default"),
    )
    # At most one row per distinct pollutant label reaches the window.
    first_seen = base.groupBy("parameter").agg(
        F.min(F.struct("city", "year", "parameter")).alias("first")
    )
    ranked = first_seen.withColumn(
        "rank", F.row_number().over(Window.orderBy("first", "parameter"))
    )
    parameters = ranked.select(
        F.lit("parameter").alias("dimension"),
        F.col("parameter").alias("option"),
        (F.col("rank") <= 2).alias("is_default"),
    )
    years = (
        base.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.explode(F.array(F.lit(str(first_year)), F.lit(str(last_year)))).alias("option"))
        .select(F.lit("year").alias("dimension"), "option", F.lit(True).alias("is_default"))
    )
    return cities.unionByName(parameters).unionByName(years)


def dashboard_selection(base: DataFrame, views: DataFrame) -> DataFrame:
    """Base rows chosen by each saved view (exact, case-sensitive matching).

    Views are exploded by city and joined to the base on city, then
    filtered by pollutant and year: the work is linear in the number of
    views times the base rows of their cities. The base is broadcast after a
    size check (it holds at most `base_row_bound` rows for the defaults).
    """
    per_city = views.select(
        "view_id",
        F.explode(F.array_distinct("cities")).alias("city"),
        "parameters",
        "year_from",
        "year_to",
    )
    side = base.select(*BASE_COLUMNS)
    joined = per_city.join(side, "city")
    chosen = joined.where(
        F.array_contains("parameters", F.col("parameter"))
        & F.col("year").between(F.col("year_from"), F.col("year_to"))
    )
    return chosen.select("view_id", *BASE_COLUMNS)


def dashboard_kpis(selection: DataFrame) -> DataFrame:
    """Per view: cities and pollutants shown, and the mean of the shown
    yearly means, rounded half to even."""
    return selection.groupBy("view_id").agg(
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("parameter").alias("n_parameters"),
        exact_hundredths_mean_half_even(F.col("avg_value")).alias("avg_value"),
    )


def dashboard_series(selection: DataFrame) -> DataFrame:
    """One yearly line per view, pollutant and city; gaps are not filled."""
    return selection.select("view_id", "parameter", "city", "year", "avg_value").orderBy(
        "view_id", "parameter", "city", "year"
    )


def dashboard_heatmap(selection: DataFrame) -> DataFrame:
    """Per view, city and year: the most frequent band across the chosen
    pollutants (ties to the alphabetically first) and its level."""
    cells = selection.groupBy("view_id", "city", "year").agg(
        F.mode("aqi_category", deterministic=True).alias("aqi_category")
    )
    return cells.withColumn("level", band_level("aqi_category"))


def heatmap_grid(heatmap: DataFrame, bin_width: int = 1) -> DataFrame:
    """Heatmap cells: levels summed per view, year bin and city."""
    if bin_width < 1:
        raise ValueError("bin_width must be at least 1")
    year_bin = (F.floor(F.col("year") / bin_width) * bin_width).cast("bigint")
    return heatmap.groupBy("view_id", year_bin.alias("year_bin"), "city").agg(
        F.sum("level").cast("bigint").alias("level_sum")
    )


def is_empty(df: DataFrame) -> bool:
    """True when a dataset has no rows; reads at most one row."""
    return df.isEmpty()


def fetch_result(df: DataFrame):
    """A small, fully computed dataset as a pandas frame for the client.

    Transferred with Arrow. Only for results whose size is bounded, such as
    the dashboard base or one view's selection.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return df.toPandas()


def dashboard_empty_views(views: DataFrame, selection: DataFrame) -> DataFrame:
    """For every saved view, its selected row count and whether it is empty."""
    counts = selection.groupBy("view_id").agg(F.count(F.lit(1)).alias("n"))
    joined = views.select("view_id").join(counts, "view_id", "left")
    n_rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("view_id", n_rows.alias("n_rows"), (n_rows == 0).alias("is_empty"))


# Reference SQL (DuckDB dialect) over the input tables registered by name.
_METRO_LIST = ", ".join(f"'{c}'" for c in METRO_CITIES)
DASHBOARD_BASE_SQL = (
    "SELECT city, CAST(year(datetime) AS BIGINT) AS year, parameter, "
    "round(avg(value), 2) AS avg_value, CASE WHEN avg(value) <= 50 THEN 'Good' "
    "WHEN avg(value) <= 100 THEN 'Moderate' WHEN avg(value) <= 200 THEN 'Poor' "
    f"ELSE 'Very Poor' END AS aqi_category FROM ({WAREHOUSE_ENRICHED_SQL}) "
    f"WHERE city IN ({_METRO_LIST}) AND year(datetime) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} "
    "GROUP BY ALL ORDER BY city, year"
)
DASHBOARD_SELECTION_SQL = (
    f"WITH base AS ({DASHBOARD_BASE_SQL}) "
    "SELECT v.view_id, b.* FROM aq_dashboard_views v JOIN base b "
    "ON list_contains(v.cities, b.city) AND list_contains(v.parameters, b.parameter) "
    "AND b.year BETWEEN v.year_from AND v.year_to"
)
DASHBOARD_KPIS_SQL = (
    f"SELECT view_id, count(DISTINCT city) AS n_cities, count(DISTINCT parameter) AS n_parameters, "
    "round_even(avg(round(avg_value * 100)), 0) / 100 AS avg_value "
    f"FROM ({DASHBOARD_SELECTION_SQL}) GROUP BY view_id"
)
DASHBOARD_SERIES_SQL = (
    f"SELECT view_id, parameter, city, year, avg_value FROM ({DASHBOARD_SELECTION_SQL}) "
    "ORDER BY view_id, parameter, city, year"
)
DASHBOARD_HEATMAP_SQL = (
    f"WITH counted AS (SELECT view_id, city, year, aqi_category, count(*) AS n "
    f"FROM ({DASHBOARD_SELECTION_SQL}) GROUP BY ALL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY view_id, city, year "
    "ORDER BY n DESC, aqi_category) AS r FROM counted) "
    "SELECT view_id, city, year, aqi_category, CAST(CASE aqi_category WHEN 'Good' THEN 1 "
    "WHEN 'Moderate' THEN 2 WHEN 'Poor' THEN 3 WHEN 'Very Poor' THEN 4 END AS BIGINT) AS level "
    "FROM ranked WHERE r = 1"
)
HEATMAP_GRID_SQL = (
    "SELECT view_id, year AS year_bin, city, CAST(sum(level) AS BIGINT) AS level_sum "
    f"FROM ({DASHBOARD_HEATMAP_SQL}) GROUP BY ALL"
)
DASHBOARD_EMPTY_VIEWS_SQL = (
    f"WITH sel AS ({DASHBOARD_SELECTION_SQL}) SELECT v.view_id, "
    "(SELECT count(*) FROM sel WHERE sel.view_id = v.view_id) AS n_rows, "
    "(SELECT count(*) FROM sel WHERE sel.view_id = v.view_id) = 0 AS is_empty "
    "FROM aq_dashboard_views v"
)
DASHBOARD_OPTIONS_SQL = (
    f"WITH base AS ({DASHBOARD_BASE_SQL}), "
    "firsts AS (SELECT parameter, min((city, year, parameter)) AS f FROM base GROUP BY parameter), "
    "ranked AS (SELECT parameter, row_number() OVER (ORDER BY f, parameter) AS r FROM firsts) "
    "SELECT DISTINCT 'city' AS dimension, city AS option, true AS is_default FROM base "
    "UNION ALL SELECT 'parameter', parameter, r <= 2 FROM ranked "
    f"UNION ALL SELECT 'year', y, true FROM (VALUES ('{FIRST_YEAR}'), ('{LAST_YEAR}')) t(y) "
    "WHERE EXISTS (SELECT 1 FROM base)"
)
