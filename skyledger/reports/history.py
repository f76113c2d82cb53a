"""Standard reports on the forecast history: extremes, daily means and rain frequency.

Rows are not deduplicated, and cities are grouped by name. Means use exact decimals, so results do
not depend on partitioning. Rankings exclude cities with only null values and break ties by
ascending name. A query with no eligible cities returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions import exact
from skyledger.functions.documents import prevent_inlining
from skyledger.functions.times import Period, iso_date, midnight_epoch, utc_date
from skyledger.functions.weather import RAIN, is_rain
from skyledger.operators.ranking import highest, lowest
from skyledger.operators.readings import filter_not_null
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset
from skyledger.sources.tables import register_view

_MEASURES = ("temp", "temp_max", "temp_min", "humidity")

# Ranking metric -> (formula, measures whose totals it takes, decimal places).
# Metrics are rounded before ranking, which can cause ties.
_METRICS = {
    "mean_temp_max": (exact.mean, ["temp_max"], None),
    "mean_temp_min": (exact.mean, ["temp_min"], None),
    "temp": (exact.mean, ["temp"], 2),
    "humidity": (exact.mean, ["humidity"], 2),
    "dif_temp": (exact.mean_gap, ["temp_max", "temp_min"], 3),
}

# Ranking name -> (aggregate that selects the top-ranked city, metric to rank by).
RANKINGS = {
    "highest_max": (highest, "mean_temp_max"),
    "lowest_min": (lowest, "mean_temp_min"),
    "hottest": (highest, "temp"),
    "coldest": (lowest, "temp"),
    "most_humid": (highest, "humidity"),
    "least_humid": (lowest, "humidity"),
    "most_variable": (highest, "dif_temp"),
    "least_variable": (lowest, "dif_temp"),
}


def _aggregate_measures(
    agg_fn: Callable[[Column], Column], measures: Iterable[str]
) -> list[Column]:
    return [agg_fn(col(measure)).alias(measure) for measure in measures]


def _metric_column(name: str) -> Column:
    formula, measures, decimal_places = _METRICS[name]
    return formula(*map(col, measures), places=decimal_places).alias(name)


class HistoryReport:
    """Report queries for one period, each a lazy plan that scans only the columns it needs.

    Rankings cover the slots whose `dt` falls in the period. Daily tables use the date in `dt_txt`
    and include the period's end date. `city` is the grouping column, returned as `name` in the
    results; pass `city_id` to keep cities with the same name separate.
    """

    def __init__(
        self, history: DataFrame, period: Period = REPORT_PERIOD, city: str = "name"
    ):
        self.history = history.withColumn("name", col(city))
        self.period = period

    def mean_temperature_extremes(self) -> DataFrame:
        """Return the cities with the highest mean maximum and lowest mean minimum in one row."""
        return self._side_by_side("highest_max", "lowest_min")

    def hottest_and_coldest_city(self) -> DataFrame:
        """Return the cities with the highest and lowest mean temperature in one row."""
        return self._side_by_side("hottest", "coldest")

    def humidity_extremes(self) -> DataFrame:
        """Return the cities with the highest and lowest mean humidity in one row."""
        return self._side_by_side("most_humid", "least_humid")

    def temperature_variation_extremes(self) -> DataFrame:
        """Return the cities with the largest, then smallest, gap between mean max and mean min."""
        extremes_df = self.title_holders(
            {"highest": "most_variable", "lowest": "least_variable"}
        )
        return extremes_df.toDF("side", "name", "dif_temp")

    def widest_temperature_spread(self) -> DataFrame:
        """Return the row with the largest `temp_max - temp_min` in the entire history."""
        spread = exact.difference(col("temp_max"), col("temp_min")).alias("temp_spread")
        valid_df = filter_not_null(self.history, "temp_max", "temp_min")
        sort_keys = (
            desc("temp_spread"),
            asc_nulls_last("name"),
            asc_nulls_last("dt_txt"),
            desc("temp_max"),
        )
        spreads_df = valid_df.select("name", "temp_max", "temp_min", "dt_txt", spread)
        return spreads_df.orderBy(*sort_keys).limit(1)

    def daily_mean_temperature(self) -> DataFrame:
        """Return each city's daily mean temperature, rounded to two decimals."""
        return self._daily_means("temp", self.period.end)

    def daily_mean_humidity(self) -> DataFrame:
        """Return each city's daily mean humidity for the period's first week, to two decimals."""
        end_date = min(self.period.end, self.period.start + timedelta(days=6))
        return self._daily_means("humidity", end_date)

    def rain_frequency(self) -> DataFrame:
        """Rank cities that had rain by number of rainy days, including their rain row counts."""
        rain_by_city = self._rain_by_day().groupBy("name")
        # Both uses of `cities_df` need the same columns, so they share one scan and one shuffle.
        rainy_days = count_if(col("rain_rows") > 0).alias("rainy_days")
        cities_df = rain_by_city.agg(F.sum("rain_rows").alias("rain_rows"), rainy_days)
        # A global rank window would sort all cities in one task, so count the cities above each
        # score instead. There is at most one score per day in the period, so broadcast the ranks.
        higher_score_count = when(
            col("rainy_days") > col("score"), col("count")
        ).otherwise(0)
        ranks_df = (
            cities_df.groupBy("rainy_days")
            .count()
            .withColumn("score", explode(sequence(lit(1), "rainy_days")))
            .groupBy("score")
            .agg((F.sum(higher_score_count) + 1).alias("rain_rank"))
        )
        return cities_df.join(
            broadcast(ranks_df), col("rainy_days") == col("score")
        ).drop("score")

    def title_holders(self, rankings_by_headline: dict[str, str]) -> DataFrame:
        """Return `headline`, `name` and `value` of the top city for each given `RANKINGS` key."""
        structs = (
            struct(
                lit(headline).alias("headline"), f"{ranking}.name", f"{ranking}.value"
            )
            for headline, ranking in rankings_by_headline.items()
        )
        return filter_not_null(
            self._winners(*rankings_by_headline.values()).select(
                inline(array(*structs))
            ),
            "value",
        )

    def _winners(self, *rankings: str) -> DataFrame:
        """Return one row with a struct for each ranking's top city, computed in a single pass."""
        specs = {ranking: RANKINGS[ranking] for ranking in rankings}
        metrics = sorted({metric for _, metric in specs.values()})
        measures = sorted(
            {measure for metric in metrics for measure in _METRICS[metric][1]}
        )
        city_metrics_df = self._totals_by_city(measures).select(
            "name", *map(_metric_column, metrics)
        )
        name = col("name")
        return city_metrics_df.agg(
            *(
                agg_fn(col(metric), name).alias(ranking)
                for ranking, (agg_fn, metric) in specs.items()
            )
        )

    def _side_by_side(self, high_ranking: str, low_ranking: str) -> DataFrame:
        return filter_not_null(
            self._winners(high_ranking, low_ranking), high_ranking, low_ranking
        ).select(
            col(high_ranking)["name"].alias("high_city"),
            col(high_ranking)["value"].alias(f"high_{RANKINGS[high_ranking][1]}"),
            col(low_ranking)["name"].alias("low_city"),
            col(low_ranking)["value"].alias(f"low_{RANKINGS[low_ranking][1]}"),
        )

    def _daily_means(self, measure: str, end_date: date) -> DataFrame:
        # Parse the date after aggregating: once per city and day rather than once per row.
        daily_means_df = self._totals_by_written_day(measure, end_date).select(
            "name",
            prevent_inlining(iso_date(col("written_day"))).alias("date"),
            exact.mean(col(measure), places=2).alias(f"daily_avg_{measure}"),
        )
        return filter_not_null(daily_means_df, "date")

    def _in_period(self) -> Column:
        """Build the period filter, with partition pruning on `slot_day` if the history has it."""
        predicate = self.period.covers(col("dt"))
        slot_day = col("slot_day")
        if "slot_day" in self.history.columns:
            predicate &= (slot_day >= self.period.start) & (slot_day < self.period.end)
        return predicate

    def _written_until(self, end_date: date) -> Column:
        """Build the `dt_txt` filter. ISO dates sort as text, so file skipping needs no parsing."""
        exclusive_end = end_date + timedelta(days=1)
        return (col("dt_txt") >= str(self.period.start)) & (
            col("dt_txt") < str(exclusive_end)
        )

    def _totals_by_city(self, measures: Iterable[str]) -> DataFrame:
        by_city = self.history.filter(self._in_period()).groupBy("name")
        return by_city.agg(*_aggregate_measures(exact.total, measures))

    def _totals_by_written_day(self, measure: str, end_date: date) -> DataFrame:
        filtered_df = self.history.filter(self._written_until(end_date))
        date_str = substring("dt_txt", 1, 10).alias("written_day")
        return filtered_df.groupBy("name", date_str).agg(
            *_aggregate_measures(exact.total, [measure])
        )

    def _rain_by_day(self) -> DataFrame:
        rain_df = self.history.filter(self._in_period() & (col("main") == RAIN))
        return rain_df.groupBy("name", utc_date(col("dt"))).agg(
            count("*").alias("rain_rows")
        )


class SummarizedReport(HistoryReport):
    """A `HistoryReport` backed by a daily pre-aggregate, so queries share one scan of the period."""

    def __init__(
        self, history: DataFrame, period: Period = REPORT_PERIOD, city: str = "name"
    ):
        super().__init__(history, period, city)
        day = when(self._in_period(), utc_date(col("dt")))
        dt_txt_in_range = self._written_until(period.end)
        date_str = when(dt_txt_in_range, substring("dt_txt", 1, 10))
        rain_rows = count_if(is_rain(col("main"))).alias("rain_rows")
        self._summary = materialize(
            self.history.filter(self._in_period() | dt_txt_in_range)
            .groupBy("name", day.alias("day"), date_str.alias("written_day"))
            .agg(*_aggregate_measures(exact.total, _MEASURES), rain_rows)
        )
        self._all_winners = materialize(super()._winners(*RANKINGS))

    def _winners(self, *rankings: str) -> DataFrame:
        return self._all_winners

    def _totals_by_city(self, measures: Iterable[str]) -> DataFrame:
        return (
            filter_not_null(self._summary, "day")
            .groupBy("name")
            .agg(*_aggregate_measures(exact.merge, measures))
        )

    def _totals_by_written_day(self, measure: str, end_date: date) -> DataFrame:
        filtered_df = self._summary.filter(col("written_day") <= str(end_date))
        return filtered_df.groupBy("name", "written_day").agg(
            *_aggregate_measures(exact.merge, [measure])
        )

    def _rain_by_day(self) -> DataFrame:
        rain_df = filter_not_null(self._summary, "day").filter(col("rain_rows") > 0)
        return rain_df.groupBy("name", "day").agg(F.sum("rain_rows").alias("rain_rows"))


_CITY_TEMPERATURE_RANGE_SQL = """
    SELECT city_id,
           min(name) AS name,
           max(temp_max) AS max_temp,
           timestamp_seconds(
               min_by(dt, struct(-temp_max, dt)) FILTER (WHERE temp_max IS NOT NULL)) AS max_at,
           min(temp_min) AS min_temp,
           timestamp_seconds(
               min_by(dt, struct(temp_min, dt)) FILTER (WHERE temp_min IS NOT NULL)) AS min_at,
           avg(temp_max) AS mean_temp_max,
           avg(temp_min) AS mean_temp_min
    FROM IDENTIFIER(:history)
    WHERE city_id IS NOT NULL AND dt >= :start AND dt < :end
    GROUP BY city_id
"""


def query_temperature_ranges(
    spark: SparkSession, table_name: str, period: Period
) -> DataFrame:
    """Query each city's absolute maximum and minimum temperature and when each first occurred.

    Unlike the rankings, this groups by `city_id`, so cities with the same name stay separate.
    """
    bounds = {"start": midnight_epoch(period.start), "end": midnight_epoch(period.end)}
    return spark.sql(_CITY_TEMPERATURE_RANGE_SQL, {"history": table_name, **bounds})


def _report(
    spark: SparkSession, data_dir: str, period: Period, file_format: str
) -> HistoryReport:
    return HistoryReport(
        read_dataset(spark, data_dir, "forecast_history", file_format), period
    )


def mean_temperature_extremes(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the cities with the highest mean maximum and lowest mean minimum in one row."""
    result_df = _report(
        spark, data_dir, period, file_format
    ).mean_temperature_extremes()
    return register_view(result_df, "mean_temperature_extremes")


def hottest_and_coldest_city(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the hottest and coldest cities by mean temperature in one row."""
    result_df = _report(spark, data_dir, period, file_format).hottest_and_coldest_city()
    return register_view(result_df, "hottest_and_coldest_city")


def humidity_extremes(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the cities with the highest and lowest mean humidity in one row."""
    result_df = _report(spark, data_dir, period, file_format).humidity_extremes()
    return register_view(result_df, "humidity_extremes")


def temperature_variation_extremes(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the cities with the largest and smallest gap between mean maximum and mean minimum."""
    result_df = _report(
        spark, data_dir, period, file_format
    ).temperature_variation_extremes()
    return register_view(result_df, "temperature_variation_extremes")


def widest_temperature_spread(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the city and slot with the largest `temp_max - temp_min` in the entire history."""
    result_df = _report(
        spark, data_dir, REPORT_PERIOD, file_format
    ).widest_temperature_spread()
    return register_view(result_df, "widest_temperature_spread")


def daily_mean_temperature(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return daily mean temperatures, including the period's end date, sorted by city and date."""
    result_df = _report(spark, data_dir, period, file_format).daily_mean_temperature()
    return register_view(result_df, "daily_mean_temperature").orderBy("name", "date")


def daily_mean_humidity(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return daily mean humidity for the period's first week, sorted by city and date."""
    result_df = _report(spark, data_dir, period, file_format).daily_mean_humidity()
    return register_view(result_df, "daily_mean_humidity").orderBy("name", "date")


def rain_frequency(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Rank cities by number of rainy days, including their rain row counts."""
    return register_view(
        _report(spark, data_dir, period, file_format).rain_frequency(), "rain_frequency"
    )


def city_temperature_range(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Return each city's absolute maximum and minimum temperature and when they occurred."""
    register_view(
        read_dataset(spark, data_dir, "forecast_history", file_format),
        "forecast_history",
    )
    return query_temperature_ranges(spark, "forecast_history", period)
