"""The report job: answer all history questions in one run and publish them as the refined layer."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import Period, utc_text
from skyledger.functions.weather import RAIN
from skyledger.operators.readings import any_rain, distinct_readings
from skyledger.quality.readings import failed_rules
from skyledger.reports.history import RANKINGS, SummarizedReport
from skyledger.runtime import run_concurrently, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

REPORT_QUERIES = (
    SummarizedReport.mean_temperature_extremes,
    SummarizedReport.widest_temperature_spread,
    SummarizedReport.hottest_and_coldest_city,
    SummarizedReport.daily_mean_temperature,
    SummarizedReport.temperature_variation_extremes,
    SummarizedReport.rain_frequency,
    SummarizedReport.daily_mean_humidity,
    SummarizedReport.humidity_extremes,
)


def get_report_table(
    spark: SparkSession, refined_path: str, name: str, period: Period
) -> SnapshotTable:
    """The stored answer to one question, or the `headlines`, for one period."""
    return SnapshotTable(spark, f"{refined_path}/{name}/{period.start}_{period.end}")


def _build_headlines(
    report: SummarizedReport, answers: dict[str, DataFrame]
) -> DataFrame:
    by_rain = answers["rain_frequency"].orderBy(
        desc("rain_rows"), asc_nulls_last("name")
    )
    rainiest = by_rain.limit(1).select(
        lit("rainiest"), "name", col("rain_rows").cast("double")
    )
    spread = answers["widest_temperature_spread"]
    widest = spread.select(lit("widest_spread"), "name", "temp_spread")
    return (
        report.title_holders({title: title for title in RANKINGS})
        .union(rainiest)
        .union(widest)
    )


def build_refined_tables(
    history: DataFrame, period: Period, refined_path: str, prefix: str = "refined"
) -> dict[str, DataFrame]:
    """Store the answer to each of `QUESTIONS` and their `headlines`, and return all by name.

    Each becomes the catalog table `<prefix>_<name>`. A rerun replaces this period's answers and
    leaves other periods alone; a stop leaves each answer either old or new.
    """
    spark = history.sparkSession
    report = SummarizedReport(history, period)

    def store(name: str, rows: DataFrame) -> DataFrame:
        table = get_report_table(spark, refined_path, name, period).replace(rows)
        return table.register(f"{prefix}_{name}")

    def answer(
        question: Callable[[SummarizedReport], DataFrame],
    ) -> tuple[str, DataFrame]:
        return question.__name__, store(question.__name__, question(report))

    answers = dict(
        run_concurrently(
            spark, *(partial(answer, question) for question in REPORT_QUERIES)
        )
    )
    answers["headlines"] = store("headlines", _build_headlines(report, answers))
    return answers


def readings_to_history(raw: DataFrame) -> DataFrame:
    """The sound readings, each once, under the columns that the history questions ask for."""
    sound = raw.filter(failed_rules() == "")
    measures = ("name", "temp", "temp_max", "temp_min", "humidity", any_rain())
    return distinct_readings(sound, *measures).withColumns(
        {"dt_txt": utc_text(col("dt")), "main": when(col("rainy"), RAIN)}
    )


def build_refined_layer(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish every history answer as a refined table and SQL view, and return the headlines."""
    history = read_dataset(spark, data_dir, "forecast_history", file_format)
    return build_refined_tables(
        history, period, path or new_work_path(spark, "refined")
    )["headlines"]


def observed_headlines(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    path: str | None = None,
) -> DataFrame:
    """The same answers and headlines from what was measured rather than from what was forecast."""
    history = readings_to_history(read_dataset(spark, data_dir, "raw_readings"))
    return build_refined_tables(
        history, period, path or new_work_path(spark, "observed"), "observed"
    )["headlines"]
