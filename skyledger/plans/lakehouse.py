"""Lakehouse pipeline under one root directory: replies -> landing -> raw -> trusted -> refined."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import Period
from skyledger.operators.replies import CURRENT_FEED, HTTP_OK
from skyledger.plans import layers
from skyledger.plans.collection import land_replies, get_reject_table
from skyledger.runtime import new_work_path
from skyledger.sources import files
from skyledger.sources.datasets import read_dataset
from skyledger.sources.landing import (
    land_raw_rows,
    extract_line_document,
    parse_line_origin,
)
from skyledger.sources.layer_tables import RawTable
from skyledger.streaming.running import finish
from skyledger.streaming.summaries import DailyMeans

log = logging.getLogger(__name__)

LAYERS = ("landing", "raw", "trusted", "refined")

# Maps trusted column names to the names that `DailyMeans` expects.
_REFINED_NAMES = {"city": "name", "main_weather": "main"}


class Lakehouse:
    """A pipeline whose layers each read only the previous layer and track their own progress.

    Layers can therefore run together, on separate schedules or as streams, with the same result.
    `file_format` applies to the raw and trusted tables, and `add_columns` lists extra fields to
    store in both. `validate` runs data quality checks before rows reach the trusted layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        add_columns: Sequence[str] = (),
        validate: bool = False,
    ):
        self.spark = spark
        self.file_format = file_format
        self.add_columns = add_columns
        self.validate = validate
        self.root = root.rstrip("/")
        self.landing_path, self.raw_path, self.trusted_path, refined_path = (
            f"{self.root}/{layer}" for layer in LAYERS
        )
        self.raw_table = RawTable(spark, self.raw_path, file_format)
        self._daily_means = DailyMeans(spark, refined_path)

    def run(
        self,
        locations: DataFrame | None = None,
        replies: DataFrame | None = None,
        layer: str | None = None,
    ) -> Lakehouse:
        """Incrementally load one `layer`, or all layers in order, stopping at the first failure.

        Only the landing layer needs `locations` and `replies`.
        """
        if layer not in (None, *LAYERS):
            raise ValueError(
                f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        for layer_name in [layer] if layer else LAYERS:
            log.info("loading the %s layer", layer_name)
            if layer_name != "landing":
                finish(*self._start(layer_name))
            elif locations is None or replies is None:
                raise ValueError("the landing layer needs locations and replies")
            else:
                land_replies(locations, replies, self.landing_path)
        return self

    def adopt(self, raw_df: DataFrame) -> Lakehouse:
        """Backfill a new lakehouse from an existing raw table, preserving `loaded_at`.

        Rows go through the landing directory and the regular loads, which then continue as usual.
        """
        land_raw_rows(raw_df, self.landing_path)
        for layer in LAYERS[1:]:
            self.run(layer=layer)
        return self

    def restate(self, days: list[date]) -> None:
        """Recompute the given days of an up-to-date refined table from the trusted table."""
        trusted_df = layers.scan_trusted(
            self.spark, self.trusted_path, self.file_format
        )
        self._daily_means.restate(trusted_df.withColumnsRenamed(_REFINED_NAMES), days)

    def follow(self, every: str) -> list[StreamingQuery]:
        """Stream landed data into the downstream layers, with `every` as the trigger interval."""
        files.make_folder(self.spark, self.landing_path)
        return [query for layer in LAYERS[1:] for query in self._start(layer, every)]

    def raw(self) -> DataFrame:
        """Read the raw table, including each row's load time."""
        return self.raw_table.read()

    def trusted(
        self, period: Period | None = None, with_load: bool = False
    ) -> DataFrame:
        """Read the trusted table, or one period of it; `with_load` adds each row's raw `load`."""
        path = self.trusted_path
        file_format = self.file_format
        return layers.read_trusted(self.spark, path, period, file_format, with_load)

    def refined(self) -> DataFrame:
        """Return total and rain row counts, mean temperature and humidity per city and UTC day."""
        return self._daily_means.read().withColumnRenamed("name", "city")

    def rejects(self) -> DataFrame:
        """Return the replies rejected at landing or not matching the raw schema, with reasons."""
        rejected_df = get_reject_table(self.spark, self.landing_path).read()
        corrupt_df = layers.read_corrupt_records(self.spark, self.raw_path).select(
            parse_line_origin(col("line")).alias("origin"),
            lit(HTTP_OK).alias("status"),
            extract_line_document(col("line")).alias("body"),
            "reason",
        )
        columns = ["reply_id", "location_id", "fetched_at", "status", "body", "reason"]
        return rejected_df.select(columns).union(
            corrupt_df.select("*", "origin.*").select(columns)
        )

    def _start(self, layer: str, every: str | None = None) -> list[StreamingQuery]:
        spark, file_format = self.spark, self.file_format
        if layer == "raw":
            paths = self.landing_path, self.raw_path
            return layers.start_raw_load(
                spark, *paths, every, file_format, self.add_columns
            )
        if layer == "trusted":
            paths = self.raw_path, self.trusted_path
            return layers.start_trusted_load(
                spark, *paths, every, file_format, self.validate
            )
        trusted_df = layers.stream_trusted(spark, self.trusted_path, file_format)
        return [
            self._daily_means.follow(
                trusted_df.withColumnsRenamed(_REFINED_NAMES), every
            )
        ]


def run_all_layers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the current-weather replies through every layer and return the refined daily table."""
    lakehouse = Lakehouse(spark, path or new_work_path(spark, "lakehouse"))
    locations = read_dataset(spark, data_dir, "locations")
    return lakehouse.run(
        locations, read_dataset(spark, data_dir, CURRENT_FEED.dataset)
    ).refined()
