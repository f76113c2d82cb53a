"""Roll back bad loads from a lakehouse's raw, trusted and refined layers.

The raw and trusted tables are partitioned by load, so a load is soft-deleted with one small
metadata record and no other rows are rewritten. Streaming checkpoints stay valid, and later loads
neither restore the deleted rows nor duplicate others. As with a replaced table, the files stay on
disk until a retention job removes them.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from skyledger.defaults import FAULTY_LOAD_DATE
from skyledger.operators.readings import with_utc_date
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.maintenance import compact
from skyledger.runtime import run_concurrently, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.layer_tables import WithdrawnLoads
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import distinct_days

log = logging.getLogger(__name__)


class LoadRollback:
    """A rollback of the given `loads`, each identified by its load time in epoch milliseconds.

    `<root>/withdrawals/<name>` holds the removed rows in `quarantine` and the pre-rollback metrics
    in `before`. Both are written once, before any change, so a rerun reports the same results.
    """

    def __init__(self, lakehouse: Lakehouse, loads: Iterable[int]):
        self.lakehouse = lakehouse
        self.loads = sorted(set(loads))
        rollback_id = hashlib.sha256(repr(self.loads).encode()).hexdigest()[:16]
        rollback_path = f"{lakehouse.root}/withdrawals/{rollback_id}"
        self.quarantine = SnapshotTable(lakehouse.spark, f"{rollback_path}/quarantine")
        self._before = SnapshotTable(lakehouse.spark, f"{rollback_path}/before")

    def run(self) -> dict[str, tuple[int, int]]:
        """Roll back the loads and return each layer's row count before and after.

        Identical rows from other loads are kept. No other job may write to the layers concurrently.
        """
        lakehouse = self.lakehouse
        raw_table = self.lakehouse.raw_table
        if unknown_loads := set(self.loads) - {
            *raw_table.load_times(),
            *raw_table.withdrawn.loads(),
        }:
            raise ValueError(f"{raw_table.path} has no load {min(unknown_loads)}")
        # Process pending trusted rows first, or they would be double-counted in a recomputed day.
        lakehouse.run(layer="refined")
        if not self.quarantine.version().number:
            self.quarantine.replace(raw_table.rows_of(self.loads))
        total_counts, remaining_counts = self._row_counts()
        if not self._before.version().number:
            refined_df = lakehouse.refined()
            self._before.replace(
                refined_df, total_counts | {"refined": refined_df.count()}
            )

        for path in (lakehouse.raw_path, lakehouse.trusted_path):
            WithdrawnLoads(lakehouse.spark, path).record(self.loads)
        lakehouse.restate(distinct_days(with_utc_date(self.quarantine.read()), "date"))
        if (
            raw_table.compacted.version().number
            and raw_table.compacted_through() is None
        ):
            compact(raw_table)

        counts_before = self._before.version().notes
        counts_after = remaining_counts | {"refined": lakehouse.refined().count()}
        counts = {
            layer: (counts_before[layer], counts_after[layer]) for layer in counts_after
        }
        for layer, layer_counts in counts.items():
            log.info("the %s layer had %d rows and now has %d", layer, *layer_counts)
        return counts

    def changes(self) -> DataFrame:
        """Return old and new metrics for each city and day in the pre-rollback refined table."""
        old_df = self._before.read().alias("old")
        new_df = self.lakehouse.refined().alias("new")
        joined_df = old_df.join(
            new_df, expr("old.city <=> new.city AND old.date = new.date"), "left"
        )
        return joined_df.select(
            "old.city",
            "old.date",
            col("old.row_count").alias("old_row_count"),
            col("old.daily_avg_temp").alias("old_avg_temp"),
            coalesce("new.row_count", lit(0)).alias("row_count"),
            "new.daily_avg_temp",
        )

    def _row_counts(self) -> tuple[dict[str, int], dict[str, int]]:
        """Count total and remaining rows in the raw and trusted tables, scanning each once."""
        lakehouse = self.lakehouse
        layers = {
            "raw": lakehouse.raw_table.loads(),
            "trusted": lakehouse.trusted(with_load=True),
        }
        is_retained = ~col("load").isin(self.loads)
        count_dfs = (
            df.agg(count("*"), count_if(is_retained)) for df in layers.values()
        )
        total_counts, remaining_counts = zip(
            *run_concurrently(
                lakehouse.spark, *(count_df.first for count_df in count_dfs)
            )
        )
        return dict(zip(layers, total_counts)), dict(zip(layers, remaining_counts))


def withdraw_bad_load(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = FAULTY_LOAD_DATE,
    path: str | None = None,
) -> DataFrame:
    """Build the layers from the raw readings, roll back one day's loads and return the changes."""
    lakehouse = Lakehouse(spark, path or new_work_path(spark, "withdrawal"))
    lakehouse.adopt(read_dataset(spark, data_dir, "raw_readings"))
    rollback = LoadRollback(lakehouse, lakehouse.raw_table.load_times(loaded_on))
    rollback.run()
    return rollback.changes()
