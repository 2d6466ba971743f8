"""Chart windows of several minutes, kept current beside the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.charts import window_bars
from tickvault.sources.bar_table import BarTable, touched_partitions

SCHEMA = (
    "symbol string, window_start string, open decimal(10,4), high decimal(10,4), low decimal(10,4), close decimal(10,4),"
    " volume long, bars long, hour string"
)


class ChartWindows:
    """Windows of ``minutes`` minutes over a bar table, stored by hour.

    Windows are computed again from the table for the hours that a batch touches,
    never added up, so late bars, revisions and repeated batches all end right.
    """

    def __init__(self, table: BarTable, path: str, minutes: int = 5):
        self.table = table
        self.path = path
        self.minutes = minutes

    def build(self) -> None:
        """Compute the windows of the whole table."""
        self._write(self.table.business())

    def refresh(self, accepted: DataFrame) -> None:
        """Compute the windows of every hour in which ``accepted`` has bars."""
        touched = touched_partitions(accepted)
        # An hour's bars lie in two partitions when some time texts have a T before the clock.
        both = {p[:10] + mark + p[11:] for p in touched if p[10:11] in (" ", "T") for mark in " T"}
        if both:
            rows = self.table.spark.table(self.table.name).where(F.col("bar_hour").isin(sorted(both)))
            self._write(rows)

    def _write(self, rows: DataFrame) -> None:
        windows = window_bars(rows, self.minutes).withColumn("hour", F.substring("window_start", 1, 13))
        writer = windows.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(self.path)

    def read(self) -> DataFrame:
        return self.table.spark.read.schema(SCHEMA).parquet(self.path).drop("hour")
