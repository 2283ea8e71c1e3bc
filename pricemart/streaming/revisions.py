"""Revision stream: every published value that a later landing changes.

Per (period, area), usable landings are ordered by fetch time (ties by feed
id) whatever order they arrive in.  Each batch stores the per-cell values of
its landings and recomputes the changes of the periods it touches, so a
landing that arrives after later-fetched ones is slotted into its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.diagnostics import landing_values
from pricemart.plans.warehouse import Warehouse
from pricemart.sources.feeds import classify_landings
from pricemart.streaming.runner import run_available

CELL = ["aggregate_id", "category_id"]
CELLS_SCHEMA = "feed_id bigint, aggregate_id int, category_id bigint, value decimal(18,6), month_id int"
REVISION_SCHEMA = (
    "month_id int, city_id bigint, aggregate_id int, category_id bigint, feed_id bigint, "
    "previous_feed_id bigint, old_value decimal(18,6), new_value decimal(18,6)"
)


def value_changes(meta: DataFrame, cells: DataFrame) -> DataFrame:
    """Changes between each usable landing and its predecessor.

    ``meta``: feed_id, month_id, city_id, fetched_at (usable landings).
    ``cells``: feed_id, aggregate_id, category_id, value.

    Each cell's values are read once, in the order of their landings.  A cell
    that the next landing lacks changes to NULL there.
    """
    landings = Window.partitionBy("month_id", "city_id").orderBy("fetched_at", "feed_id")
    places = meta.dropDuplicates(["feed_id"]).select(
        "feed_id",
        "month_id",
        "city_id",
        F.row_number().over(landings).alias("place"),
        F.lag("feed_id").over(landings).alias("previous_feed_id"),
        F.lead("feed_id").over(landings).alias("next_feed_id"),
    )
    series = ["month_id", "city_id", *CELL]
    values = cells.join(places, "feed_id").repartition(*series).dropDuplicates([*series, "feed_id"])
    w = Window.partitionBy(*series).orderBy("place")
    before, place = F.lag(F.struct("place", "value")).over(w), F.col("place")
    neighbours = values.withColumns({"before": before, "place_after": F.lead("place").over(w)})

    change = lambda feed, previous, old, new: F.struct(
        feed.alias("feed_id"), previous.alias("previous_feed_id"), old.alias("old_value"), new.alias("new_value")
    )
    value, feed_id = F.col("value"), F.col("feed_id")
    old = F.when(F.col("before.place") == place - 1, F.col("before.value"))
    here = F.when(F.col("previous_feed_id").isNotNull(), change(feed_id, F.col("previous_feed_id"), old, value))
    gone = F.col("next_feed_id").isNotNull() & ~F.col("place_after").eqNullSafe(place + 1)
    there = F.when(gone, change(F.col("next_feed_id"), feed_id, value, F.lit(None).cast("decimal(18,6)")))
    return (
        neighbours.select(*series, F.explode(F.array(here, there)).alias("c"))
        .where(F.col("c").isNotNull() & ~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select(*series, "c.*")
    )


class RevisionStream:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark
        self.meta = wh.path("usable_landings")
        self.cells = wh.path("landing_cells")
        self.out = wh.path("revisions")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        usable = classify_landings(batch).where("usable").select("feed_id", "month_id", "city_id", "fetched_at").persist()
        touched = [r.month_id for r in usable.select("month_id").distinct().collect()]
        if touched:
            self._append(usable, self.meta)
            self._append(landing_values(batch).select("feed_id", "month_id", *CELL, "value"), self.cells)
        usable.unpersist()
        if not touched:
            return
        meta = self.spark.read.parquet(self.meta).where(F.col("month_id").isin(touched))
        cells = self.spark.read.schema(CELLS_SCHEMA).parquet(self.cells).where(F.col("month_id").isin(touched)).drop("month_id")
        changes = value_changes(meta, cells).hint("rebalance", "month_id")
        (
            changes.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_id")
            .parquet(self.out)
        )

    def _append(self, rows: DataFrame, path: str) -> None:
        """Adds rows by period; a period's rows meet first, so that not every task writes a file for it."""
        rows.hint("rebalance", "month_id").write.mode("append").partitionBy("month_id").parquet(path)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, checkpoint, self.process)

    def result(self) -> DataFrame:
        if not self.wh._exists(self.out):
            return self.spark.createDataFrame([], REVISION_SCHEMA)
        cols = [c.split()[0] for c in REVISION_SCHEMA.split(", ")]
        return self.spark.read.schema(REVISION_SCHEMA).parquet(self.out).select(*cols)
