"""Keep the area dimension current from area lists read as a stream.

Every batch stores its feeds and recomputes the upsert of the stored base
dimension with all feeds seen so far, in fetch order; the result is written
as a new dimension version.  Area feeds are small (one list per fetch), so
recomputing from the base is cheap and makes late arrivals harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricemart.operators.dimensions import upsert_areas
from pricemart.plans.warehouse import Warehouse
from pricemart.schemas import AREAS, DIMENSION_FEEDS
from pricemart.streaming.runner import run_available


class AreaStream:
    def __init__(self, wh: Warehouse, base: str):
        self.wh = wh
        self.spark = wh.spark
        self.base = base
        self.feeds = wh.path("area_feed_store")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(self.feeds)
        seen = self.spark.read.schema(DIMENSION_FEEDS).parquet(self.feeds).dropDuplicates(["feed_id"])
        base = self.spark.read.schema(AREAS).parquet(self.base)
        self.wh.write_dimension("areas", upsert_areas(base, seen).result)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, checkpoint, self.process)
