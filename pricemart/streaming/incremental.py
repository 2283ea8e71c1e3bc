"""Incremental load: keep stage and fact current from a stream of landings.

Per micro-batch: store the landings, quarantine the unusable ones, and
rebuild every period that the batch's usable landings touch from all
landings stored so far (never from the batch alone): replace the period in
the stage, then in the fact.  A period's rebuild only reads its own
partition of the landing store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.operators.fact import build_fact, rejected_periods, used_stage
from pricemart.operators.stage import current_stage_rows
from pricemart.plans.warehouse import Warehouse
from pricemart.schemas import RELEASE_FEEDS
from pricemart.sources.feeds import classify_landings, current_landings, with_reason
from pricemart.streaming.runner import run_available

log = logging.getLogger("pricemart")

# Landed releases plus the rejection reason found when each one arrived.
LANDING_STORE = T.StructType(RELEASE_FEEDS.fields + [T.StructField("reason", T.StringType())])


class IncrementalLoad:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark
        wh.ensure_tables()
        self.landings = wh.path("landings")
        self.quarantine = wh.path("quarantine")
        self.batch_log = wh.path("batch_log")

    def _store(self) -> DataFrame:
        return self.spark.read.schema(LANDING_STORE).parquet(self.landings)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Each landing's body is checked once, as it arrives; the store keeps
        # the reason so later rebuilds pick current landings without it.
        staged = with_reason(batch).persist()
        staged.write.mode("append").partitionBy("month_id").parquet(self.landings)
        rejects = staged.where(F.col("reason").isNotNull()).dropDuplicates(["feed_id"]).select(
            "feed_id", "month_id", "city_id", "http_status", "fetched_at", "reason"
        )
        # A folder per batch: a batch that runs again replaces what it recorded.
        rejects.write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        touched = [
            r.month_id
            for r in staged.where(F.col("reason").isNull()).select("month_id").distinct().collect()
        ]
        stage_rows = fact_rows = 0
        if touched:
            seen = self._store().where(F.col("month_id").isin(touched))
            new = current_stage_rows(seen, stamp_from=seen)
            with self.wh.one_version():
                self.wh.replace_periods("raw_stage", new.rows, clustered=True)
                stage = self.wh.read("raw_stage").where(F.col("month_id").isin(touched))
                # The periods that get no row now lose those of earlier batches.
                self.wh.replace_periods("fact", build_fact(stage).fact, emptied=touched)
            stage_rows = stage.count()
            fact_rows = self.wh.read("fact").where(F.col("month_id").isin(touched)).count()
        received = staged.select("feed_id").distinct().count()
        staged.unpersist()
        self.spark.createDataFrame(
            [(received, len(touched), stage_rows, fact_rows)],
            "landings long, periods int, stage_rows long, fact_rows long",
        ).write.mode("overwrite").parquet(f"{self.batch_log}/batch_id={batch_id}")
        log.info(
            "batch %s: %s landings, %s periods rebuilt, %s stage rows, %s fact rows",
            batch_id, received, len(touched), stage_rows, fact_rows,
        )

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, checkpoint, self.process)

    def result(self) -> DataFrame:
        """Fact rows of the periods that have a current landing; periods that
        the build rejects have none."""
        current = current_landings(classify_landings(self._store())).select("month_id").distinct()
        rejected = rejected_periods(used_stage(self.wh.read("raw_stage"))).select("month_id")
        return (
            self.wh.read("fact")
            .join(F.broadcast(current), "month_id", "left_semi")
            .join(F.broadcast(rejected), "month_id", "left_anti")
        )
