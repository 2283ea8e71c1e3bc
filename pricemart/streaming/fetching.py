"""Fetching as a stream: every request is landed once, whatever stops in between.

Requests are read as a stream of files.  Each batch has a folder of its own in the
landing store, named by its number.  The stream's checkpoint keeps which requests
a batch holds, so a batch that was cut short runs again with the same requests and
replaces what it had landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemart.sources.fetch import FETCH_SCHEMA, Transport, fetch_payloads
from pricemart.streaming.runner import run_available


class FetchStream:
    """``root`` is a folder on shared storage that later runs continue from; ``options`` go to :func:`fetch_payloads`."""

    def __init__(self, spark: SparkSession, root: str, transport: Transport, retries: int = 10, **options):
        self.spark, self.root = spark, root.rstrip("/")
        self.transport, self.options = transport, {"retries": retries, **options}

    def add_requests(self, requests: DataFrame, per_file: int = 1000) -> None:
        """Queues requests (``month_id``, ``city_id``, ``api_url`` and what the transport needs) for the next run."""
        requests.write.mode("append").option("maxRecordsPerFile", per_file).parquet(f"{self.root}/requests")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = fetch_payloads(batch, self.transport, **self.options)
        landed.write.mode("overwrite").parquet(f"{self.root}/landings/batch={batch_id}")

    def run(self, files_per_batch: int = 16) -> None:
        """Fetches all queued requests that no earlier run has landed."""
        queue = f"{self.root}/requests"
        schema = self.spark.read.parquet(queue).schema
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(queue)
        run_available(stream, f"{self.root}/_checkpoint", self.process)

    def landings(self) -> DataFrame:
        """One row per request with its last answer."""
        return self.spark.read.schema(f"{FETCH_SCHEMA}, batch bigint").parquet(f"{self.root}/landings")

    def unanswered(self) -> DataFrame:
        """Requests that never succeeded, with their last status."""
        return self.landings().where("http_status <> 200").select("month_id", "city_id", "api_url", "http_status", "attempts")
