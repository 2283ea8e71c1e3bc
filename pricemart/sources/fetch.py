"""Requests to the statistics service and fetching their bodies.

The request grid is built on Spark (areas x periods).  Fetching runs on the
executors with ``mapInPandas``: each task sends its share of requests through
an injected transport, so the number of partitions caps the concurrency
against the service.  Bodies should be landed once and parsed from the
landing, since a retried task fetches again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import period_list
from pricemart.schemas import RELEASE_URL_TEMPLATE

FETCH_SCHEMA = (
    "month_id int, city_id bigint, api_url string, http_status int, fetched_at timestamp, body string, attempts int"
)
#: Requests whose bodies a task holds at the same time.
GROUP = 64

Transport = Callable[..., tuple[int, str | None]]


def request_url(template: str, month_id: str | Column, city_id: str | Column) -> Column:
    """Fill {period} and {city} of a URL template with the plain decimal ids."""
    m = F.col(month_id) if isinstance(month_id, str) else month_id
    c = F.col(city_id) if isinstance(city_id, str) else city_id
    head, rest = template.split("{period}", 1)
    mid, tail = rest.split("{city}", 1)
    return F.concat(F.lit(head), m.cast("string"), F.lit(mid), c.cast("string"), F.lit(tail))


def request_grid(
    spark: SparkSession, areas: DataFrame, first: int, last: int, template: str = RELEASE_URL_TEMPLATE
) -> DataFrame:
    """One request per distinct stored area and period of the range.

    Retired areas are still requested.  Each area row generates its own
    periods, so the grid needs no join.
    """
    grid = areas.select("city_id").distinct().select(
        F.explode(period_list(first, last)).alias("month_id"), "city_id"
    )
    return grid.select("month_id", "city_id", request_url(template, "month_id", "city_id").alias("api_url"))


def http_transport(timeout: float = 60.0) -> Transport:
    """A transport over urllib; errors become their status code (or 0)."""

    def get(url: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except OSError:
            return 0, None

    return get


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    parallelism: int = 8,
    retries: int = 0,
    pause: float = 60.0,
    rate: float | None = None,
    handed: tuple[str, ...] = (),
) -> DataFrame:
    """GET every request's URL on the executors and land status, time, body and number of attempts.

    A request that is not answered with status 200 is tried again up to ``retries``
    times, ``pause`` seconds after the attempt before; its last answer is landed.
    All tasks together send at most ``rate`` requests a second.  ``transport`` gets
    the URL and the ``handed`` columns of the request, such as a token.

    Failed requests of a group wait together, so a group pauses at most ``retries`` times.
    """
    gap = parallelism / rate if rate else 0.0

    def fetch(batches: Iterator) -> Iterator:
        import pandas as pd

        free_at = 0.0
        for pdf in batches:
            for start in range(0, len(pdf), GROUP):
                group = pdf.iloc[start : start + GROUP]
                landed: list[tuple] = [()] * len(group)
                open_requests = list(enumerate(zip(group["api_url"], *[group[c] for c in handed])))
                for attempt in range(1, retries + 2):
                    if attempt > 1:
                        time.sleep(pause)
                    failed = []
                    for at, request in open_requests:
                        time.sleep(max(0.0, free_at - time.monotonic()))
                        free_at = time.monotonic() + gap
                        status, body = transport(*request)
                        landed[at] = (status, pd.Timestamp(dt.datetime.now(dt.timezone.utc)), body, attempt)
                        if status != 200:
                            failed.append((at, request))
                    open_requests = failed
                    if not failed:
                        break
                answers = pd.DataFrame(landed, columns=["http_status", "fetched_at", "body", "attempts"], index=group.index)
                yield pd.concat([group[["month_id", "city_id", "api_url"]], answers], axis=1)

    cols = requests.select("month_id", "city_id", "api_url", *handed)
    return cols.repartition(parallelism).mapInPandas(fetch, FETCH_SCHEMA)


def replay_landings(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Answer requests from earlier landings instead of the network: the
    latest landing of each requested URL, or status 404 when none exists.

    The latest landing is chosen on narrow columns; only the chosen bodies
    are read back and shuffled, once, by feed id (which also drops copies).
    """
    latest = feeds.groupBy("api_url").agg(F.max(F.struct("fetched_at", "feed_id")).alias("l")).select(
        "api_url", F.col("l.feed_id").alias("feed_id")
    )
    wanted = requests.join(latest, "api_url", "left")
    never_landed = F.col("feed_id").isNull()
    bodies = (
        feeds.join(wanted.select("feed_id").where(F.col("feed_id").isNotNull()).distinct(), "feed_id", "left_semi")
        .select("feed_id", "http_status", "fetched_at", "body")
        .dropDuplicates(["feed_id"])
    )
    answered = wanted.where(~never_landed).join(bodies, "feed_id")
    return answered.unionByName(wanted.where(never_landed), allowMissingColumns=True).select(
        "month_id",
        "city_id",
        "api_url",
        F.coalesce("http_status", F.lit(404)).alias("http_status"),
        "fetched_at",
        "body",
    )
