"""The raw stage: one row per period, area and variable, kept for replays.

A reload replaces whole periods: every period with at least one current
landing loses its stored rows and gets one row per variable object of each
current landing.  Areas without a current landing leave that period.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import latest_micros, wall_time_of_micros
from pricemart.schemas import RAW_STAGE, TABLE_KEYS
from pricemart.sources.feeds import classify_landings, current_landings, response_variables

STAGE_KEY = list(TABLE_KEYS["raw_stage"])


class Restage(NamedTuple):
    rows: DataFrame  # new stage rows of the loaded periods, one copy of each landing, clustered
    periods: DataFrame  # month_id of every loaded period
    current: DataFrame  # the current landing of each (month_id, city_id)
    unclustered: DataFrame  # the same rows with no shuffle (copies of a landing repeat them)


def default_load_time(feeds: DataFrame) -> Column:
    """The latest fetch time among the landings as a UTC wall-time literal:
    a deterministic stamp for a load that is given none (one small aggregate)."""
    micros = latest_micros(feeds, "fetched_at")
    return F.lit(None).cast("timestamp_ntz") if micros is None else wall_time_of_micros(micros)


def current_stage_rows(
    feeds: DataFrame,
    load_time: Column | None = None,
    current: DataFrame | None = None,
    stamp_from: DataFrame | None = None,
) -> Restage:
    """Stage rows from the current landings of ``feeds``.

    Only the narrow landing columns take part in choosing the current
    landing; bodies are joined back by ``feed_id`` once the choice is made.
    Copies of a landing (same feed_id) collapse before the bodies are
    exploded: the dedupe aggregates map-side first, so even a landing
    delivered a huge number of times ships one copy per task, and its
    shuffle on (month_id, city_id, feed_id) leaves each landing's rows in one
    task, ready for a partitioned write.  Without a ``load_time`` the rows
    are stamped with the latest fetch time of ``stamp_from`` (default:
    ``feeds``).
    """
    if current is None:
        current = current_landings(classify_landings(feeds))
    chosen = feeds.join(current.select("feed_id"), "feed_id", "left_semi")
    if load_time is None:
        load_col = default_load_time(feeds if stamp_from is None else stamp_from)
    else:
        load_col = load_time

    def stage_rows(landings: DataFrame) -> DataFrame:
        variables = response_variables(landings, validated=True)
        return variables.select(
            "month_id",
            "city_id",
            "aggregate_id",
            "aggregate_name",
            "json_data",
            "api_url",
            load_col.cast("timestamp_ntz").alias("created_at"),
            load_col.cast("timestamp_ntz").alias("updated_at"),
        )

    one_copy = chosen.dropDuplicates(["month_id", "city_id", "feed_id"])
    periods = current.select("month_id").distinct()
    return Restage(stage_rows(one_copy), periods, current, stage_rows(chosen))


def restage(stage: DataFrame, feeds: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The whole stage after replacing every period that has a current landing.

    Stored rows of other periods are kept; identical repeated rows appear once.
    The loaded-period list is bounded by the number of months, so it is
    broadcast.
    """
    new = current_stage_rows(feeds, load_time)
    kept = stage.join(F.broadcast(new.periods), "month_id", "left_anti").dropDuplicates(STAGE_KEY)
    cols = [f.name for f in RAW_STAGE.fields]
    return kept.select(*cols).unionByName(new.rows.select(*cols))


def distinct_stage(stage: DataFrame) -> DataFrame:
    """Stored stage with identical repeated rows counted once."""
    return stage.dropDuplicates(STAGE_KEY)
