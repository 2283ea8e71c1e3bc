"""Diagnostics of landings and of the stored stage, run before a load.

They answer what a load would do or why it would fail: which landings are
unusable, which periods changed, which values cannot be read, which areas are
unknown.  All are aggregations over narrow projections; bodies and staged
JSON are parsed map-side and never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import MICROS_PER_DAY, days_after_period, days_in_year, latest_micros, period_list, utc_day
from pricemart.functions.json import canonical_json, json_array_size
from pricemart.operators.fact import result_values, stage_results
from pricemart.operators.stage import STAGE_KEY, current_stage_rows
from pricemart.schemas import USED_VARIABLES
from pricemart.sources.feeds import classify_landings, read_areas, rejection_reason, response_variables


# --- landings ---------------------------------------------------------------


def landing_status_daily(feeds: DataFrame) -> DataFrame:
    """Landings and body bytes per UTC day and HTTP status (copies once)."""
    per_feed = feeds.select(
        "feed_id",
        utc_day("fetched_at").alias("day"),
        "http_status",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("bytes"),
    ).dropDuplicates(["feed_id"])
    return per_feed.groupBy("day", "http_status").agg(
        F.count("*").alias("landings"), F.sum("bytes").alias("body_bytes")
    )


def publication_lag(feeds: DataFrame) -> DataFrame:
    """When each period's first usable release landed and how late that was."""
    usable = classify_landings(feeds).where("usable")
    agg = usable.groupBy("month_id").agg(
        F.min("fetched_at").alias("first_available"),
        F.count_distinct("city_id").alias("areas"),
    )
    return agg.select(
        "month_id",
        "first_available",
        days_after_period("first_available", "month_id").alias("lag_days"),
        "areas",
    )


def late_landings(feeds: DataFrame, threshold_days: float = 30.0) -> DataFrame:
    """Usable landings fetched more than ``threshold_days`` after their period ended."""
    usable = classify_landings(feeds).where("usable").dropDuplicates(["feed_id"])
    late = days_after_period("fetched_at", "month_id")
    return usable.select("feed_id", "month_id", "city_id", "fetched_at", late.alias("days_late")).where(
        F.col("days_late") > threshold_days
    )


def unknown_landing_areas(feeds: DataFrame, areas: DataFrame) -> DataFrame:
    """Requested areas with landings but no stored area row."""
    per_feed = classify_landings(feeds).dropDuplicates(["feed_id"])
    unknown = per_feed.join(areas.select("city_id"), "city_id", "left_anti")
    return unknown.groupBy("city_id").agg(
        F.count("*").alias("landings"),
        F.count_if("usable").alias("usable"),
        F.min("month_id").alias("first_month"),
        F.max("month_id").alias("last_month"),
    )


def missing_requests(spark: SparkSession, feeds: DataFrame, areas: DataFrame, first: int, last: int) -> DataFrame:
    """Grid pairs (stored area x period of the range) that lack a usable landing.

    Each distinct stored area generates its own periods, so the grid needs
    no join.
    """
    grid = areas.select("city_id").distinct().select(F.explode(period_list(first, last)).alias("month_id"), "city_id")
    per_pair = (
        classify_landings(feeds)
        .groupBy("month_id", "city_id")
        .agg(F.count_distinct("feed_id").alias("attempts"), F.max("usable").alias("has_usable"))
    )
    return (
        grid.join(per_pair, ["month_id", "city_id"], "left")
        .where(~F.coalesce(F.col("has_usable"), F.lit(False)))
        .select("month_id", "city_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def landing_values(feeds: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Per usable landing, variable and category: the value build_fact would
    take (average of numeric values, rounded half up to six places).

    ``only`` (a ``feed_id`` column) limits the parse to those landings.
    Columns: feed_id, month_id, city_id, fetched_at, aggregate_id, category_id, value.
    """
    landing = ("feed_id", "month_id", "city_id", "fetched_at")
    reason = F.col("reason") if "reason" in feeds.columns else rejection_reason()
    bodies = feeds.where(reason.isNull())
    if only is not None:
        bodies = bodies.join(only.select("feed_id").distinct(), "feed_id", "left_semi")
    variables = response_variables(bodies, validated=True).where(F.col("aggregate_id").isin(*USED_VARIABLES))
    return (
        result_values(variables, (*landing, "aggregate_id"))
        .where(F.col("category_id").isNotNull())
        .groupBy(*landing, "aggregate_id", "category_id")
        .agg(F.round(F.avg("value"), 6).cast("decimal(18,6)").alias("value"))
    )


def revision_cells(feeds: DataFrame) -> DataFrame:
    """Values that differ between the first and the current usable landing of
    each (period, area) with two or more usable landings."""
    meta = classify_landings(feeds).where("usable").dropDuplicates(["feed_id"])
    ends = (
        meta.groupBy("month_id", "city_id")
        .agg(
            F.min(F.struct("fetched_at", "feed_id")).alias("first"),
            F.max(F.struct("fetched_at", "feed_id")).alias("cur"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= 2)
        .select(
            "month_id",
            "city_id",
            F.col("first.feed_id").alias("first_feed_id"),
            F.col("cur.feed_id").alias("current_feed_id"),
        )
    )
    compared = ends.select(F.col("first_feed_id").alias("feed_id")).unionByName(
        ends.select(F.col("current_feed_id").alias("feed_id"))
    )
    vals = landing_values(feeds, compared).select("feed_id", "aggregate_id", "category_id", "value")
    first = vals.join(ends.select("first_feed_id").withColumnRenamed("first_feed_id", "feed_id"), "feed_id", "left_semi")
    cur = vals.join(ends.select("current_feed_id").withColumnRenamed("current_feed_id", "feed_id"), "feed_id", "left_semi")
    f = first.join(ends, first.feed_id == ends.first_feed_id).select(
        "month_id", "city_id", "aggregate_id", "category_id", F.col("value").alias("first_value")
    )
    c = cur.join(ends, cur.feed_id == ends.current_feed_id).select(
        "month_id", "city_id", "aggregate_id", "category_id", F.col("value").alias("current_value")
    )
    keys = ["month_id", "city_id", "aggregate_id", "category_id"]
    both = f.join(c, keys, "full_outer").join(ends, ["month_id", "city_id"])
    return both.where(~F.col("first_value").eqNullSafe(F.col("current_value"))).select(
        *keys, "first_value", "current_value", "first_feed_id", "current_feed_id"
    )


# --- stored stage -------------------------------------------------------------


def stage_inventory(stage: DataFrame) -> DataFrame:
    """Per period: areas, variables, distinct rows and load times."""
    rows = stage.select(
        "month_id", "city_id", "aggregate_id", "created_at"
    )
    return rows.groupBy("month_id").agg(
        F.count_distinct("city_id").alias("areas"),
        F.count_distinct("aggregate_id").alias("variables"),
        F.count_distinct("city_id", "aggregate_id").alias("stage_rows"),
        F.min("created_at").alias("first_loaded"),
        F.max("created_at").alias("last_loaded"),
    )


def unknown_variables(stage: DataFrame) -> DataFrame:
    """Staged variables that never reach the fact."""
    other = stage.where(~F.col("aggregate_id").isin(*USED_VARIABLES))
    per_row = other.select("aggregate_id", "aggregate_name", "month_id", "city_id").distinct()
    return per_row.groupBy("aggregate_id", "aggregate_name").agg(
        F.count("*").alias("stage_rows"),
        F.min("month_id").alias("first_month"),
        F.max("month_id").alias("last_month"),
    )


def stage_shape_errors(stage: DataFrame) -> DataFrame:
    """Used stage rows whose JSON cannot yield fact rows, with the first reason."""
    used = stage.where(F.col("aggregate_id").isin(*USED_VARIABLES)).dropDuplicates(STAGE_KEY)
    size = json_array_size("json_data")
    from pricemart.schemas import RESULTS

    parsed = F.from_json("json_data", RESULTS)
    no_category = F.exists(
        parsed,
        lambda r: F.coalesce(F.get(r["classificacoes"], 0)["categoria"].isNull(), F.lit(True))
        | (F.size(F.get(r["classificacoes"], 0)["categoria"]) == 0),
    )
    no_value = F.exists(
        parsed,
        lambda r: F.coalesce(F.get(r["series"], 0)["serie"].isNull(), F.lit(True))
        | (F.size(F.get(r["series"], 0)["serie"]) == 0),
    )
    reason = (
        F.when(size.isNull(), F.lit("bad_json"))
        .when(size == 0, F.lit("empty"))
        .when(F.coalesce(no_category, F.lit(True)), F.lit("no_category"))
        .when(no_value, F.lit("no_value"))
    )
    return used.select("month_id", "city_id", "aggregate_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _stage_copies(stage: DataFrame) -> DataFrame:
    return stage.groupBy(*STAGE_KEY).agg(F.count("*").alias("copies"))


def unparsed_values(stage: DataFrame) -> DataFrame:
    """Value texts of used stage rows that are not numbers, with counts.

    Repeated stage rows count once: counts are divided by each row's number
    of identical copies, which avoids shuffling the JSON to drop them.
    """
    used = stage.where(F.col("aggregate_id").isin(*USED_VARIABLES) & (json_array_size("json_data").isNotNull()))
    res = stage_results(used).where(~F.col("bad"))
    bad_text = res.where(F.col("value_text").try_cast("decimal(30,12)").isNull())
    per_row = bad_text.groupBy(*STAGE_KEY, "value_text").agg(F.count("*").alias("n"))
    return (
        per_row.join(_stage_copies(used), STAGE_KEY)
        .groupBy("aggregate_id", "value_text")
        .agg(F.sum(F.col("n") / F.col("copies")).cast("long").alias("occurrences"))
    )


def duplicate_results(stage: DataFrame) -> DataFrame:
    """Categories listed more than once in one staged results list, with the
    average the fact takes for them."""
    used = stage.where(F.col("aggregate_id").isin(*USED_VARIABLES) & (json_array_size("json_data").isNotNull()))
    vals = result_values(used).where(~F.col("bad") & F.col("category_id").isNotNull())
    per_row = vals.groupBy(*STAGE_KEY, "category_id").agg(
        F.count("*").alias("n"),
        F.count("value").alias("nn"),
        F.round(F.avg("value"), 6).cast("decimal(18,6)").alias("average"),
    )
    copies = _stage_copies(used)
    return (
        per_row.join(copies, STAGE_KEY)
        .select(
            *STAGE_KEY,
            "category_id",
            (F.col("n") / F.col("copies")).cast("long").alias("occurrences"),
            (F.col("nn") / F.col("copies")).cast("long").alias("non_null"),
            "average",
        )
        .where(F.col("occurrences") >= 2)
    )


def json_digest(text: str):
    """SHA-256 of the canonical JSON text: equal for equal JSON values.

    Comparing digests keeps the JSON itself out of the shuffles of a join.  NULL
    JSON has an empty digest, so a NULL digest always means an absent row."""
    return F.coalesce(F.sha2(canonical_json(text), 256), F.lit(""))


def _stage_side(stage: DataFrame) -> DataFrame:
    return stage.select(*STAGE_KEY, json_digest("json_data").alias("stored_json")).dropDuplicates(STAGE_KEY)


def stage_drift(stage: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per (period, area) with stored rows and a current landing, how each
    variable compares: same, changed, stage_only or landing_only."""
    new = current_stage_rows(feeds, F.lit(None))
    landing = new.unclustered.select(*STAGE_KEY, json_digest("json_data").alias("landed_json")).dropDuplicates(STAGE_KEY)
    stored = _stage_side(stage)
    pairs = stored.select("month_id", "city_id").distinct().join(
        new.current.select("month_id", "city_id"), ["month_id", "city_id"]
    )
    both = stored.join(landing, STAGE_KEY, "full_outer").join(pairs, ["month_id", "city_id"], "left_semi")
    status = (
        F.when(F.col("landed_json").isNull(), F.lit("stage_only"))
        .when(F.col("stored_json").isNull(), F.lit("landing_only"))
        .when(F.col("stored_json") == F.col("landed_json"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(*STAGE_KEY, status.alias("status"))


def periods_to_reload(stage: DataFrame, feeds: DataFrame) -> DataFrame:
    """Periods with a current landing whose reload would change the stage."""
    new = current_stage_rows(feeds, F.lit(None))
    landing = new.unclustered.select(*STAGE_KEY, json_digest("json_data").alias("landed_json")).dropDuplicates(STAGE_KEY)
    stored = _stage_side(stage)
    loaded = F.broadcast(new.periods)
    stored = stored.join(loaded, "month_id", "left_semi")
    both = stored.join(landing, STAGE_KEY, "full_outer")
    per_area = both.groupBy("month_id", "city_id").agg(
        F.count("stored_json").alias("n_stored"),
        F.count("landed_json").alias("n_landed"),
        F.count_if(~F.col("stored_json").eqNullSafe(F.col("landed_json"))).alias("n_diff"),
    )
    status = (
        F.when(F.col("n_landed") == 0, F.lit("dropped"))
        .when(F.col("n_stored") == 0, F.lit("new"))
        .when(F.col("n_diff") > 0, F.lit("changed"))
    )
    agg = per_area.select("month_id", status.alias("s")).groupBy("month_id").agg(
        F.count_if(F.col("s") == "changed").alias("areas_changed"),
        F.count_if(F.col("s") == "new").alias("areas_new"),
        F.count_if(F.col("s") == "dropped").alias("areas_dropped"),
    )
    return agg.where((F.col("areas_changed") + F.col("areas_new") + F.col("areas_dropped")) > 0)


# --- dimensions -----------------------------------------------------------------


def calendar_partial_years(calendar: DataFrame) -> DataFrame:
    """Years stored only in part (the calendar load never repairs them)."""
    agg = calendar.groupBy(F.year("date").alias("year")).agg(F.count("*").alias("days_stored"))
    return agg.withColumn("days_in_year", days_in_year("year")).where(
        F.col("days_stored") < F.col("days_in_year")
    )


def retired_areas(areas: DataFrame, area_feeds: DataFrame, window_days: int = 365) -> DataFrame:
    """Stored areas that no used area list of the last ``window_days`` mentions."""
    entries = read_areas(area_feeds).where(F.col("id_text").isNotNull())
    entries = entries.withColumn("listed_id", F.col("id_text").try_cast("bigint"))
    used = area_feeds.where((F.col("http_status") == 200) & (json_array_size("body").isNotNull()))
    newest = latest_micros(used, "fetched_at")
    per_area = entries.groupBy("listed_id").agg(F.max("fetched_at").alias("last_listed"))
    joined = areas.select("city_id", "city_name").join(per_area, areas.city_id == per_area.listed_id, "left")
    if newest is None:
        recent = F.lit(False)
    else:
        cutoff = newest - int(window_days) * MICROS_PER_DAY
        recent = F.coalesce(F.unix_micros("last_listed") >= F.lit(cutoff), F.lit(False))
    return joined.where(~recent).select("city_id", "city_name", "last_listed")
