"""Runnable jobs: each takes a SparkSession and the folder holding the landed
feeds and stored tables (``<name>.parquet``) and returns a DataFrame.

Read-only jobs return lazy DataFrames.  Jobs that write (loads, upserts,
streams, exports) work in a fresh folder under the session's shared
``spark.checkpoint.dir``: they import the stored tables there once, do their
writes and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import period_range
from pricemart.operators import amounts, analytics, checks, diagnostics, dictionary, dimensions, history, series
from pricemart.operators.fact import build_fact as build_fact_rows
from pricemart.operators.fact import fact_of, finish_fact, rejected_from_marked
from pricemart.operators.stage import STAGE_KEY, current_stage_rows
from pricemart.plans import loads
from pricemart.plans.warehouse import Warehouse
from pricemart.plans.workdir import run_dir
from pricemart.schemas import FACT_MEASURES, FIRST_PERIOD, LAST_PERIOD
from pricemart.sources import feeds as landed
from pricemart.sources import fetch
from pricemart.sources.tables import period_scan as scan_periods
from pricemart.sources.tables import read_table, table_path

log = logging.getLogger("pricemart")

STORED = ("areas", "category_dim", "calendar_days", "raw_stage")


class Inputs:
    """Lazily read inputs of one data folder; ``fact`` is built from raw_stage."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.data_dir, name)
        setattr(self, name, df)
        return df

    @property
    def fact(self) -> DataFrame:
        if "fact" not in self.__dict__:
            self.__dict__["fact"] = fact_of(self.raw_stage)
        return self.__dict__["fact"]


def open_warehouse(
    spark: SparkSession, data_dir: str, job: str, tables: tuple[str, ...] = STORED
) -> tuple[Warehouse, Inputs]:
    """A fresh warehouse for one run, holding the stored ``tables`` of ``data_dir``."""
    t = Inputs(spark, data_dir)
    wh = Warehouse(spark, run_dir(spark, job))
    with wh.one_version():
        for name in tables:
            wh.take_over(name, table_path(data_dir, name))
    return wh, t


# --- landings --------------------------------------------------------------------


def current_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return landed.current_landings(landed.classify_landings(t.release_feeds))


def reject_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable landings with their reason, written to a quarantine table."""
    t = Inputs(spark, data_dir)
    target = f"{run_dir(spark, 'quarantine')}/rejected_landings"
    landed.reject_landings(t.release_feeds).write.parquet(target)
    return spark.read.parquet(target)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return landed.read_responses(t.release_feeds)


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return landed.read_areas(t.area_feeds).drop("id_text")


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return landed.read_categories(t.metadata_feeds).drop("id_text", "level_text")


def landing_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.landing_status_daily(Inputs(spark, data_dir).release_feeds)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.publication_lag(Inputs(spark, data_dir).release_feeds)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.late_landings(Inputs(spark, data_dir).release_feeds, 30.0)


def unknown_landing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return diagnostics.unknown_landing_areas(t.release_feeds, t.areas)


def missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return diagnostics.missing_requests(spark, t.release_feeds, t.areas, FIRST_PERIOD, 202611)


def revision_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.revision_cells(Inputs(spark, data_dir).release_feeds)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return fetch.request_grid(spark, t.areas, FIRST_PERIOD, LAST_PERIOD)


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request grid answered from earlier landings (no network here)."""
    t = Inputs(spark, data_dir)
    grid = fetch.request_grid(spark, t.areas, FIRST_PERIOD, LAST_PERIOD)
    return fetch.replay_landings(grid, t.release_feeds)


# --- stage --------------------------------------------------------------------------


def period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stage rows of every period from 202001 to 202701."""
    periods = [r.month_id for r in period_range(spark, FIRST_PERIOD, LAST_PERIOD).collect()]
    return scan_periods(Inputs(spark, data_dir).raw_stage, periods)


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.stage_inventory(Inputs(spark, data_dir).raw_stage)


def unknown_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unknown_variables(Inputs(spark, data_dir).raw_stage)


def stage_shape_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.stage_shape_errors(Inputs(spark, data_dir).raw_stage)


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unparsed_values(Inputs(spark, data_dir).raw_stage)


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_results(Inputs(spark, data_dir).raw_stage)


def stage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return diagnostics.stage_drift(t.raw_stage, t.release_feeds)


def periods_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return diagnostics.periods_to_reload(t.raw_stage, t.release_feeds)


def stage_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every period that has a current landing in the stored stage."""
    wh, t = open_warehouse(spark, data_dir, "stage_raw", ("raw_stage",))
    new = current_stage_rows(t.release_feeds)
    counts = Observation()  # taken while the rows are written
    wh.replace_periods("raw_stage", new.rows.observe(counts, F.count("*").alias("rows")), clustered=True)
    log.info("stage_raw: %s rows written", counts.get["rows"])
    return wh.read("raw_stage").dropDuplicates(STAGE_KEY)


def fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-by-cell difference between the stored stage's fact and a reload's.

    Only reloaded periods can differ.  Their new stage is exactly the current
    landings' rows, used before clustering: copies of a landing do not change
    the fact's averages, so the JSON is not shuffled.
    """
    t = Inputs(spark, data_dir)
    new = current_stage_rows(t.release_feeds, F.lit(None))
    loaded = F.broadcast(new.periods)
    old_fact = fact_of(t.raw_stage.join(loaded, "month_id", "left_semi"))
    new_fact = fact_of(new.unclustered)
    keys = ["month_id", "city_id", "category_id"]
    o = old_fact.select(*keys, *[F.col(m).alias(f"o_{m}") for m in FACT_MEASURES], F.lit(True).alias("in_old"))
    n = new_fact.select(*keys, *[F.col(m).alias(f"n_{m}") for m in FACT_MEASURES], F.lit(True).alias("in_new"))
    both = o.join(n, keys, "full_outer")
    diffs = F.concat_ws(
        ",", *[F.when(~F.col(f"o_{m}").eqNullSafe(F.col(f"n_{m}")), F.lit(m)) for m in FACT_MEASURES]
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(diffs != "", F.lit("changed"))
    )
    return both.select(
        *keys,
        change.alias("change"),
        F.when(change == "changed", diffs).alias("columns_changed"),
    ).where(F.col("change").isNotNull())


# --- fact ----------------------------------------------------------------------------


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of every period of the stored stage, checked and written.

    The candidate rows are written once to the run's scratch folder; the
    checks and the publish both read that copy, so the JSON is parsed once.
    """
    wh, t = open_warehouse(spark, data_dir, "build_fact", ())
    scratch = f"{wh.root}/_scratch/marked"
    build_fact_rows(t.raw_stage).marked.write.parquet(scratch)
    marked = spark.read.parquet(scratch)
    rejected = rejected_from_marked(marked)
    for r in rejected.collect():
        log.warning("period %s rejected: %s", r.month_id, r.reason)
    candidate = finish_fact(marked, rejected)
    violations = checks.violations(candidate, t.areas, t.category_dim, t.calendar_days)
    n_bad = violations.count()
    n_long = checks.check_lengths({"raw_stage": t.raw_stage}).count()
    if n_bad or n_long:
        log.warning(
            "fact checks found %s key violations and %s over-long stage texts; the fact is written as built",
            n_bad,
            n_long,
        )
    wh.replace_periods("fact", candidate)
    return wh.read("fact")


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every fact row with the time it was valid, written as a table."""
    feeds, root = Inputs(spark, data_dir).release_feeds, run_dir(spark, "fact_history")
    history.landing_facts(feeds).write.parquet(f"{root}/landing_facts")
    versions = history.fact_versions(feeds, spark.read.parquet(f"{root}/landing_facts"))
    versions.write.partitionBy("month_id").parquet(f"{root}/fact_history")
    return spark.read.parquet(f"{root}/fact_history").select(*versions.columns)


def fact_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = analytics.fact_with_labels(t.fact, t.areas, t.category_dim, t.calendar_days)
    target = f"{run_dir(spark, 'fact_with_labels')}/fact_with_labels"
    out.repartition("month_id", "city_id").write.partitionBy("month_id").parquet(target)
    return spark.read.parquet(target).select(*out.columns)


def index_series(spark: SparkSession, data_dir: str, area_name: str = "Capital Serrana") -> DataFrame:
    """One area's series; only that area's staged JSON is parsed."""
    t = Inputs(spark, data_dir)
    area = t.areas.where(F.col("city_name") == area_name).select("city_id")
    fact = fact_of(t.raw_stage, cities=area)
    return series.index_series(fact, t.category_dim, t.areas, t.calendar_days, area_name)


def level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return series.level_series(t.fact, t.category_dim, t.areas, t.calendar_days)


def series_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_marks(Inputs(spark, data_dir).fact)


def series_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_bands(Inputs(spark, data_dir).fact)


def mark_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.mark_labels(Inputs(spark, data_dir).fact)


def latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.latest_point(Inputs(spark, data_dir).fact)


def latest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return series.latest_by_area(t.fact, t.category_dim, t.areas, t.calendar_days)


def area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return series.area_comparison(t.fact, t.category_dim, t.areas)


def twelve_month_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.twelve_month_delta(Inputs(spark, data_dir).fact)


def annual_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return series.annual_inflation(t.fact, t.category_dim)


def top_categories_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.top_categories_month(t.fact, t.category_dim)


def contribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.contribution_ranking(t.fact, t.category_dim)


def category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_spread(Inputs(spark, data_dir).fact)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.contributions(Inputs(spark, data_dir).fact)


def compound_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.compound_year_check(Inputs(spark, data_dir).fact)


def compound_12m_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.compound_12m_check(Inputs(spark, data_dir).fact)


def chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.chained_index(Inputs(spark, data_dir).fact)


def approx_variation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.approx_variation_quantiles(t.fact, t.category_dim)


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_series(Inputs(spark, data_dir).fact)


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.next_month_forecast(Inputs(spark, data_dir).fact)


def weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.weight_check(t.fact, t.category_dim)


def aggregation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.aggregation_check(t.fact, t.category_dim)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.series_gaps(Inputs(spark, data_dir).fact)


def weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weight_drift(Inputs(spark, data_dir).fact)


def regional_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.regional_dispersion(t.fact, t.category_dim)


def core_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return analytics.core_inflation(t.fact, t.category_dim)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seasonal_adjustment(Inputs(spark, data_dir).fact)


def restate_amounts(spark: SparkSession, data_dir: str, city_id: int = 3904, base_month: int = 202412) -> DataFrame:
    """Every order's total in the prices of ``base_month``.

    The orders are 25 years older than the index, so their dates move by as much.
    """
    t = Inputs(spark, data_dir)
    day = F.add_months(F.col("o_orderdate").cast("date"), 25 * 12)
    orders = t.orders.select("o_orderkey", day.alias("date"), F.col("o_totalprice").alias("amount"))
    fact = fact_of(t.raw_stage, cities=_one_area(spark, city_id))
    restated = amounts.restate_amounts(orders, fact, t.category_dim, city_id, base_month)
    return restated.select("o_orderkey", "month_id", "real_amount", "months_missing")


def household_inflation(spark: SparkSession, data_dir: str, city_id: int = 3904, month_id: int = 202012) -> DataFrame:
    """Every customer's own 12-month inflation, weighted by their spending.

    Parts carry no consumption group, so their key stands in for it: groups 1 to 9.
    """
    t = Inputs(spark, data_dir)
    amount = F.col("l_extendedprice").cast("double")
    usable = F.col("l_partkey").isNotNull() & (amount > 0) & (amount < float("inf"))
    items = t.lineitem.where(usable).select(
        F.col("l_orderkey").alias("o_orderkey"), (F.pmod("l_partkey", F.lit(9)) + 1).cast("int").alias("group_code"), amount.alias("amount")
    )
    orders = t.orders.where("o_custkey IS NOT NULL").select("o_orderkey", F.col("o_custkey").alias("household"))
    month = t.raw_stage.where(F.col("month_id") == month_id)
    fact = fact_of(month, cities=_one_area(spark, city_id))
    rates = amounts.household_inflation(items.join(orders, "o_orderkey"), fact, t.category_dim, city_id, month_id)
    return rates.withColumnRenamed("household", "o_custkey")


def _one_area(spark: SparkSession, city_id: int) -> DataFrame:
    return spark.range(1).select(F.lit(city_id).cast("long").alias("city_id"))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_tree(Inputs(spark, data_dir).category_dim)


def area_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return dimensions.area_history(t.areas, t.area_feeds)


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return dimensions.category_history(t.category_dim, t.metadata_feeds)


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fact_coverage(Inputs(spark, data_dir).fact)


# --- checks --------------------------------------------------------------------------


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    tables = {name: getattr(t, name) for name in STORED}
    tables["fact"] = t.fact
    return checks.check_primary_key(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return checks.check_foreign_keys(t.fact, t.areas, t.category_dim, t.calendar_days)


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return checks.check_lengths({name: getattr(t, name) for name in STORED})


# --- dimensions ------------------------------------------------------------------------


def calendar_partial_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.calendar_partial_years(Inputs(spark, data_dir).calendar_days)


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the days of absent years for every period from 202001 to 202701."""
    t = Inputs(spark, data_dir)
    target = f"{run_dir(spark, 'extend_calendar')}/calendar_days"
    t.calendar_days.write.parquet(target)
    stored = spark.read.parquet(target)
    new_days = dimensions.new_calendar_days(stored, period_range(spark, FIRST_PERIOD, LAST_PERIOD))
    new_days.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("date", "month", "month_name", "month_abbr", "year")


def _log_counts(dimension: str, up, entries: DataFrame, key: str) -> None:
    counts = {r.action: r.rows for r in dimensions.upsert_counts(up, entries, key).collect()}
    log.info("%s upsert: %s", dimension, counts)


def upsert_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed area list; the new dimension goes to a new version."""
    wh, t = open_warehouse(spark, data_dir, "upsert_areas", ("areas",))
    up = dimensions.upsert_areas(wh.read("areas"), t.area_feeds)
    wh.write_dimension("areas", up.result)
    _log_counts("areas", up, dimensions.used_area_entries(t.area_feeds), "city_id")
    return wh.read("areas")


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, t = open_warehouse(spark, data_dir, "upsert_categories", ("category_dim",))
    for r in dimensions.category_feed_checks(t.metadata_feeds).where("skip_reason is not null").collect():
        log.warning("metadata fetch %s skipped: %s", r.feed_id, r.skip_reason)
    up = dimensions.upsert_categories(wh.read("category_dim"), t.metadata_feeds)
    wh.write_dimension("category_dim", up.result)
    _log_counts("categories", up, dimensions.used_category_entries(t.metadata_feeds), "category_id")
    return wh.read("category_dim")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return dimensions.load_counts(
        dimensions.upsert_areas(t.areas, t.area_feeds),
        dimensions.used_area_entries(t.area_feeds),
        dimensions.upsert_categories(t.category_dim, t.metadata_feeds),
        dimensions.used_category_entries(t.metadata_feeds),
    )


def ignored_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return dimensions.ignored_level_changes(t.category_dim, t.metadata_feeds)


def retired_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return diagnostics.retired_areas(t.areas, t.area_feeds)


# --- loads -----------------------------------------------------------------------------


def latest_landed_period(feeds: DataFrame) -> int | None:
    """The newest period with a usable landing (one small aggregate)."""
    row = landed.classify_landings(feeds).where("usable").agg(F.max("month_id")).first()
    return row[0] if row else None


def monthly_load(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """The monthly run, by default for the newest period with a usable landing."""
    wh, t = open_warehouse(spark, data_dir, "monthly_load")
    if period is None:
        period = latest_landed_period(t.release_feeds) or FIRST_PERIOD
    report = loads.monthly_load(wh, t.release_feeds, t.area_feeds, t.metadata_feeds, period)
    return report.fact


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, t = open_warehouse(spark, data_dir, "backfill_range")
    report = loads.backfill_range(wh, t.release_feeds, t.area_feeds, t.metadata_feeds, FIRST_PERIOD, LAST_PERIOD)
    return report.fact


def _landed(t: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t.release_feeds, t.area_feeds, t.metadata_feeds


def catch_up_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the months that the lasting warehouse under ``root`` lacks; its tables become SQL views.

    Without a ``root`` the run has a warehouse of its own.
    """
    wh = loads.open_lasting(spark, root or run_dir(spark, "catch_up_load"), data_dir)
    report = loads.catch_up(wh, *_landed(Inputs(spark, data_dir)), FIRST_PERIOD, LAST_PERIOD)
    wh.register_views()
    series.register_table_function(spark)
    return report.fact


def reload_blocked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete partly stored years and load the months that they blocked."""
    wh = loads.open_lasting(spark, run_dir(spark, "reload_blocked_periods"), data_dir)
    return loads.reload_blocked(wh, *_landed(Inputs(spark, data_dir)), FIRST_PERIOD, LAST_PERIOD).fact


def blocked_months(spark: SparkSession, data_dir: str, first: int = FIRST_PERIOD, last: int = LAST_PERIOD) -> DataFrame:
    """What would keep each month out of the fact if it were loaded now."""
    t = Inputs(spark, data_dir)
    return loads.blocked_months({name: getattr(t, name) for name in STORED}, *_landed(t), first, last)


def published_loads(
    spark: SparkSession, data_dir: str, ranges: tuple[tuple[int, int], ...] = ((202001, 202112), (202201, 202312), (202401, LAST_PERIOD))
) -> DataFrame:
    """Load ranges of periods one after the other and compare the versions that they published."""
    wh = loads.open_lasting(spark, run_dir(spark, "published_loads"), data_dir)
    for first, last in ranges:
        loads.backfill_range(wh, *_landed(Inputs(spark, data_dir)), first, last)
    return loads.version_changes(wh)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the stored tables and the fact, with the comments stored with them."""
    wh = loads.open_lasting(spark, run_dir(spark, "data_dictionary"), data_dir)
    return dictionary.data_dictionary({name: (wh.read(name), wh.schema(name)) for name in (*STORED, "fact")})


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, data_dir, "bootstrap_tables")
    created = wh.ensure_tables()
    log.info("created tables: %s", created)
    wh.register_views()
    return wh.describe()


# --- streams -------------------------------------------------------------------------


def _stream_of(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    from pricemart.sources.tables import stream_table

    return stream_table(spark, data_dir, name, schema)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricemart.schemas import RELEASE_FEEDS
    from pricemart.streaming.incremental import IncrementalLoad

    wh, _ = open_warehouse(spark, data_dir, "incremental_load")
    job = IncrementalLoad(wh)
    job.run(_stream_of(spark, data_dir, "release_feeds", RELEASE_FEEDS), f"{wh.root}/_checkpoint")
    return job.result()


def revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricemart.schemas import RELEASE_FEEDS
    from pricemart.streaming.revisions import RevisionStream

    wh = Warehouse(spark, run_dir(spark, "revision_stream"))
    job = RevisionStream(wh)
    job.run(_stream_of(spark, data_dir, "release_feeds", RELEASE_FEEDS), f"{wh.root}/_checkpoint")
    return job.result()


def stream_area_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from pricemart.schemas import DIMENSION_FEEDS
    from pricemart.streaming.areas import AreaStream

    wh, t = open_warehouse(spark, data_dir, "stream_area_upsert", ())
    base = f"{wh.root}/areas_base"
    t.areas.write.parquet(base)
    job = AreaStream(wh, base)
    job.run(_stream_of(spark, data_dir, "area_feeds", DIMENSION_FEEDS), f"{wh.root}/_checkpoint")
    return wh.read("areas")
