"""Landed HTTP bodies: usability, the landing that counts, and parsing.

A landing is usable when the request returned 200 and its body is a complete,
non-empty JSON array.  The same landing may be delivered more than once with
the same ``feed_id``; those copies are identical, so every count here is a
count of distinct feed ids and no step needs to shuffle bodies to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import utc_wall_time
from pricemart.functions.json import (
    integer_or_null,
    is_json_array,
    is_json_object,
    json_array_size,
)
from pricemart.functions.labels import category_code, category_name
from pricemart.schemas import AREA_LIST, METADATA, RESPONSE

LANDING_KEYS = ("month_id", "city_id")


def rejection_reason(status: str = "http_status", body: str = "body"):
    """First reason a landing cannot be staged, NULL when it is usable."""
    size = json_array_size(body)
    return (
        F.when(F.col(status) != 200, F.lit("status"))
        .when(F.col(body).isNull(), F.lit("no_body"))
        .when(size.isNull(), F.lit("bad_json"))
        .when(size == 0, F.lit("empty"))
    )


def classify_landings(feeds: DataFrame) -> DataFrame:
    """Release landings without their bodies, plus ``reason`` and ``usable``.

    The body is checked once here, map-side; everything downstream works on
    these narrow rows.  A landing store that already holds a ``reason``
    column (computed when the landing arrived) is not read for bodies at all.
    """
    reason = F.col("reason") if "reason" in feeds.columns else rejection_reason()
    return feeds.select(
        "feed_id",
        "month_id",
        "city_id",
        "http_status",
        "fetched_at",
        reason.alias("reason"),
    ).withColumn("usable", F.col("reason").isNull())


def distinct_landings(classified: DataFrame) -> DataFrame:
    """One row per feed_id (copies collapse; they are identical)."""
    return classified.dropDuplicates(["feed_id"])


def current_landings(classified: DataFrame) -> DataFrame:
    """Per (month_id, city_id) with a usable landing: the latest usable one.

    Latest means largest fetched_at, ties to the larger feed_id.  Also counts
    the distinct landings and the usable ones for the pair.
    """
    per_feed = classified.groupBy("month_id", "city_id", "feed_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("usable").alias("usable")
    )
    latest = F.max(F.when(F.col("usable"), F.struct("fetched_at", "feed_id")))
    return (
        per_feed.groupBy("month_id", "city_id")
        .agg(
            latest.alias("cur"),
            F.count("*").alias("landings"),
            F.count_if("usable").alias("usable"),
        )
        .where(F.col("cur").isNotNull())
        .select(
            "month_id",
            "city_id",
            F.col("cur.feed_id").alias("feed_id"),
            F.col("cur.fetched_at").alias("fetched_at"),
            "landings",
            "usable",
        )
    )


def with_reason(feeds: DataFrame) -> DataFrame:
    """Landings with their rejection reason attached, for a landing store."""
    return feeds.withColumn("reason", rejection_reason())


def reject_landings(feeds: DataFrame) -> DataFrame:
    """One row per distinct unusable landing with the first reason that applies."""
    return (
        classify_landings(feeds)
        .where(~F.col("usable"))
        .dropDuplicates(["feed_id"])
        .select("feed_id", "month_id", "city_id", "http_status", "fetched_at", "reason")
    )


def response_variables(feeds: DataFrame, validated: bool = False) -> DataFrame:
    """Array bodies to one row per variable object.

    Keeps the request columns; ``json_data`` is the variable's ``resultados``
    subtree as JSON text.  Only landings with status 200 and an array body are
    read; an empty array yields no rows.  ``validated`` skips that test for
    landings already known usable, so their bodies are not scanned twice.
    """
    readable = feeds if validated else feeds.where((F.col("http_status") == 200) & is_json_array("body"))
    return readable.select(
        "feed_id",
        "month_id",
        "city_id",
        "fetched_at",
        "api_url",
        F.inline(F.from_json("body", RESPONSE)),
    ).select(
        "feed_id",
        "month_id",
        "city_id",
        "fetched_at",
        integer_or_null("id", "int").alias("aggregate_id"),
        F.col("variavel").alias("aggregate_name"),
        F.col("unidade").alias("unit"),
        F.col("resultados").alias("json_data"),
        "api_url",
    )


def read_responses(feeds: DataFrame) -> DataFrame:
    """Parsed release bodies, one row per (feed_id, variable); copies count once."""
    return response_variables(feeds).dropDuplicates(["feed_id", "aggregate_id"])


def read_areas(area_feeds: DataFrame) -> DataFrame:
    """Area lists to one row per listed entry, in body order (0-based entry_pos)."""
    readable = area_feeds.where((F.col("http_status") == 200) & is_json_array("body"))
    return readable.select(
        "feed_id",
        "fetched_at",
        F.posexplode(F.from_json("body", AREA_LIST)).alias("entry_pos", "e"),
    ).select(
        "feed_id",
        "fetched_at",
        "entry_pos",
        integer_or_null("e.id").alias("city_id"),
        F.col("e.nome").alias("city_name"),
        F.col("e.nivel.id").alias("level_id"),
        F.col("e.id").alias("id_text"),
    )


def read_categories(metadata_feeds: DataFrame) -> DataFrame:
    """Metadata to one row per category of the first classification.

    Labels are split into code and name (see :mod:`pricemart.functions.labels`).
    """
    readable = metadata_feeds.where((F.col("http_status") == 200) & is_json_object("body"))
    cats = F.get(F.from_json("body", METADATA)["classificacoes"], 0)["categorias"]
    return readable.select(
        "feed_id", "fetched_at", F.posexplode(cats).alias("entry_pos", "c")
    ).select(
        "feed_id",
        "fetched_at",
        "entry_pos",
        integer_or_null("c.id").alias("category_id"),
        F.col("c.nome").alias("label"),
        category_code("c.nome").alias("category_code"),
        category_name("c.nome").alias("category_name"),
        integer_or_null("c.nivel", "int").alias("level"),
        F.col("c.id").alias("id_text"),
        F.col("c.nivel").alias("level_text"),
    )


def landing_audit_time(fetched_at: str = "fetched_at"):
    """A landing's fetch time as the UTC wall time stored in audit columns."""
    return utc_wall_time(fetched_at)
