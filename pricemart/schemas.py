"""Payload and table schemas, table keys and the variable-to-measure map."""

from __future__ import annotations

from pyspark.sql import types as T

# Published variables and the fact column each one fills.
MEASURE_BY_VARIABLE: dict[int, str] = {
    63: "month_variation",
    69: "year_to_date_variation",
    2265: "twelve_month_variation",
    66: "month_weight",
}
USED_VARIABLES: tuple[int, ...] = tuple(MEASURE_BY_VARIABLE)
# Fact measure columns in their stored order.
FACT_MEASURES: tuple[str, ...] = (
    "month_variation",
    "year_to_date_variation",
    "twelve_month_variation",
    "month_weight",
)

MEASURE_TYPE = T.DecimalType(18, 6)
# Wide enough to hold any published value text exactly before averaging.
VALUE_TYPE = T.DecimalType(30, 12)

# --- payloads -------------------------------------------------------------
# Ids and levels are read as strings and cast afterwards: from_json turns a
# quoted "63" into NULL when the field is declared numeric.

AREA_LIST = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("nome", T.StringType()),
            T.StructField(
                "nivel",
                T.StructType(
                    [T.StructField("id", T.StringType()), T.StructField("nome", T.StringType())]
                ),
            ),
        ]
    )
)

METADATA = T.StructType(
    [
        T.StructField(
            "classificacoes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "categorias",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("id", T.StringType()),
                                        T.StructField("nome", T.StringType()),
                                        T.StructField("nivel", T.StringType()),
                                    ]
                                )
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)

# A release body: one object per variable.  Declaring `resultados` as a string
# keeps the whole subtree as JSON text, including fields we do not know about.
RESPONSE = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("variavel", T.StringType()),
            T.StructField("unidade", T.StringType()),
            T.StructField("resultados", T.StringType()),
        ]
    )
)

# The content of `resultados`, as stored in raw_stage.json_data.  Maps keep
# document order, so "first key" means the first key as sent.
RESULTS = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "classificacoes",
                T.ArrayType(
                    T.StructType(
                        [T.StructField("categoria", T.MapType(T.StringType(), T.StringType()))]
                    )
                ),
            ),
            T.StructField(
                "series",
                T.ArrayType(
                    T.StructType([T.StructField("serie", T.MapType(T.StringType(), T.StringType()))])
                ),
            ),
        ]
    )
)

# --- landed feeds ---------------------------------------------------------

RELEASE_FEEDS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DIMENSION_FEEDS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# --- stored tables ----------------------------------------------------------

AREAS = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CATEGORY_DIM = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.IntegerType()),
        T.StructField("category_id_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("month_abbr", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

RAW_STAGE = T.StructType(
    [
        T.StructField("month_id", T.IntegerType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("aggregate_id", T.IntegerType()),
        T.StructField("aggregate_name", T.StringType()),
        T.StructField("json_data", T.StringType()),
        T.StructField("api_url", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("month_id", T.IntegerType()),
        T.StructField("month_date", T.DateType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
    ]
    + [T.StructField(m, MEASURE_TYPE) for m in FACT_MEASURES]
)

# What each column holds, kept with the stored tables.
_LOADED = {"created_at": "when the row was first loaded (UTC)", "updated_at": "when the row last changed (UTC)"}
_COMMENTS: dict[str, dict[str, str]] = {
    "areas": {"city_id": "id of the metropolitan area", "city_name": "current name of the area", **_LOADED},
    "category_dim": {
        "category_id": "id of the product category",
        "category_code": "number that begins the label; it continues the code of the parent category",
        "category_id_name": "full label as published: code, dot, name",
        "category_name": "name without the code",
        "level": "depth in the classification, 0 for the general index",
        **_LOADED,
    },
    "calendar_days": {
        "date": "the day",
        "month": "month of the year, 1 to 12",
        "month_name": "English name of the month",
        "month_abbr": "first three letters of the month's name",
        "year": "calendar year",
    },
    "raw_stage": {
        "month_id": "period of the published values, YYYYMM",
        "city_id": "area that was asked for",
        "aggregate_id": "id of the published variable",
        "aggregate_name": "name of the published variable",
        "json_data": "the variable's results as received, a JSON array",
        "api_url": "address that the results came from",
        **_LOADED,
    },
    "fact": {
        "month_id": "period, YYYYMM",
        "month_date": "first day of the period",
        "city_id": "metropolitan area",
        "category_id": "product category",
        "month_variation": "price change over the month, in percent",
        "year_to_date_variation": "price change since December, in percent",
        "twelve_month_variation": "price change over twelve months, in percent",
        "month_weight": "weight of the category in the area's basket, in percent",
    },
}


def _commented(table: str, schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, {"comment": _COMMENTS[table][f.name]}) for f in schema])


STORED_TABLES: dict[str, T.StructType] = {
    name: _commented(name, schema)
    for name, schema in (
        ("areas", AREAS),
        ("category_dim", CATEGORY_DIM),
        ("calendar_days", CALENDAR_DAYS),
        ("raw_stage", RAW_STAGE),
        ("fact", FACT),
    )
}

# Columns of the fact that refer to a dimension.
REFERENCES: dict[tuple[str, str], str] = {
    ("fact", "month_date"): "calendar_days.date",
    ("fact", "city_id"): "areas.city_id",
    ("fact", "category_id"): "category_dim.category_id",
}

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "areas": ("city_id",),
    "category_dim": ("category_id",),
    "calendar_days": ("date",),
    "raw_stage": ("month_id", "city_id", "aggregate_id"),
    "fact": ("month_id", "city_id", "category_id"),
}

# Tables replaced one period at a time; the others are written whole.
PERIOD_TABLES = ("raw_stage", "fact")

# Declared text lengths, in characters.
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("areas", "city_name", 100),
    ("category_dim", "category_id_name", 100),
    ("category_dim", "category_name", 2000),
    ("calendar_days", "month_name", 20),
    ("calendar_days", "month_abbr", 3),
    ("raw_stage", "aggregate_name", 100),
    ("raw_stage", "api_url", 2000),
)

# Release request URL; {period} and {city} are filled per request.
RELEASE_URL_TEMPLATE = (
    "https://dados.estatistica-exemplo.invalid/api/v3/agregados/8123/periodos/{period}"
    "/variaveis/63|69|2265|66?localidades=A7[{city}]&classificacao=415[all]"
)

FIRST_PERIOD = 202001
LAST_PERIOD = 202701
