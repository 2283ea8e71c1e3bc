"""Approximate and model-based jobs against exact or brute-force answers."""

import math

import pandas as pd
from pyspark.sql import functions as F

from pricemart.operators import analytics
from pricemart.operators.fact import fact_of
from pricemart.sources.tables import read_table


def fact_and_dims(spark, data_dir):
    return fact_of(read_table(spark, data_dir, "raw_stage")), read_table(spark, data_dir, "category_dim")


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    fact, cats = fact_and_dims(spark, data_dir)
    got = {(r.month_id, r.level): r for r in analytics.approx_variation_quantiles(fact, cats).collect()}
    kept = fact.join(cats.select("category_id", "level"), "category_id").where("month_variation is not null")
    exact = kept.select("month_id", "level", F.col("month_variation").cast("double").alias("v")).toPandas()
    assert set(got) == set(exact.groupby(["month_id", "level"]).groups)
    for (m, lv), grp in exact.groupby(["month_id", "level"]):
        values = sorted(grp["v"])
        n = len(values)
        assert got[(m, lv)].n == n
        for q, answer in ((0.1, got[(m, lv)].p10), (0.5, got[(m, lv)].p50), (0.9, got[(m, lv)].p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks, f"{answer} is not a kept value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_series_within_five_percent(spark, data_dir):
    fact, _ = fact_and_dims(spark, data_dir)
    est = {r.month_id: r.series_estimate for r in analytics.approx_distinct_series(fact).collect()}
    exact = {
        r.month_id: r.n
        for r in fact.groupBy("month_id").agg(F.count_distinct("city_id", "category_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def brute_force_forecast(pdf: pd.DataFrame, prior_months=3.0) -> dict:
    out = {}
    for (city, cat), grp in pdf.groupby(["city_id", "category_id"]):
        grp = grp.dropna(subset=["v"])
        if grp.empty:
            continue
        last = int(grp["month_id"].max())
        y, m = divmod(last, 100)
        nxt = y * 100 + m + 1 if m < 12 else (y + 1) * 100 + 1
        out[(city, cat)] = (nxt, len(grp), float(grp["v"].sum()) / (len(grp) + prior_months))
    return out


def test_forecast_equals_brute_force_and_holds_out(spark, data_dir):
    fact, _ = fact_and_dims(spark, data_dir)
    got = {
        (r.city_id, r.category_id): (r.forecast_month, r.history, r.forecast)
        for r in analytics.next_month_forecast(fact).collect()
    }
    pdf = fact.select("city_id", "category_id", "month_id", F.col("month_variation").cast("double").alias("v")).toPandas()
    expected = brute_force_forecast(pdf)
    assert set(got) == set(expected)
    for k, (m, n, f) in expected.items():
        assert got[k][0] == m and got[k][1] == n and abs(got[k][2] - f) < 1e-9
    # Held out: forecast each series' last month from the months before it.
    known = pdf.dropna()
    last = known.groupby(["city_id", "category_id"])["month_id"].transform("max")
    train, test = known[known["month_id"] < last], known[known["month_id"] == last]
    held = brute_force_forecast(train)
    last_seen = train.sort_values("month_id").groupby(["city_id", "category_id"])["v"].last()
    truth = test.set_index(["city_id", "category_id"])["v"]
    keys = [k for k in truth.index if k in held]
    assert len(keys) > 20
    err_model = sum(abs(held[k][2] - truth[k]) for k in keys)
    err_last = sum(abs(last_seen[k] - truth[k]) for k in keys)
    err_zero = sum(abs(truth[k]) for k in keys)
    assert err_model < err_last
    assert err_model <= 1.05 * err_zero
