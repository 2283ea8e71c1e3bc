"""Physical plans: one JSON parse per staged row, broadcast dimensions, no Python."""

from pricemart import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_parses_json_once_before_the_explode(spark, data_dir):
    fact = jobs.Inputs(spark, data_dir).fact
    fact.collect()  # the final plan shows which shuffles were used twice
    plan = plan_of(fact).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
    assert plan.count("from_json(") == 1
    generate = plan[plan.index("Generate explode"):]
    # Nothing above the explode re-reads the JSON text.
    above = plan[: plan.index("Generate explode")]
    assert "json_data" not in above.split("Generate")[0] or "lengthOfJsonArray" not in above
    assert "Generate explode(results" in generate


def test_index_series_broadcasts_its_dimensions(spark, data_dir):
    plan = plan_of(jobs.index_series(spark, data_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "EqualTo(level,0)" in plan and "EqualTo(city_name,Capital Serrana)" in plan


def test_no_python_in_read_only_jobs(spark, data_dir):
    names = [
        "index_series", "level_series", "current_landings", "revision_cells", "top_categories_month",
        "compound_12m_check", "chained_index", "fact_coverage", "load_counts", "stage_drift",
    ]
    for name in names:
        plan = plan_of(getattr(jobs, name)(spark, data_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
