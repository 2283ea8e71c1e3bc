"""Dispersion, core inflation and the category tree on small rows worked out by hand."""

from pricemart.operators import analytics

CATEGORIES = "category_id long, level int, category_code int, category_name string"


def fact(spark, rows):
    return spark.createDataFrame(
        [(m, c, k, None if x is None else str(x), None if w is None else str(w)) for m, c, k, x, w in rows],
        "month_id int, city_id long, category_id long, month_variation string, month_weight string",
    ).selectExpr("month_id", "city_id", "category_id", "CAST(month_variation AS decimal(18,6)) month_variation", "CAST(month_weight AS decimal(18,6)) month_weight")


def test_dispersion_weights_areas_by_their_general_index(spark):
    categories = spark.createDataFrame([(1, 0, None, "All"), (2, 0, None, "Other"), (5, 1, 1, "Food")], CATEGORIES)
    rows = [(202101, 1, 1, 1, 3), (202101, 2, 1, 1, 1), (202101, 3, 1, None, 0), (202101, 1, 5, 2, 9), (202101, 2, 5, 6, 9), (202101, 3, 5, 7, 9), (202102, 3, 5, 7, 9)]
    found = {tuple(r) for r in analytics.regional_dispersion(fact(spark, rows), categories).collect()}
    # Food: mean (3*2 + 1*6) / 4 = 3, variance (3*1 + 1*9) / 4 = 3
    assert found == {(202101, 1, 2, 0, 0.0), (202101, 5, 2, 1, 1.732051), (202102, 5, 0, 1, None)}


def test_core_inflation_cuts_weight_at_both_ends(spark):
    categories = spark.createDataFrame([(k, 4, k, "x") for k in (1, 2, 3)] + [(9, 1, 9, "x")], CATEGORIES)
    rows = [(202101, 1, 1, -5, 30), (202101, 1, 2, 1, 50), (202101, 1, 3, 10, 20), (202101, 1, 9, 99, 99), (202101, 2, 1, 4, 0)]
    # 20 of 100 go at each end: 10 are left of the first, 50 of the second, none of the third
    (row,) = analytics.core_inflation(fact(spark, rows), categories).collect()
    assert tuple(row)[:3] == (202101, 1, 3) and round(row.rising_share, 6) == 66.666667
    assert row.trimmed_mean == 0.0


def test_tree_links_codes_to_their_prefixes(spark):
    rows = [(1, 0, None, "All"), (2, 1, 1, "Food"), (3, 2, 11, None), (4, 3, 1101, "Rice"), (5, 3, 22, "Lost"), (6, None, 11, "No level"), (7, 2, 11, "Same code")]
    found = {r.category_id: tuple(r)[1:] for r in analytics.category_tree(spark.createDataFrame(rows, CATEGORIES)).collect()}
    assert found == {
        1: (None, 0, "All", 1),
        2: (1, 1, "All > Food", 2),
        3: (2, 2, "All > Food > 3", 1),
        4: (3, 3, "All > Food > 3 > Rice", 0),
        5: (None, 3, "Lost", 0),
        6: (None, None, "No level", 0),
        7: (2, 2, "All > Food > Same code", 0),
    }
