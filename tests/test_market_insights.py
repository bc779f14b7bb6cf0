"""Baskets, places, names and forecasts on made-up rows and against plain Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from starmart.functions.text import tidy_name, without_accents
from starmart.operators import baskets, history, places
from starmart.plans.base import dim_product, lines


def bundles_by_hand(rows):
    orders = defaultdict(set)
    for order, product in rows:
        orders[order].add(product)
    known = [{p for p in items if p is not None} for items in orders.values()]
    counts = Counter(c for items in known for n in range(1, len(items) + 1) for c in combinations(sorted(items), n))
    total = len(orders)
    return {
        ",".join(c): (len(c), n, n / total / math.prod(counts[p,] / total for p in c)) for c, n in counts.items() if len(c) > 1 and n > 1
    }


def as_bundles(found):
    return {r["product_ids"]: (r["n_products"], r["n_orders"], pytest.approx(r["lift"])) for r in found.collect()}


def test_bundles_equal_counting_all_subsets(spark):
    rng = random.Random(4)
    rows = [(f"o{o}", f"p{int(rng.expovariate(0.3))}") for o in range(150) for _ in range(rng.randint(1, 7))] + [("o1", None), ("o900", None)]
    table = spark.createDataFrame(rows, "order_id string, product_id string")
    expected = bundles_by_hand(rows)
    assert any(n >= 4 for n, _, _ in expected.values())
    assert as_bundles(baskets.product_bundles(table)) == expected
    alone = table.where("order_id = 'o2'")
    assert baskets.product_bundles(alone).count() == 0 and baskets.product_bundles(table.where("false")).count() == 0


def test_bundles_of_the_sales_equal_counting(spark):
    sold = lines(spark, data_dir("sf0.1"))
    rows = [tuple(r) for r in sold.select("order_id", "product_id").collect()]
    assert as_bundles(baskets.product_bundles(sold)) == bundles_by_hand(rows)


def test_nearest_places_across_date_line_and_poles(spark):
    rng = np.random.default_rng(2)
    spots = np.concatenate([
        np.c_[rng.normal(-23.5, 0.05, 300), rng.normal(-46.6, 0.05, 300)],
        np.c_[rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60)],
        [[10, 179.99], [10, -179.99], [90, 0], [90, 120], [-90, 5], [95, 10]],
        [[-23.5, -46.6]] * 40,
    ])
    targets = [(f"t{i:03}", float(a), float(b)) for i, (a, b) in enumerate(spots)] + [("none", None, None)]
    points = [(f"p{i:03}", float(a), float(b)) for i, (a, b) in enumerate(spots[::-1][:200])] + [("far", 0.0, 0.0)]
    cast = lambda rows, name: spark.createDataFrame(rows, f"{name} string, lat double, lng double")
    found = places.nearest_places(cast(points, "point"), cast(targets, "target"), 5)

    def km(a, b):
        (p, x), (q, y) = ((math.radians(v) for v in s) for s in (a, b))
        half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))

    got = defaultdict(dict)
    for r in found.collect():
        got[r["point"]][r["rank"]] = (r["target"], r["km"])
    for name, *spot in points:
        best = sorted((round(km(spot, t[1:]), 6), t[0]) for t in targets[:-1])[:5]
        assert [round(got[name][r][1], 6) for r in range(1, 6)] == pytest.approx([b[0] for b in best], abs=2e-6), name
        assert {t for t, _ in got[name].values()} == {b[1] for b in best} or len({b[0] for b in best}) < 5
    assert places.nearest_places(cast(points, "point"), cast(targets[:3], "target"), 5).count() == 3 * len(points)


def test_names_without_accents(spark):
    names = ["São  Paulo", " NIŠ", "nis", "Łódź", "ñuble", "ÇA va"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(without_accents(tidy_name(F.col("n")))).collect()
    assert [r[0] for r in rows] == ["sao paulo", "nis", "nis", "łodz", "nuble", "ca va"]


def test_forecast_beats_last_month(spark):
    """Up to five months held out at four points of the history, against repeating the last known month."""
    root = data_dir("sf0.1")
    months = history.category_months(lines(spark, root), dim_product(spark, root)).persist()
    november, totals = 2023 * 12 + 10, np.zeros(2)
    for last in (2022 * 12 + 11, 2023 * 12 + 2, 2023 * 12 + 5, 2023 * 12 + 8):
        known = months.where(F.col("month") <= last)
        ahead = history.forecast_months(known, 5).select("category", (F.col("year") * 12 + F.col("month") - 1).alias("month"), F.col("revenue").alias("forecast"))
        same = known.where(F.col("month") == last).select("category", F.col("revenue").alias("same"))
        both = ahead.where(F.col("month") <= november).join(months, ["category", "month"], "left").join(same, "category", "left").fillna(0.0, ["revenue", "same"])
        missed = [float(x) for x in both.agg(F.sum(F.abs(F.col("forecast") - F.col("revenue"))), F.sum(F.abs(F.col("same") - F.col("revenue")))).first()]
        assert missed[0] < missed[1]
        totals += missed
    assert totals[0] < 0.85 * totals[1]


def test_forecast_follows_season_and_growth(spark):
    """A made-up category that grows by 10 a month and doubles every November."""
    revenue = lambda m: (1000.0 + 10 * m) * (2 if m % 12 == 10 else 1)
    rows = [("c", 2020 * 12 + m, revenue(m)) for m in range(40)] + [("new", 2020 * 12 + 39, 50.0), (None, 2020 * 12 + 3, 5.0)]
    found = history.forecast_months(spark.createDataFrame(rows, "category string, month int, revenue double"), 12)
    by_month = {(r["year"], r["month"]): float(r["revenue"]) for r in found.where("category = 'c'").collect()}
    assert by_month[2023, 11] == pytest.approx(revenue(46), rel=0.1) and by_month[2023, 6] == pytest.approx(revenue(41), rel=0.06)
    assert found.count() == 36 and found.where("revenue < 0").isEmpty()
    one = spark.createDataFrame([("c", 5, 7.0)], "category string, month int, revenue double")
    assert [float(r["revenue"]) for r in history.forecast_months(one, 2).collect()] == [7.0, 7.0]


def test_price_before_sale_over_days_and_ties(spark):
    """Made-up sales of one product: two prices at one time, a missing price, and a day without sales between."""
    at = lambda text: dt.datetime.fromisoformat(text) if text else None
    rows = [
        ("a", at("2021-01-01 10:00"), 5), ("b", at("2021-01-01 10:00"), 4), ("c", at("2021-01-01 12:00"), None), ("d", at("2021-01-03 09:00"), 7),
        ("d", at("2021-01-03 09:00"), 7), ("e", at("2021-01-04 00:00"), 6), ("f", None, 6),
    ]
    table = spark.createDataFrame(rows, "order_id string, purchased_at timestamp_ntz, price int")
    table = table.selectExpr("order_id", "purchased_at", "cast(price as decimal(18,2)) price", "'p' product_id", "'s' seller_id")
    found = Counter((r["order_id"], r["previous_price"] and int(r["previous_price"])) for r in history.price_before_sale(table).collect())
    assert found == Counter({("a", None): 1, ("b", None): 1, ("c", 4): 1, ("d", 4): 2, ("e", 7): 1, ("f", None): 1})


def test_planted_break_is_found(spark):
    """A made-up seller that takes off on a day, among days without sales, and one that sells the same every day."""
    rows = [("up", f"2021-01-{d:02} 10:00:00", 10 if d < 20 else 90) for d in range(1, 31) if d % 3] + [("flat", f"2021-01-{d:02} 00:00:00", 5) for d in range(1, 31)]
    rows.append(("up", "1970-01-01 00:00:00", 10_000))
    table = spark.createDataFrame(rows, "seller_id string, at string, price int").selectExpr("seller_id", "cast(at as timestamp_ntz) purchased_at", "cast(price as decimal(18,2)) price")
    [row] = history.seller_revenue_break(table).collect()
    assert (row["seller_id"], row["break_day"]) == ("up", dt.date(2021, 1, 20)) and row["mean_after"] > 50 > row["mean_before"]
