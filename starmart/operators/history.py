"""Sales in time: the price before each sale, breaks in a seller's revenue, and what the coming months may bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import as_money

#: Purchases at this moment carry no real time.
NO_TIME = "1970-01-01 00:00:00"


def timed(lines: DataFrame) -> DataFrame:
    """Lines with a price and a real time of purchase."""
    return lines.where(F.col("price").isNotNull() & (F.col("purchased_at") != F.to_timestamp_ntz(F.lit(NO_TIME))))


def price_before_sale(lines: DataFrame) -> DataFrame:
    """Every line beside the last price that its product sold for at an earlier time.

    Of several prices at that time the lowest counts. A product's times are ordered within
    each day, and one row per product and day hands the last price on to later days, so
    a product that sells all the time is dealt over many tasks. Lines then look up their
    own product and time.
    """
    day = F.to_date("at")
    sold = lines.where("purchased_at is not null and product_id is not null")
    times = sold.groupBy("product_id", F.col("purchased_at").alias("at")).agg(F.min("price").alias("price")).withColumn("day", day)
    priced = F.when(F.col("price").isNotNull(), F.struct("at", "price"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("product_id", "day").agg(F.max(priced).alias("closing"))
    days = days.select("product_id", "day", F.last("closing", ignorenulls=True).over(before("product_id").orderBy("day")).alias("opening"))
    today = F.last(priced, ignorenulls=True).over(before("product_id", "day").orderBy("at"))
    found = times.withColumn("today", today).join(days, ["product_id", "day"])
    found = found.select(F.col("product_id").alias("_product"), F.col("at").alias("_at"), F.coalesce("today", "opening").alias("_previous"))
    joined = lines.join(found, (F.col("product_id") == F.col("_product")) & (F.col("purchased_at") == F.col("_at")), "left")
    return joined.select(
        "order_id", "product_id", "seller_id", "purchased_at", "price",
        F.col("_previous.at").alias("previous_at"), F.col("_previous.price").alias("previous_price"),
        as_money(F.col("price") - F.col("_previous.price")).alias("price_change"),
    )


def seller_revenue_break(lines: DataFrame) -> DataFrame:
    """Per seller the day that best parts its daily revenue into two levels.

    The best day leaves the smallest sum of squares around the means of both sides, which is the
    largest sum of each side's squared revenue over its days. Between two days with
    sales that sum is largest at an end, so only days with sales and the days after them are tried, and
    a seller has at most two rows per day of the calendar. Sellers with the same revenue on all days are left out.
    """
    daily = timed(lines).groupBy("seller_id", F.to_date("purchased_at").alias("day")).agg(F.sum("price").cast("double").alias("revenue"))
    span = daily.agg(F.min("day").alias("first"), F.date_diff(F.max("day"), F.min("day")).alias("last"))
    placed = daily.join(F.broadcast(span)).withColumn("n", F.date_diff("day", "first"))
    in_time = Window.partitionBy("seller_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("seller_id")
    summed = placed.withColumns({
        "before": F.coalesce(F.sum("revenue").over(in_time), F.lit(0.0)),
        "total": F.sum("revenue").over(whole),
        "squares": F.sum(F.col("revenue") * F.col("revenue")).over(whole),
    })
    # A split is the number of days before it and the revenue of those days.
    splits = F.array(F.struct("n", "before"), F.struct((F.col("n") + 1).alias("n"), (F.col("before") + F.col("revenue")).alias("before")))
    tried = summed.select("seller_id", "first", "total", "squares", (F.col("last") + 1).alias("days"), F.inline(splits)).where("n > 0 and n < days")
    after = F.col("total") - F.col("before")
    explained = F.pow("before", F.lit(2)) / F.col("n") + F.pow(after, F.lit(2)) / (F.col("days") - F.col("n"))
    best = F.max(F.struct(explained.alias("explained"), (-F.col("n")).alias("earliest"), "before", "total", "squares", "days", "first"))
    found = tried.groupBy("seller_id").agg(best.alias("b")).select("seller_id", "b.*").withColumn("n", -F.col("earliest"))
    level = F.pow("total", F.lit(2)) / F.col("days")
    return found.where(F.col("squares") - level > 1e-9 * F.col("squares")).select(
        "seller_id",
        F.date_add("first", F.col("n")).alias("break_day"),
        (F.col("before") / F.col("n")).alias("mean_before"),
        ((F.col("total") - F.col("before")) / (F.col("days") - F.col("n"))).alias("mean_after"),
        ((F.col("explained") - level) / (F.col("squares") - level)).alias("strength"),
    )


# ---- forecast

#: How fast level and trend follow new months; the pair that would have forecast a category's past best is used.
LEVEL_RATES, TREND_RATES = (0.05, 0.1, 0.2, 0.35), (0.0, 0.1)
#: The share of a trend that lasts from one month to the next.
DAMPING = 0.9


def category_months(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per category and ``month``, counted in months since year 0."""
    month = F.year("purchased_at") * 12 + F.month("purchased_at") - 1
    sold = timed(lines).groupBy("product_id", month.alias("month")).agg(F.sum("price").alias("revenue"))
    named = sold.join(dim_product.select("product_id", "category"), "product_id", "left")
    return named.groupBy("category", "month").agg(F.sum("revenue").cast("double").alias("revenue"))


def month_factors(months: DataFrame) -> DataFrame:
    """One row with ``season``: for each month of the year its usual share of the mean month around it.

    All categories count together, as a single one has few sales per month. The table has one row
    per calendar month, however many sales there are. Months that are not yet in the middle of a full year have no factor.
    """
    around = Window.orderBy("month").rowsBetween(-6, 6)
    total = months.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    ends = F.first("revenue").over(around) + F.last("revenue").over(around)
    mean = (F.sum("revenue").over(around) - ends / 2) / 12
    whole = F.max("month").over(around) - F.min("month").over(around) == 12
    ratios = total.select((F.col("month") % 12).alias("of_year"), F.when(whole & (F.count("month").over(around) == 13) & (mean > 0), F.col("revenue") / mean).alias("ratio"))
    factors = ratios.groupBy("of_year").agg(F.avg("ratio").alias("factor")).where("factor > 0")
    return factors.agg(F.map_from_entries(F.collect_list(F.struct("of_year", "factor"))).alias("season"))


def forecast_months(months: DataFrame, horizon: int) -> DataFrame:
    """Forecasts for the ``horizon`` months after the last one of :func:`category_months`.

    Each category's months, empty ones as 0, are divided by their season and folded into a level and a
    damped trend. ``typical_miss`` is the mean absolute error that the same rule made one month ahead in the past.
    """
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    history = months.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("sold"))
    known = history.join(F.broadcast(span)).join(F.broadcast(month_factors(months)))
    factor = lambda month: F.coalesce(F.try_element_at("season", (month % 12).cast("int")), F.lit(1.0))
    tidy = F.transform(
        F.sequence("first", "last"),
        lambda m: F.struct((F.coalesce(F.try_element_at("sold", m), F.lit(0.0)) / factor(m)).alias("revenue"), factor(m).alias("factor")),
    )
    rates = F.array(*(F.struct(F.lit(a).alias("level_rate"), F.lit(b).alias("trend_rate")) for a in LEVEL_RATES for b in TREND_RATES))
    tried = known.withColumn("months", tidy).select("*", F.inline(rates))

    def follow(state: Column, month: Column) -> Column:
        trend = DAMPING * state["trend"]
        miss = month["revenue"] - state["level"] - trend
        return F.struct(
            (state["level"] + trend + F.col("level_rate") * miss).alias("level"),
            (trend + F.col("level_rate") * F.col("trend_rate") * miss).alias("trend"),
            (state["missed"] + F.abs(miss) * month["factor"]).alias("missed"),
        )

    start = F.struct(F.col("months")[0]["revenue"].alias("level"), F.lit(0.0).alias("trend"), F.lit(0.0).alias("missed"))
    folded = tried.withColumn("state", F.aggregate(F.slice("months", 2, F.size("months")), start, follow))
    best = F.min_by(F.struct("state.*", "last", "season", F.size("months").alias("n")), F.struct("state.missed", "level_rate", "trend_rate"))
    chosen = folded.groupBy("category").agg(best.alias("b")).select("category", "b.*")
    ahead = chosen.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("month", F.col("last") + F.col("months_ahead"))
    lasting = DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("months_ahead"))) / (1 - DAMPING)
    expected = F.greatest((F.col("level") + F.col("trend") * lasting) * factor(F.col("month")), F.lit(0.0))
    return ahead.select(
        "category",
        F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
        "months_ahead",
        as_money(F.round(expected, 2)).alias("revenue"),
        as_money(F.round(F.col("missed") / F.greatest(F.col("n") - 1, F.lit(1)), 2)).alias("typical_miss"),
    )


def revenue_forecast(lines: DataFrame, dim_product: DataFrame, horizon: int = 6) -> DataFrame:
    """Each category's delivered revenue in the ``horizon`` months from the latest one with sales on.

    The latest month is forecast too: many of its orders are still on their way, so its
    delivered revenue isn't final and would pull the forecast down.
    """
    months = category_months(lines, dim_product)
    latest = months.agg(F.max("month").alias("latest"))
    return forecast_months(months.join(F.broadcast(latest), F.col("month") < F.col("latest")).drop("latest"), horizon)
