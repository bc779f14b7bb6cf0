"""Customer segmentation: features, standardisation, k-means, silhouette and segment reports.

Points stay distributed. Only bounded results reach the driver: the feature
moments (one row) and at most k centres or per-segment sums per iteration, as in
MLlib's own k-means. Iterative algorithms checkpoint their points into the shared
checkpoint folder, so each iteration rereads a short plan and a lost executor
recomputes nothing older than the checkpoint.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import half_up_div
from starmart.sources.parquet import read_text, write_bytes

FEATURES = ("f_lines", "f_revenue", "f_avg_price")
SCALED = ("z_lines", "z_revenue", "z_avg_price")
CENTRE = ("c_lines", "c_revenue", "c_avg_price")

# Segment names, assigned from the segments' mean measures (never from their numbers).
PREMIUM, RECURRING, OCCASIONAL = "Premium", "Recurrente", "Ocasional"

Centres = dict[int, tuple[float, ...]]


class SegmentationError(ValueError):
    """Input that segmentation cannot use, such as a NULL feature."""


def feature_vectors(profile: DataFrame, key: str = "customer_id", keep: Sequence[str] = ()) -> DataFrame:
    """The three already rounded profile measures as doubles, for rows with no NULL measure.

    ``keep`` names profile columns to carry along.
    """
    return profile.where(F.col("revenue").isNotNull() & F.col("avg_price").isNotNull()).select(
        key,
        *keep,
        F.col("n_lines").cast("double").alias("f_lines"),
        F.col("revenue").cast("double").alias("f_revenue"),
        F.col("avg_price").cast("double").alias("f_avg_price"),
    )


def _cents(col: str, decimals: int) -> Column:
    """A feature with at most ``decimals`` places as an exact whole number of its smallest unit."""
    return (F.col(col).cast(f"decimal(38,{decimals})") * (10**decimals)).cast("decimal(38,0)")


def feature_moments(
    features: DataFrame, cols: Sequence[str] = FEATURES, decimals: int = 2
) -> list[tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each feature, in units of ``10**-decimals``.

    The features are counts and money rounded to cents, so with ``decimals = 2``
    each value is an exact whole number of cents. One aggregation gives the exact
    sums ``S1`` and ``S2`` of the cents and their squares; then the mean is
    ``S1 / n`` and the variance ``(n S2 - S1^2) / (n (n - 1))``, whose numerator is
    exact. This avoids cancellation and does not depend on summation order.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        cents = _cents(c, decimals)
        aggs += [
            F.sum(cents).alias(f"s1_{c}"),
            F.sum(cents * cents).alias(f"s2_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"null_{c}"),
        ]
    row = features.agg(*aggs).first()
    bad = [c for c in cols if row[f"null_{c}"]]
    if bad:
        raise SegmentationError(f"NULL values in features {bad}")
    n = int(row["n"])
    moments: list[tuple[float | None, float | None]] = []
    for c in cols:
        if n == 0:
            moments.append((None, None))
            continue
        s1, s2 = int(row[f"s1_{c}"]), int(row[f"s2_{c}"])
        mean = float(s1) / float(n)
        spread = n * s2 - s1 * s1
        sd = math.sqrt(float(spread) / float(n * (n - 1))) if n > 1 and spread > 0 else 0.0
        moments.append((mean, sd))
    return moments


def standardise(
    features: DataFrame,
    moments: Sequence[tuple[float | None, float | None]],
    cols: Sequence[str] = FEATURES,
    out: Sequence[str] = SCALED,
    keep: Sequence[str] = ("customer_id",),
    decimals: int = 2,
) -> DataFrame:
    """``(x - mean) / sd`` per column, in the units of :func:`feature_moments`.

    A zero or undefined deviation gives 0 for every row.
    """
    exprs = []
    for c, o, (mean, sd) in zip(cols, out, moments):
        if mean is None or sd is None or sd != sd or sd == 0.0:
            exprs.append(F.lit(0.0).alias(o))
        else:
            exprs.append(((_cents(c, decimals).cast("double") - F.lit(mean)) / F.lit(sd)).alias(o))
    return features.select(*keep, *exprs)


def scaled_features(features: DataFrame, key: str = "customer_id", keep: Sequence[str] = ()) -> DataFrame:
    """Standardised features (z-scores with the sample deviation), one row per key."""
    return standardise(features, feature_moments(features), keep=(key, *keep))


def squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of the point in ``cols`` to a literal centre."""
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(centres: Centres, cols: Sequence[str] = SCALED) -> Column:
    """Segment number of the nearest centre; ties go to the lower number. NULL without centres."""
    ids = sorted(centres)
    if not ids:
        return F.lit(None).cast("int")
    dists = [squared_distance(cols, centres[i]) for i in ids]
    if len(ids) == 1:
        return F.lit(ids[0])
    best = F.least(*dists)
    expr = F.when(dists[0] == best, F.lit(ids[0]))
    for i, d in zip(ids[1:-1], dists[1:-1]):
        expr = expr.when(d == best, F.lit(i))
    return expr.otherwise(F.lit(ids[-1]))


def assign(points: DataFrame, centres: Centres, cols: Sequence[str] = SCALED) -> DataFrame:
    return points.withColumn("segment", nearest_centre(centres, cols).cast("int"))


def centre_means(assigned: DataFrame, cols: Sequence[str] = SCALED, decimals: int | None = None) -> Centres:
    """Mean point of each non-empty segment, optionally rounded in Spark to ``decimals``."""
    aggs = []
    for c in cols:
        m = F.avg(c)
        aggs.append((F.round(m, decimals) if decimals is not None else m).alias(c))
    rows = assigned.groupBy("segment").agg(*aggs).collect()
    return {int(r["segment"]): tuple(float(r[c]) for c in cols) for r in rows}


def revenue_bands(points: DataFrame, column: str = "z_revenue", cut: float = 0.5) -> DataFrame:
    """Initial segments: ``<= -cut`` is 0, ``<= cut`` is 1, the rest 2."""
    band = F.when(F.col(column) <= -cut, 0).when(F.col(column) <= cut, 1).otherwise(2)
    return points.withColumn("segment", band.cast("int"))


def _stable(points: DataFrame) -> DataFrame:
    """Points written to the shared checkpoint folder, cutting their lineage."""
    from starmart.session import reliable

    return reliable(points)


def kmeans_repeatable(points: DataFrame, cols: Sequence[str] = SCALED, iterations: int = 5, decimals: int = 9) -> tuple[DataFrame, Centres]:
    """Deterministic Lloyd's k-means with three revenue-band starts.

    Start from the means of the bands of :func:`revenue_bands`; then ``iterations``
    times assign each point to its nearest centre (ties to the lower number) and
    recompute centres as means rounded to ``decimals`` places, dropping empty ones;
    then assign once more. Rounding makes the result independent of summation
    order, so any engine and any partitioning reproduce it.

    Returns the assigned points and the final centres.
    """
    pts = _stable(points)
    centres = centre_means(revenue_bands(pts), cols)
    for _ in range(iterations):
        centres = centre_means(assign(pts, centres, cols), cols, decimals)
    return assign(pts, centres, cols), centres


def with_centres(assigned: DataFrame, centres: Centres, out: Sequence[str] = CENTRE) -> DataFrame:
    """Attach each point's segment centre coordinates as columns."""
    exprs = []
    for j, o in enumerate(out):
        own = [F.when(F.col("segment") == seg, F.lit(float(c[j]))) for seg, c in sorted(centres.items())]
        exprs.append(F.coalesce(*own, F.lit(None).cast("double")).alias(o))
    return assigned.select("*", *exprs)


def kmeans_mllib(
    points: DataFrame,
    cols: Sequence[str] = SCALED,
    k: int = 3,
    seed: int = 42,
    key: str = "customer_id",
    layout_partitions: int = 64,
    tolerance: float = 1e-7,
) -> tuple[DataFrame, Centres]:
    """MLlib k-means (k-means|| start, seed), refined to an exact Lloyd fixed point.

    MLlib's seeded start samples per partition, so the points are first laid out
    deterministically: range-partitioned on ``key`` into ``layout_partitions`` and sorted
    there. The same data then gives the same centres on any cluster. MLlib stops after a
    fixed number of steps or when centres move little; the refinement goes on until no
    coordinate of a centre moves by more than ``tolerance``. Without points there are no centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    laid_out = _stable(points.repartitionByRange(layout_partitions, key).sortWithinPartitions(key))
    if laid_out.isEmpty():
        return assign(laid_out, {}, cols), {}
    vectors = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(laid_out)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="__pred").fit(vectors)
    centres: Centres = {i: tuple(float(v) for v in c) for i, c in enumerate(model.clusterCenters())}
    converged = False
    while not converged:
        means = centre_means(assign(laid_out, centres, cols), cols)
        shift = max(
            (max(abs(a - b) for a, b in zip(means[s], centres[s])) for s in means if s in centres), default=0.0
        )
        converged = set(means) == set(centres) and shift <= tolerance
        centres = means
    return assign(laid_out, centres, cols), centres


def kmeans_centres(assigned: DataFrame, cols: Sequence[str] = SCALED, out: Sequence[str] = CENTRE) -> DataFrame:
    """One row per non-empty segment: its mean point and its size."""
    return assigned.groupBy("segment").agg(
        *[F.avg(c).alias(o) for c, o in zip(cols, out)], F.count(F.lit(1)).cast("bigint").alias("n_customers")
    ).select(F.col("segment").cast("int").alias("segment"), *out, "n_customers")


def silhouette(assigned: DataFrame, cols: Sequence[str] = SCALED) -> DataFrame:
    """Per-point silhouette with squared Euclidean distance, without a pairwise join.

    The mean squared distance from x to the members of segment C is
    ``(n_C |x|^2 - 2 x . S_C + Q_C) / n_C``, where ``S_C`` is the sum and ``Q_C``
    the sum of squared norms of C's points; x's own segment divides by
    ``n_C - 1`` instead. Only these per-segment sums reach the driver. The score is
    ``(b - a) / max(a, b)``, 0 for a singleton segment or ``a = b``, and NULL for
    every point when there is only one segment.
    """
    norm2 = None
    for c in cols:
        norm2 = F.col(c) * F.col(c) if norm2 is None else norm2 + F.col(c) * F.col(c)
    stats_rows = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s_{c}") for c in cols], F.sum(norm2).alias("q")
    ).collect()
    stats = {int(r["segment"]): r for r in stats_rows}
    if len(stats) < 2:
        return assigned.select("*", F.lit(None).cast("double").alias("silhouette"))
    pt = assigned.withColumn("__xx", norm2)

    def total(seg: int) -> Column:
        r = stats[seg]
        dot = None
        for c in cols:
            term = F.col(c) * F.lit(float(r[f"s_{c}"]))
            dot = term if dot is None else dot + term
        return F.lit(float(r["n"])) * F.col("__xx") - F.lit(2.0) * dot + F.lit(float(r["q"]))

    a = b = n_own = None
    for seg in sorted(stats):
        n = stats[seg]["n"]
        own = total(seg) / F.lit(float(n - 1)) if n > 1 else F.lit(0.0)
        others = [total(o) / F.lit(float(stats[o]["n"])) for o in sorted(stats) if o != seg]
        other = others[0] if len(others) == 1 else F.least(*others)
        cond = F.col("segment") == seg
        a = F.when(cond, own) if a is None else a.when(cond, own)
        b = F.when(cond, other) if b is None else b.when(cond, other)
        n_own = F.when(cond, F.lit(n)) if n_own is None else n_own.when(cond, F.lit(n))
    pt = pt.withColumn("__a", a).withColumn("__b", b).withColumn("__n", n_own)
    score = F.when((F.col("__n") <= 1) | (F.col("__a") == F.col("__b")), F.lit(0.0)).otherwise(
        (F.col("__b") - F.col("__a")) / F.greatest(F.col("__a"), F.col("__b"))
    )
    return pt.select(*assigned.columns, score.alias("silhouette"))


def mean_silhouette(scored: DataFrame) -> float | None:
    """The headline clustering quality: mean silhouette over all points."""
    return scored.agg(F.avg("silhouette")).first()[0]


def segment_summary(assigned_profile: DataFrame) -> DataFrame:
    """Per segment: customers and exact half-up means of lines, revenue and mean price."""
    agg = assigned_profile.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("n_lines").alias("sl"),
        F.sum("revenue").alias("sr"),
        F.sum("avg_price").alias("sa"),
    )
    return agg.select(
        F.col("segment").cast("int").alias("segment"),
        F.col("n").cast("bigint").alias("n_customers"),
        half_up_div(F.col("sl"), F.col("n")).alias("mean_lines"),
        half_up_div(F.col("sr"), F.col("n")).alias("mean_revenue"),
        half_up_div(F.col("sa"), F.col("n")).alias("mean_avg_price"),
    ).orderBy("segment")


def segment_share(assigned: DataFrame) -> DataFrame:
    """Each segment's share of the segmented points, in percent (unrounded)."""
    counts = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))
    # At most k rows, so an unpartitioned window is cheap.
    total = F.sum("n_customers").over(Window.partitionBy())
    return counts.select(
        F.col("segment").cast("int").alias("segment"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        (F.col("n_customers") * 100.0 / total).cast("double").alias("pct_customers"),
    )


def label_rule(stats: Mapping[int, tuple[Fraction, Fraction]]) -> dict[int, str]:
    """Segment → name from exact ``(mean revenue, mean lines)``.

    Highest mean revenue is Premium; of the rest, highest mean lines is Recurrente;
    the others are Ocasional. Ties go to the lower segment number.
    """
    labels: dict[int, str] = {}
    rest = sorted(stats)
    if rest:
        premium = min(rest, key=lambda s: (-stats[s][0], s))
        labels[premium] = PREMIUM
        rest.remove(premium)
    if rest:
        recurring = min(rest, key=lambda s: (-stats[s][1], s))
        labels[recurring] = RECURRING
        rest.remove(recurring)
    for s in rest:
        labels[s] = OCCASIONAL
    return labels


def segment_labels(assigned_profile: DataFrame) -> DataFrame:
    """``(segment, label)`` from the segments' unrounded mean revenue and mean lines.

    The per-segment sums (k rows) are compared as exact fractions.
    """
    sums = assigned_profile.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sr"), F.sum("n_lines").alias("sl")
    )
    rows = sums.collect()
    stats = {
        int(r["segment"]): (Fraction(str(r["sr"] or 0)) / r["n"], Fraction(int(r["sl"] or 0), r["n"])) for r in rows
    }
    labels = label_rule(stats)
    expr = None
    for seg, name in sorted(labels.items()):
        expr = F.when(F.col("segment") == seg, F.lit(name)) if expr is None else expr.when(F.col("segment") == seg, F.lit(name))
    label_col = expr if expr is not None else F.lit(None).cast("string")
    return sums.select(F.col("segment").cast("int").alias("segment"), label_col.alias("label"))


def segment_state_mix(assigned: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per (state, segment): segmented customers and their percentage of the state."""
    placed = assigned.select("customer_id", "segment").join(
        dim_customer.select("customer_id", "state"), "customer_id", "left"
    )
    counts = placed.groupBy("state", "segment").agg(F.count(F.lit(1)).alias("n_customers"))
    per_state = F.sum("n_customers").over(Window.partitionBy("state"))
    return counts.select(
        "state",
        F.col("segment").cast("int").alias("segment"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        (F.col("n_customers") * 100.0 / per_state).cast("double").alias("pct_of_state"),
    )


def fit_model(profile: DataFrame) -> dict:
    """The moments of the features and the repeatable centres fitted on them, as plain values."""
    features = _stable(feature_vectors(profile))
    moments = feature_moments(features)
    _, centres = kmeans_repeatable(standardise(features, moments))
    return {"moments": moments, "centres": {str(segment): centre for segment, centre in centres.items()}}


def save_model(model: dict, spark: SparkSession, path: str) -> None:
    """Store a fitted model as one small file; an existing one is never replaced."""
    if not write_bytes(spark, path, json.dumps(model).encode()):
        raise FileExistsError(path)


def score_with_model(profile: DataFrame, spark: SparkSession, path: str, key: str = "customer_id") -> DataFrame:
    """Scaled features and segment of each customer by a stored model; all NULL if it was fitted on nobody."""
    model = json.loads(read_text(spark, path))
    centres = {int(segment): tuple(centre) for segment, centre in model["centres"].items()}
    points = standardise(feature_vectors(profile, key), model["moments"], keep=(key,))
    if not centres:
        points = points.select(key, *(F.lit(None).cast("double").alias(c) for c in SCALED))
    return assign(points, centres)
