"""Segmentation on generated profiles: recovery of known groups, guards and cross-checks."""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.operators import segments


def profiles(spark, groups, per_group=40, seed=7):
    """Made-up profiles scattered tightly around the given (n_lines, revenue, avg_price) centres."""
    rnd = random.Random(seed)
    rows = []
    for g, (n, rev, avg) in enumerate(groups):
        for i in range(per_group):
            rows.append(
                (
                    f"g{g}_{i}",
                    max(1, n + rnd.choice([-1, 0, 0, 1]) * (n > 1)),
                    D(str(round(rev * (1 + rnd.uniform(-0.02, 0.02)), 2))),
                    D(str(round(avg * (1 + rnd.uniform(-0.02, 0.02)), 2))),
                )
            )
    return spark.createDataFrame(rows, "customer_id string, n_lines long, revenue decimal(18,2), avg_price decimal(18,2)")


# Revenues spread so that each group starts in its own revenue band.
GROUPS = [(1, 50, 50), (8, 700, 90), (1, 2000, 2000)]


@pytest.fixture(scope="module")
def three(spark):
    profile = profiles(spark, GROUPS)
    points = segments.scaled_features(segments.feature_vectors(profile))
    return profile, points


def memberships(assigned):
    groups = {}
    for r in assigned.select("customer_id", "segment").collect():
        groups.setdefault(r.segment, set()).add(r.customer_id.split("_")[0])
    return sorted(sorted(v) for v in groups.values())


def test_repeatable_recovers_groups_and_labels(three):
    profile, points = three
    assigned, centres = segments.kmeans_repeatable(points)
    assert memberships(assigned) == [["g0"], ["g1"], ["g2"]]
    measured = assigned.select("customer_id", "segment").join(profile, "customer_id")
    labels = {r.segment: r.label for r in segments.segment_labels(measured).collect()}
    seg_of = {r.customer_id.split("_")[0]: r.segment for r in assigned.collect()}
    assert labels[seg_of["g2"]] == "Premium"
    assert labels[seg_of["g1"]] == "Recurrente"
    assert labels[seg_of["g0"]] == "Ocasional"


def test_repeatable_is_independent_of_partitioning(three):
    _, points = three
    a, _ = segments.kmeans_repeatable(points.repartition(1))
    b, _ = segments.kmeans_repeatable(points.repartition(7))
    assert sorted(map(tuple, a.select("customer_id", "segment").collect())) == sorted(
        map(tuple, b.select("customer_id", "segment").collect())
    )


def test_mllib_mode_reaches_a_fixed_point(three):
    _, points = three
    assigned, centres = segments.kmeans_mllib(points)
    assert memberships(assigned) == [["g0"], ["g1"], ["g2"]]
    means = segments.centre_means(assigned)
    for seg, c in means.items():
        assert all(abs(a - b) <= 1e-9 for a, b in zip(c, centres[seg]))


def test_scaling_matches_sample_deviation_and_mllib(spark, three):
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    profile, points = three
    stats = points.agg(*[F.avg(c) for c in segments.SCALED], *[F.stddev_samp(c) for c in segments.SCALED]).first()
    assert all(abs(v) < 1e-9 for v in stats[:3]) and all(abs(v - 1) < 1e-9 for v in stats[3:])
    features = segments.feature_vectors(profile)
    vec = VectorAssembler(inputCols=list(segments.FEATURES), outputCol="v").transform(features)
    model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec)
    ml = model.transform(vec).select("customer_id", vector_to_array("s").alias("s"))
    ours = {r.customer_id: (r.z_lines, r.z_revenue, r.z_avg_price) for r in points.collect()}
    for r in ml.collect():
        assert all(abs(a - b) < 1e-9 for a, b in zip(ours[r.customer_id], r.s))


def test_silhouette_closed_form_matches_mllib_evaluator(three):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    _, points = three
    assigned, _ = segments.kmeans_repeatable(points)
    ours = segments.mean_silhouette(segments.silhouette(assigned))
    vec = VectorAssembler(inputCols=list(segments.SCALED), outputCol="features").transform(
        assigned.withColumn("prediction", F.col("segment").cast("double"))
    )
    theirs = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vec)
    assert abs(ours - theirs) < 1e-9


def test_silhouette_by_brute_force(spark, three):
    _, points = three
    assigned, _ = segments.kmeans_repeatable(points)
    pts = [(r.customer_id, r.segment, (r.z_lines, r.z_revenue, r.z_avg_price)) for r in assigned.collect()]
    expect = {}
    for cid, seg, x in pts:
        dist = {}
        for cid2, seg2, y in pts:
            if cid2 != cid:
                dist.setdefault(seg2, []).append(sum((a - b) ** 2 for a, b in zip(x, y)))
        a = sum(dist[seg]) / len(dist[seg])
        b = min(sum(v) / len(v) for s, v in dist.items() if s != seg)
        expect[cid] = (b - a) / max(a, b)
    got = {r.customer_id: r.silhouette for r in segments.silhouette(assigned).collect()}
    assert all(abs(got[c] - expect[c]) < 1e-9 for c in expect)


def test_constant_feature_scales_to_zero(spark):
    profile = spark.createDataFrame(
        [(f"c{i}", 1, D(f"{10 + i}.00"), D(f"{10 + i}.00")) for i in range(5)],
        "customer_id string, n_lines long, revenue decimal(18,2), avg_price decimal(18,2)",
    )
    points = segments.scaled_features(segments.feature_vectors(profile))
    assert {r.z_lines for r in points.collect()} == {0.0}


def test_one_row_scales_to_zero(spark):
    profile = spark.createDataFrame([("c1", 2, D("5.00"), D("2.50"))], "customer_id string, n_lines long, revenue decimal(18,2), avg_price decimal(18,2)")
    row = segments.scaled_features(segments.feature_vectors(profile)).first()
    assert (row.z_lines, row.z_revenue, row.z_avg_price) == (0.0, 0.0, 0.0)


def test_null_feature_is_rejected(spark):
    features = spark.createDataFrame([("c1", 1.0, None, 2.0), ("c2", 2.0, 3.0, 4.0)], "customer_id string, f_lines double, f_revenue double, f_avg_price double")
    with pytest.raises(segments.SegmentationError):
        segments.scaled_features(features)


def test_fewer_distinct_points_than_k(spark):
    profile = spark.createDataFrame(
        [(f"c{i}", 1, D("10.00"), D("10.00")) for i in range(4)] + [(f"d{i}", 3, D("90.00"), D("30.00")) for i in range(4)],
        "customer_id string, n_lines long, revenue decimal(18,2), avg_price decimal(18,2)",
    )
    points = segments.scaled_features(segments.feature_vectors(profile))
    assigned, centres = segments.kmeans_repeatable(points)
    assert len(centres) == 2 and assigned.select("segment").distinct().count() == 2
    assigned, centres = segments.kmeans_mllib(points)
    assert assigned.select("segment").distinct().count() == 2


def test_single_segment_gives_null_silhouette(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0, 0.0, 0), ("b", 1.0, 1.0, 1.0, 0)], "customer_id string, z_lines double, z_revenue double, z_avg_price double, segment int")
    assert {r.silhouette for r in segments.silhouette(pts).collect()} == {None}


def test_label_rule_ties_and_fewer_segments():
    from fractions import Fraction as Fr

    assert segments.label_rule({0: (Fr(5), Fr(1)), 1: (Fr(5), Fr(2))}) == {0: "Premium", 1: "Recurrente"}
    assert segments.label_rule({2: (Fr(1), Fr(1))}) == {2: "Premium"}


def test_summary_and_share(three):
    profile, points = three
    assigned, _ = segments.kmeans_repeatable(points)
    measured = assigned.select("customer_id", "segment").join(profile, "customer_id")
    summary = segments.segment_summary(measured).collect()
    assert [r.segment for r in summary] == sorted(r.segment for r in summary)
    assert sum(r.n_customers for r in summary) == 120
    share = segments.segment_share(assigned).collect()
    assert abs(sum(r.pct_customers for r in share) - 100.0) < 1e-9
