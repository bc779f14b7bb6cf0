"""Jobs that store outputs: partitioned fact, refresh after a stop, exports."""

import re

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from starmart.plans import jobs, star_tables
from starmart.plans.base import fact
from starmart.operators.quality import classify_order_lines
from starmart.sources.catalog import read_sources
from starmart.sources.csv import write_csv, write_manifest
from starmart.sources.parquet import current_run, read_tables


def test_partitioned_fact_reads_back_unchanged_and_prunes(spark, tmp_dir):
    root = data_dir("sf0.001")
    f = fact(spark, root)
    path = f"{tmp_dir}/fact"
    star_tables.write_fact_partitioned(f, path)
    counts = star_tables.write_fact_partitioned(f, path)
    back = star_tables.read_fact_partitioned(spark, path)
    assert back.exceptAll(f).count() == 0 and f.exceptAll(back).count() == 0
    assert counts.agg(F.sum("n_rows")).first()[0] == f.count()
    march = spark.read.parquet(path).where((F.col("year") == 2022) & (F.col("month") == 3))
    plan = march._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    assert "year" in filters and "month" in filters


class Stop(RuntimeError):
    pass


def _stop(spark, root, run_dir):
    raise Stop()


def test_refresh_after_a_stop_leaves_one_clean_run(spark, tmp_dir):
    root = data_dir("sf0.001")
    jobs.refresh(spark, root, tmp_dir)
    first = current_run(spark, tmp_dir)
    steps = jobs.REFRESH_STEPS[:2] + (("stop", _stop),)
    with pytest.raises(Stop):
        jobs.refresh(spark, root, tmp_dir, steps)
    assert current_run(spark, tmp_dir) == first
    jobs.refresh(spark, root, tmp_dir)
    outputs = jobs.published_outputs(spark, tmp_dir)
    assert outputs["fact_sales"].count() == fact(spark, root).count()
    assert outputs["dim_time"].count() == star_tables.dim_time(spark, root).count()
    assert outputs["top_categories"].count() == 10


def test_report_exports_read_back_exactly(spark, tmp_dir):
    root = data_dir("sf0.001")
    written = jobs.export_reports(spark, root, tmp_dir)
    from starmart.plans import reports

    back = jobs.read_report(spark, *written["monthly_trend"])
    expect = reports.monthly_trend(spark, root)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in expect.collect()]


def test_star_from_listed_csv_files(spark, tmp_dir):
    root = data_dir("sf0.001")
    names = jobs.STAR_INPUTS
    files = {name: f"file_{i}" for i, name in enumerate(names)}
    for name, table in read_sources(spark, root, names).items():
        write_csv(table, f"{tmp_dir}/raw/{files[name]}")
    write_manifest(spark, f"{tmp_dir}/raw", files)
    jobs.write_star(spark, f"{tmp_dir}/raw", f"{tmp_dir}/star")
    jobs.write_star(spark, f"{tmp_dir}/raw", f"{tmp_dir}/star")
    stored = read_tables(spark, f"{tmp_dir}/star", jobs.STAR_TABLES)
    for name, table in jobs.build_star(read_sources(spark, root, names)).items():
        assert stored[name].exceptAll(table).isEmpty() and table.exceptAll(stored[name]).isEmpty(), name
    with pytest.raises(FileNotFoundError):
        read_sources(spark, f"{tmp_dir}/raw", ["geolocation"])


def test_a_hot_product_is_split(spark):
    """Most lines name one product; without broadcasts the join deals them over many tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    old = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        items = spark.range(60_000).selectExpr("cast(id as string) order_id", "if(id % 50 = 0, cast(id as string), 'hot') product_id", "rand(1) price")
        orders = spark.range(59_000).selectExpr("cast(id as string) order_id")
        products = spark.range(0, 60_000, 100).selectExpr("cast(id as string) product_id").union(spark.sql("select 'hot'"))
        found = classify_order_lines(items, orders, products)
        rows = found.groupBy("reason").count().collect()
        assert {r["reason"]: r["count"] for r in rows} == {None: 59_000 - 590, "unknown_order": 1000, "unknown_product": 590}
        found.write.format("noop").mode("overwrite").save()
        counted = found.select("reason", "price")
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
