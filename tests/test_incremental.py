"""Batch merges and streams over invented arrivals equal the batch result over all rows."""

import pytest
from pyspark.errors import StreamingQueryException

from fixtures import catalog
from starmart.operators import sales, star
from starmart.plans.batches import BatchTables
from starmart.plans.stores import RECEIVED, CustomerDimensionStore, FactStore
from starmart.streaming import fact_stream, status_stream


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


def split(df, key, groups):
    """Rows of ``df`` split by the value of ``key`` into the given groups of values."""
    from pyspark.sql import functions as F

    return [df.where(F.col(key).isin(g)) for g in groups]


def test_fact_store_merges_in_any_arrival_order(spark, cat, tmp_dir):
    expected = as_set(star.fact_sales(cat["order_items"], cat["shop_orders"], cat["order_payments"]))
    orders = split(cat["shop_orders"], "order_id", [["o2", "o3"], ["o1", "o4"], ["o5", "o6", "o7"]])
    # Lines of o1 arrive before their order; o1's second payment arrives last.
    items = split(cat["order_items"], "order_id", [["o1", "o9"], ["o2", "o4"], ["o3", "o5", "o7"]])
    payments = [
        cat["order_payments"].where("order_id = 'o2'"),
        cat["order_payments"].where("order_id IN ('o3', 'o5') OR (order_id = 'o1' AND payment_sequential = 1)"),
        cat["order_payments"].where("order_id = 'o1' AND payment_sequential = 2"),
    ]
    store = FactStore(spark, tmp_dir)
    for k in range(3):
        store.merge(f"b{k}", orders[k], items[k], payments[k])
        store.read().collect()
    store.merge("b1", orders[1], items[1], payments[1])
    assert as_set(store.read()) == expected


def test_a_batch_that_stopped_part_way_replaces_itself(spark, cat, tmp_dir):
    store = FactStore(spark, tmp_dir)
    orders, items, payments = (cat[name] for name in RECEIVED)
    assert store.read().count() == 0
    store.merge("b0", orders.where("order_id = 'o1'"), items)
    store.merge("b0", orders, items, payments)
    assert as_set(store.read()) == as_set(star.fact_sales(items, orders, payments))
    store.merge("b0", orders.limit(0), items, payments)
    assert store.read().count() == 0


def test_customer_dimension_store(spark, cat, tmp_dir):
    rows = cat["shop_customers"]
    store = CustomerDimensionStore(spark, tmp_dir)
    first = rows.where("customer_city <> 'alpha'")
    second = rows.where("customer_city = 'alpha'")
    store.merge(0, first)
    assert as_set(store.read()) == as_set(star.dim_customer(first))
    store.merge(1, second)
    store.merge(1, second)
    assert as_set(store.read()) == as_set(star.dim_customer(rows))


def _land(spark, cat, landing, part, order_ids):
    from pyspark.sql import functions as F

    for name in ("shop_orders", "order_items", "order_payments"):
        df = cat[name].where(F.col("order_id").isin(order_ids))
        df.coalesce(1).write.mode("append").parquet(f"{landing}/{name}/{part}")


def landing_paths(tmp_dir):
    return {name: f"{tmp_dir}/landing/{name}/*/*.parquet" for name in RECEIVED}


def test_fact_stream_with_stop_and_resume(spark, cat, tmp_dir):
    run = lambda: fact_stream.run_fact_stream(spark, landing_paths(tmp_dir), f"{tmp_dir}/store", f"{tmp_dir}/ckpt", max_files_per_trigger=1)
    _land(spark, cat, f"{tmp_dir}/landing", "p0", ["o1", "o2", "o3", "o9"])
    run()
    _land(spark, cat, f"{tmp_dir}/landing", "p1", ["o4", "o5", "o6", "o7"])
    # A repeat of o1's payments arrives after the order and its lines were processed.
    cat["order_payments"].where("order_id = 'o1'").coalesce(1).write.parquet(f"{tmp_dir}/landing/order_payments/p2")
    run()
    store = run()
    payments = cat["order_payments"].unionByName(cat["order_payments"].where("order_id = 'o1'"))
    assert as_set(store.read()) == as_set(star.fact_sales(cat["order_items"], cat["shop_orders"], payments))
    assert as_set(store.write_fact(f"{tmp_dir}/fact")) == as_set(store.read())


def check_totals(totals, lines):
    assert as_set(totals.customer_profile()) == as_set(sales.customer_profile(lines))
    assert totals.monthly_trend().collect() == sales.monthly_trend(lines).collect()
    assert totals.sales_kpis().collect() == sales.sales_kpis(lines).collect()


def test_order_totals_after_a_stop_between_the_two_commits(spark, cat, tmp_dir, monkeypatch):
    """The batch is in the tables, but Spark hasn't noted it as done and runs it again."""
    run = lambda: fact_stream.run_order_totals_stream(spark, landing_paths(tmp_dir), f"{tmp_dir}/totals", f"{tmp_dir}/ckpt")
    lines = star.delivered_lines(cat["order_items"], cat["shop_orders"])
    _land(spark, cat, f"{tmp_dir}/landing", "p0", ["o1", "o2", "o9"])
    write = BatchTables.write

    def write_then_stop(self, *batch):
        write(self, *batch)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(BatchTables, "write", write_then_stop)
        with pytest.raises(StreamingQueryException):
            run()
    batches = lambda totals: sorted(r[0] for r in totals.received.rows("totals").select("batch").distinct().collect())
    assert batches(run()) == [0]
    _land(spark, cat, f"{tmp_dir}/landing", "p1", ["o3", "o4", "o5", "o6", "o7"])
    totals = run()
    assert batches(totals) == [0, 1]
    check_totals(totals, lines)


def test_new_progress_on_old_tables_is_refused(spark, cat, tmp_dir):
    _land(spark, cat, f"{tmp_dir}/landing", "p0", ["o1", "o2"])
    run = lambda ckpt: fact_stream.run_fact_stream(spark, landing_paths(tmp_dir), f"{tmp_dir}/store", f"{tmp_dir}/{ckpt}")
    rows = run("first").read().count()
    with pytest.raises(StreamingQueryException, match="ForeignStream"):
        run("second")
    assert run("first").read().count() == rows


def test_status_stream_with_resume(spark, cat, tmp_dir):
    from starmart.operators import audit

    landing = f"{tmp_dir}/landing"
    _land(spark, cat, landing, "p0", ["o1", "o2"])
    path = f"{landing}/shop_orders/*/*.parquet"
    status_stream.run_status_counts(spark, path, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    _land(spark, cat, landing, "p1", ["o3", "o4", "o5", "o6", "o7"])
    status_stream.run_status_counts(spark, path, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    got = status_stream.status_counts(spark, f"{tmp_dir}/out").collect()
    assert got == audit.value_counts(cat["shop_orders"], "order_status").collect()
