"""CSV and Parquet sources and sinks, and the full refresh's publish protocol."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from starmart.sources import csv as csvio
from starmart.sources.catalog import SchemaMismatch, conform, read_source
from starmart.sources.parquet import current_run, publish, write_table

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)
# Invented rows: a field with a line break, comma and quote, non-ASCII text,
# surrounding blanks, empty text versus NULL, a leading zero and a large amount.
ROWS = [
    ("a", "01037", 'line one\nline "two", with comma', dt.datetime(2022, 1, 2, 3, 4, 5), D("12345678.90")),
    ("b", "00001", "ação são  ", dt.datetime(2021, 12, 31, 23, 59, 59), D("0.05")),
    ("c", "20000", "", None, None),
    ("d", None, None, dt.datetime(1970, 1, 1, 0, 0, 0), D("-3.10")),
    ("e", "30000", "crlf\r\nhere", dt.datetime(2023, 6, 1, 12, 0, 0), D("100.00")),
]


def test_csv_round_trip_keeps_values(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = csvio.write_csv(df, f"{tmp_dir}/t.csv")
    back = csvio.read_csv(spark, path, SCHEMA, multiline=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_csv_money_is_plain_text(spark, tmp_dir):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    path = csvio.write_csv(df, f"{tmp_dir}/m.csv", single_file=True)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "12345678.90" in text and "E7" not in text
    assert text.splitlines()[0] == "id,zip,note,at,amount"


def test_header_only_file_reads_empty(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/h", exist_ok=True)
    with open(f"{tmp_dir}/h/part.csv", "w", encoding="utf-8") as fh:
        fh.write("id,zip,note,at,amount\n")
    assert csvio.read_csv(spark, f"{tmp_dir}/h", SCHEMA).count() == 0


def test_malformed_timestamp_strict_and_lenient(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/bad", exist_ok=True)
    with open(f"{tmp_dir}/bad/part.csv", "w", encoding="utf-8") as fh:
        fh.write("id,zip,note,at,amount\nx,01000,n,not a time,1.00\n")
    with pytest.raises(Exception):
        csvio.read_csv(spark, f"{tmp_dir}/bad", SCHEMA).collect()
    row = csvio.read_csv(spark, f"{tmp_dir}/bad", SCHEMA, strict=False).first()
    assert row.at is None and row.zip == "01000"


def test_missing_column_fails_the_load(spark):
    df = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(SchemaMismatch):
        conform(df, SCHEMA, "t")


def test_missing_source_fails_the_load(spark, tmp_dir):
    with pytest.raises(Exception):
        read_source(spark, tmp_dir, "shop_orders").collect()


def test_publish_pointer(spark, tmp_dir):
    assert current_run(spark, tmp_dir) is None
    write_table(spark.range(3), f"{tmp_dir}/runs/one/t")
    publish(spark, tmp_dir, f"{tmp_dir}/runs/one")
    write_table(spark.range(5), f"{tmp_dir}/runs/two/t")
    publish(spark, tmp_dir, f"{tmp_dir}/runs/two")
    assert current_run(spark, tmp_dir) == f"{tmp_dir}/runs/two"
    assert spark.read.parquet(f"{current_run(spark, tmp_dir)}/t").count() == 5
