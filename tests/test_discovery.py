"""Types found from all values of CSV files."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from starmart.plans.csv_ingest import load_undeclared_csv
from starmart.sources.csv import read_csv
from starmart.sources.discovery import find_column_types, holds_line_breaks, read_discovered_csv
from starmart.sources.parquet import read_tables


def kinds(spark, folder, values, others=()):
    """The kind found for a column that holds ``values``, written as raw CSV text."""
    path = f"{folder}/{abs(hash((values, others)))}.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("a,b\n" + "".join(f"{v},x\n" for v in (*others, *values)))
    return find_column_types(spark, path)[0]


@pytest.mark.parametrize(
    "values, kind, dtype",
    [
        (("1", "-20", "0", "9223372036854775807"), "integer", T.LongType()),
        (("1", "9223372036854775808"), "decimal", T.DecimalType(19, 0)),
        (("1.50", "-20", "3.125"), "decimal", T.DecimalType(5, 3)),
        (("1.5", "2E-7"), "decimal", T.DoubleType()),
        (("9" * 39,), "decimal", T.DoubleType()),
        (("2021-02-28 23:59:59", ""), "timestamp", T.TimestampNTZType()),
        (("2021-02-30 00:00:00",), "text", T.StringType()),
        (("2021-02-28",), "text", T.StringType()),
        (("1", "007"), "text", T.StringType()),
        (("1", "+7"), "text", T.StringType()),
        (("1", " 7"), "text", T.StringType()),
        (("1", '""'), "text", T.StringType()),
        (("1", ".5"), "text", T.StringType()),
        (("1", "NaN"), "text", T.StringType()),
        (("", ""), "text", T.StringType()),
        (("1", "2021-02-28 23:59:59"), "text", T.StringType()),
    ],
)
def test_kind_of_a_column(spark, tmp_path, values, kind, dtype):
    found = kinds(spark, tmp_path, values)
    assert (found.kind, found.dtype, found.n_values) == (kind, dtype, sum(v != "" for v in values))


def test_one_value_among_many_decides_wherever_it_stands(spark, tmp_path):
    many = tuple(str(i) for i in range(50_000))
    assert kinds(spark, tmp_path, many).kind == "integer"
    assert kinds(spark, tmp_path, ("01037",), many).kind == "text"
    assert kinds(spark, tmp_path, many, ("0.5",)).kind == "decimal"


def test_line_breaks_in_text_add_no_rows_and_values_survive(spark, tmp_path):
    """Made-up rows: quoted line breaks, doubled quotes, a leading zero, exact money."""
    path = f"{tmp_path}/notes.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('code,"the, note",paid\n00501,"two\r\nlines, ""quoted""\n",1234567890.10\n20000,,0.05\n')
    assert holds_line_breaks(spark, path)
    table, found = read_discovered_csv(spark, path)
    assert [(c.name, c.kind, c.n_values) for c in found] == [("code", "text", 2), ("the, note", "text", 1), ("paid", "decimal", 2)]
    rows = {tuple(r) for r in table.collect()}
    assert rows == {("00501", 'two\r\nlines, "quoted"\n', Decimal("1234567890.10")), ("20000", None, Decimal("0.05"))}
    report = load_undeclared_csv(spark, {"notes": path}, f"{tmp_path}/out")
    assert report.count() == 3 and {tuple(r) for r in read_tables(spark, f"{tmp_path}/out", ["notes"])["notes"].collect()} == rows


def test_a_file_with_a_header_alone(spark, tmp_path):
    path = f"{tmp_path}/none.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("a,b\n")
    table, found = read_discovered_csv(spark, path)
    assert [(c.name, c.kind, c.n_values) for c in found] == [("a", "text", 0), ("b", "text", 0)] and table.isEmpty()
    assert read_csv(spark, path, table.schema).isEmpty()
