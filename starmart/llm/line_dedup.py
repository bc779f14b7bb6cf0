"""Drop lines that a site repeats on a large share of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def line_keys(text: Column) -> Column:
    """One hash per line, white space around it aside; NULL for a blank line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate_lines(pages: DataFrame, site: str, text_col: str, ratio: float, min_pages: int) -> DataFrame:
    """Per site the hashes of its boilerplate lines, as one array.

    A line counts once per page. A site has fewer such lines than its mean number of lines
    per page divided by ``ratio``, so the array stays small however many pages there are.
    """
    site_key = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site")
    totals = pages.groupBy(site_key).agg(F.count(F.lit(1)).alias("_pages"))
    lines = pages.select(site_key, F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("_line"))
    counted = lines.where("_line is not null").groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_with"))
    common = counted.where(F.col("_with") >= min_pages).join(totals, "_site").where(F.col("_with") > ratio * F.col("_pages"))
    return common.groupBy("_site").agg(F.collect_list("_line").alias("_common"))


def drop_site_lines(
    pages: DataFrame, site: str = "source", text_col: str = "text", ratio: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """``pages`` without the lines found on more than ``ratio`` of their site's pages.

    Lines are compared without surrounding white space; blank lines stay. A line on fewer
    than ``min_pages`` pages always stays. Pages without a site form one site of their
    own; a NULL text stays NULL. Every row and column is kept. Only hashes are counted and
    shuffled; the text is read a second time, beside the small table of common lines.
    """
    common = stored(boilerplate_lines(pages, site, text_col, ratio, min_pages), "line_dedup")
    joined = pages.join(common, F.coalesce(F.col(site).cast("string"), F.lit("")) == F.col("_site"), "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_common", F.xxhash64(F.trim(line))))
    text = F.when(F.col("_common").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(*pages.columns)


def visible_text(html: Column) -> Column:
    """The text that a page shows, one line per block element."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1>|<!--.*?-->", "")
    broken = F.regexp_replace(shown, r"(?i)<(br|/?(p|div|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer))\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    return F.regexp_replace(F.regexp_replace(plain, r"\s*\n\s*", "\n"), r"^\s+|\s+$", "")


def page_text_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every web page's visible text without the lines that its host repeats, and how many lines went."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^@/?#]*@)?([^:/?#]+)", 1))
    text = stored(pages.select("page_id", host.alias("host"), visible_text(F.col("html")).alias("text")), "page_text")
    before = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    cleaned = drop_site_lines(text.withColumn("n_lines", before), "host")
    return cleaned.select("page_id", "host", "text", "n_lines", (F.col("n_lines") - before).alias("n_dropped"))
