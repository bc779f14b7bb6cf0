"""starmart: a Spark-native retail analytics library.

It loads the raw sources of an online marketplace, audits them, models them as a
star schema (customer, product, seller and time dimensions around a delivered-sales
fact), reports category, calendar and customer sales measures with exact money
arithmetic, and segments customers with standardised features and k-means.

Every operator is a function from DataFrames to a DataFrame, expressed with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
