"""Deduplication of orders that appear more than once in the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the earliest row for each order id, with the order's row count as ``source_rows``.

    Rows with a null id or creation time are ignored. Ties are broken by the smallest city code, nulls last.
    """
    city = col("city_code")
    earliest = F.min(struct("creation_time", city.isNull().alias("lacks_city"), city))
    return (
        orders.filter("order_id IS NOT NULL AND creation_time IS NOT NULL")
        .groupBy("order_id")
        .agg(earliest.alias("earliest"), count("*").alias("source_rows"))
        .select(
            "order_id", "earliest.city_code", "earliest.creation_time", "source_rows"
        )
    )
