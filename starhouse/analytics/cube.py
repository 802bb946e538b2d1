"""Sales cube for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from starhouse.functions.text import normalize_text
from starhouse.operators.cubes import build_exact_cube
from starhouse.plans.warehouse import Warehouse


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales, orders and customers by year, country and category, including all subtotals.

    The ``rolled_up`` bitmask distinguishes subtotal nulls from data nulls: 4 for year, 2 for country, 1 for category.
    """
    order_lines = (
        Warehouse.open(spark, location)
        .fact(["country"], ["category"], true_keys=[])
        .withColumn("order_year", year("order_date"))
        .withColumns(
            {
                name: normalize_text(name)
                for name in ("country", "category", "order_number")
            }
        )
    )
    return build_exact_cube(
        order_lines,
        ["order_year", "country", "category"],
        sums={"total_sales": "sales_amount"},
        distinct_counts={
            "total_orders": "order_number",
            "total_customers": "customer_key",
        },
    )
