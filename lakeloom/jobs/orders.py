"""Jobs of the orders domain, which is declared by a spec alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.common import fresh_lake
from lakeloom.plans.runner import run
from lakeloom.specs import load_spec

#: Name of a summary -> its gold table and the columns of its groups.
MARTS = {
    "brand": ("brand_stats", ["brand"]),
    "brand_pair": ("brand_pair_stats", ["brand_a", "brand_b"]),
    "decade": ("decade_stats", ["decade"]),
    "priority": ("priority_stats", ["priority"]),
    "size": ("size_stats", ["brands_in_order"]),
}

#: The same result for DuckDB, with exact medians.
ORDERS_SUMMARIES_SQL = """
WITH baskets AS (
  SELECT o_totalprice::DOUBLE AS price, o_orderdate, o_orderpriority,
         list_sort(list_distinct(coalesce((SELECT list(p_brand) FILTER (p_brand IS NOT NULL) FROM lineitem JOIN part ON l_partkey = p_partkey
                                 WHERE l_orderkey = o_orderkey), []))) AS brands
  FROM orders),
one AS (SELECT *, unnest(brands) AS a FROM baskets),
two AS (SELECT *, unnest(brands) AS b FROM one),
grouped AS (
  SELECT 'brand' AS mart, a AS group_a, NULL AS group_b, price FROM one
  UNION ALL SELECT 'brand_pair', a, b, price FROM two WHERE a < b
  UNION ALL SELECT 'decade', (year(o_orderdate::DATE) // 10 * 10)::VARCHAR, NULL, price FROM baskets
  UNION ALL SELECT 'priority', o_orderpriority, NULL, price FROM baskets
  UNION ALL SELECT 'size', CASE WHEN len(brands) < 2 THEN len(brands)::VARCHAR WHEN len(brands) < 4 THEN '2-3' ELSE '4+' END,
                   NULL, price FROM baskets)
SELECT mart, group_a, group_b, count(*) AS orders, round(avg(price::DECIMAL(30, 10)), 2)::DOUBLE AS avg_price,
       quantile_disc(price, 0.5) AS median_price
FROM grouped GROUP BY ALL
"""


def orders_lakehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the orders spec over the stored tables and return its five summaries as one table."""
    lake = fresh_lake(spark, "orders")
    run(spark, load_spec("orders"), lake, source_base=tables_dir)

    def groups(mart: str) -> DataFrame:
        table, names = MARTS[mart]
        first, second = [*(F.col(name).cast("string") for name in names), F.lit(None).cast("string")][:2]
        return lake.read("gold", "orders", table).select(
            F.lit(mart).alias("mart"), first.alias("group_a"), second.alias("group_b"),
            "orders", "avg_price", "median_price",
        )

    return reduce(DataFrame.unionByName, map(groups, MARTS))
