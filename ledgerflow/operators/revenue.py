"""Revenue reports over curated sales.

Every report takes the sales rows of :func:`ledgerflow.operators.cleaning.sales`
(a ``sale_date`` column plus the transaction columns) and aggregates them with
built-in functions, so each is a partial aggregate, one shuffle on the report's
key, and a final aggregate. The ``*_SQL`` constants state the same reports in
DuckDB SQL over the ``txn_landed`` table; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import WEEKEND_DAYS, day_of_week, is_weekend
from ledgerflow.functions.money import discount_amount
from ledgerflow.functions.text import category_key, nfc_trimmed
from ledgerflow.operators.cleaning import DISCOUNT_AMOUNT_SQL, SALES_SQL
from ledgerflow.operators.ranking import top_k_per_group


def _with_sales(body: str) -> str:
    return f"WITH sales AS ({SALES_SQL})\n{body}"


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per sale date: sales, revenue (refunds included) and money discounted."""
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Revenue").alias("revenue"),
        F.sum(discount_amount("Revenue", "Discount_Applied")).alias("discount"),
    )


DAILY_REVENUE_SQL = _with_sales(f"""
SELECT sale_date, count(*) AS sales, sum(Revenue) AS revenue, sum({DISCOUNT_AMOUNT_SQL}) AS discount
FROM sales GROUP BY sale_date
""")


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    """Per month and category (trimmed, lower-cased): sales, units and revenue."""
    return sales.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        category_key("Category").alias("category"),
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Units_Sold").alias("units"),
        F.sum("Revenue").alias("revenue"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = _with_sales("""
SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
       lower(trim(Category)) AS category, count(*) AS sales,
       CAST(sum(Units_Sold) AS BIGINT) AS units, sum(Revenue) AS revenue
FROM sales GROUP BY ALL
""")


def weekend_weekday_revenue(sales: DataFrame, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Weekend (Friday and Saturday by default) against other days."""
    return sales.groupBy(is_weekend(day_of_week("sale_date"), weekend_days).alias("Is_Weekend")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Revenue").alias("revenue"),
        (F.sum("Revenue") / F.count(F.lit(1))).alias("avg_revenue"),
        F.countDistinct("sale_date").alias("days"),
    )


WEEKEND_WEEKDAY_REVENUE_SQL = _with_sales("""
SELECT CASE WHEN dayofweek(sale_date) + 1 IN (6, 7) THEN 1 ELSE 0 END AS Is_Weekend,
       count(*) AS sales, sum(Revenue) AS revenue, sum(Revenue) / count(*) AS avg_revenue,
       count(DISTINCT sale_date) AS days
FROM sales GROUP BY 1
""")


def day_of_week_profile(sales: DataFrame) -> DataFrame:
    """Per day of week (1 = Sunday): sales, revenue, distinct days and revenue per day."""
    return sales.groupBy(day_of_week("sale_date").alias("Day_of_Week")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Revenue").alias("revenue"),
        F.countDistinct("sale_date").alias("days"),
    ).withColumn("revenue_per_day", F.col("revenue") / F.col("days"))


DAY_OF_WEEK_PROFILE_SQL = _with_sales("""
SELECT CAST(dayofweek(sale_date) + 1 AS INT) AS Day_of_Week, count(*) AS sales,
       sum(Revenue) AS revenue, count(DISTINCT sale_date) AS days,
       sum(Revenue) / count(DISTINCT sale_date) AS revenue_per_day
FROM sales GROUP BY 1
""")


def discount_band_summary(sales: DataFrame) -> DataFrame:
    """Per distinct discount rate: sales, revenue and money discounted."""
    return sales.groupBy("Discount_Applied").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("Revenue").alias("revenue"),
        F.sum(discount_amount("Revenue", "Discount_Applied")).alias("discount"),
    )


DISCOUNT_BAND_SUMMARY_SQL = _with_sales(f"""
SELECT Discount_Applied, count(*) AS sales, sum(Revenue) AS revenue, sum({DISCOUNT_AMOUNT_SQL}) AS discount
FROM sales GROUP BY Discount_Applied
""")


def top_products_monthly(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each month, ranked 1..k."""
    per_product = sales.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "Product_ID"
    ).agg(F.sum("Revenue").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    ranked = top_k_per_group(per_product, ["year", "month"], [F.desc("revenue"), F.asc("Product_ID")], k)
    return ranked.select("year", "month", "rank", "Product_ID", "revenue", "sales")


TOP_PRODUCTS_MONTHLY_SQL = _with_sales("""
SELECT year, month, CAST(rank AS INT) AS rank, Product_ID, revenue, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, Product_ID) AS rank
  FROM (SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
               Product_ID, sum(Revenue) AS revenue, count(*) AS sales
        FROM sales GROUP BY ALL)
) WHERE rank <= 10
""")


def payment_method_share_monthly(sales: DataFrame) -> DataFrame:
    """Per month and payment method (as written): sales, revenue and share of the month's sales."""
    per_method = sales.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "Payment_Method"
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("Revenue").alias("revenue"))
    month = Window.partitionBy("year", "month")
    return per_method.withColumn("share", F.col("sales") / F.sum("sales").over(month))


PAYMENT_METHOD_SHARE_MONTHLY_SQL = _with_sales("""
SELECT *, sales / sum(sales) OVER (PARTITION BY year, month) AS share FROM (
  SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
         Payment_Method, count(*) AS sales, sum(Revenue) AS revenue
  FROM sales GROUP BY ALL)
""")


def city_spellings(cities: DataFrame) -> DataFrame:
    """Each distinct written ``Ship_City`` with its unified spelling ``city`` (NFC, trimmed)."""
    return cities.select("Ship_City").where(F.col("Ship_City").isNotNull()).distinct().withColumn(
        "city", nfc_trimmed("Ship_City")
    )


def city_revenue(sales: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Per shipping city, spellings unified (NFC, trimmed): sales, revenue, distinct customers.

    Rows are first reduced to one per (written city, customer); the Python
    normaliser runs once per distinct written city, and its result is joined
    back before the final aggregation. ``cities`` is any frame holding the
    written cities (for example the raw table's ``Ship_City`` column alone,
    so that building the spelling map scans one column); by default the
    sales themselves.
    """
    per_written = sales.groupBy("Ship_City", "Customer_ID").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("Revenue").alias("revenue")
    )
    spellings = city_spellings(cities if cities is not None else per_written)
    per_city_customer = per_written.join(spellings, "Ship_City").groupBy("city", "Customer_ID").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")
    )
    return per_city_customer.groupBy("city").agg(
        F.sum("sales").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


CITY_REVENUE_SQL = _with_sales("""
SELECT trim(nfc_normalize(Ship_City), ' \t\n\r\f\v') AS city, count(*) AS sales, sum(Revenue) AS revenue,
       count(DISTINCT Customer_ID) AS customers
FROM sales GROUP BY 1
""")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Sales, revenue and distinct customers for every choice of month, category, city and payment method.

    A dimension that is not chosen is null. Sales are first added up per
    customer and combination, so what is multiplied for the subtotals is no
    longer single sales; city spellings are unified as in :func:`city_revenue`.
    """
    written = sales.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), category_key("Category").alias("category"), "Ship_City", "Payment_Method", "Customer_ID"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("Revenue").alias("amount"))
    unified = written.join(city_spellings(written), "Ship_City")
    return unified.cube("sale_month", "category", "city", "Payment_Method").agg(
        F.sum("n").alias("sales"), F.sum("amount").alias("revenue"), F.countDistinct("Customer_ID").alias("customers")
    )


SALES_CUBE_SQL = _with_sales("""
, placed AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, lower(trim(Category)) AS category,
                    trim(nfc_normalize(Ship_City), ' \t\n\r\f\v') AS city, Payment_Method, Revenue, Customer_ID FROM sales)
SELECT sale_month, category, city, Payment_Method, count(*) AS sales, sum(Revenue) AS revenue, count(DISTINCT Customer_ID) AS customers
FROM placed GROUP BY CUBE (sale_month, category, city, Payment_Method) HAVING count(*) > 0
""")


def refunds_monthly(sales: DataFrame) -> DataFrame:
    """Per month: sales, refunds (negative revenue), refund total and refund rate."""
    refund = F.col("Revenue") < 0
    return sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(refund, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, F.col("Revenue"))), F.lit(0.0)).alias("refund_total"),
    ).withColumn("refund_rate", F.col("refunds") / F.col("sales"))


REFUNDS_MONTHLY_SQL = _with_sales("""
SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month, count(*) AS sales,
       count(*) FILTER (WHERE Revenue < 0) AS refunds,
       coalesce(sum(Revenue) FILTER (WHERE Revenue < 0), 0) AS refund_total,
       count(*) FILTER (WHERE Revenue < 0) / count(*) AS refund_rate
FROM sales GROUP BY ALL
""")
