"""Reports over the sales tables, one function per report.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import cleaning, curation, customers, events, inbound, products, quality, revenue, sketches, timeseries
from ledgerflow.sources.tables import landed, messages, raw


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.sales(landed(spark, tables_dir))


def curated_sales(spark: SparkSession, curated_dir: str) -> DataFrame:
    """Sales rows read from a curated table folder, for running any report over it.

    Example: ``revenue.daily_revenue(curated_sales(spark, path))``.
    """
    from ledgerflow.sources.curated import read_curated

    return cleaning.sales_from_curated(read_curated(spark, curated_dir))


def curate_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of the landed records."""
    return curation.curate(landed(spark, tables_dir))


def dedup_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records without exact duplicates."""
    return cleaning.dedup_rows(landed(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records without a null or NaN anywhere."""
    return cleaning.drop_incomplete_rows(landed(spark, tables_dir))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose written date is present."""
    return cleaning.filter_not_null(landed(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar columns of every landed record."""
    return curation.calendar_features(landed(spark, tables_dir))


def discount_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money discounted on every landed record."""
    return curation.discount_amounts(landed(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: sales, revenue (refunds included) and money discounted."""
    return revenue.daily_revenue(_sales(spark, tables_dir))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and category (trimmed, lower-cased): sales, units and revenue."""
    return revenue.monthly_category_revenue(_sales(spark, tables_dir))


def weekend_weekday_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend (Friday and Saturday by default) against other days."""
    return revenue.weekend_weekday_revenue(_sales(spark, tables_dir))


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of week (1 = Sunday): sales, revenue, distinct days and revenue per day."""
    return revenue.day_of_week_profile(_sales(spark, tables_dir))


def discount_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct discount rate: sales, revenue and money discounted."""
    return revenue.discount_band_summary(_sales(spark, tables_dir))


def top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each month, ranked 1..10."""
    return revenue.top_products_monthly(_sales(spark, tables_dir))


def payment_method_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and payment method (as written): sales, revenue and share of the month's sales."""
    return revenue.payment_method_share_monthly(_sales(spark, tables_dir))


def city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipping city, spellings unified (NFC, trimmed): sales, revenue, distinct customers."""
    table = landed(spark, tables_dir)
    return revenue.city_revenue(cleaning.sales(table), table.select("Ship_City"))


def refunds_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: sales, refunds (negative revenue), refund total and refund rate."""
    return revenue.refunds_monthly(_sales(spark, tables_dir))


def routing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row's routing date as written."""
    return curation.routing_dates(landed(spark, tables_dir))


def data_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows and the defects curation removes or leaves behind."""
    return quality.data_quality_daily(landed(spark, tables_dir))


def curation_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, how many rows survive each curation step."""
    return quality.curation_funnel_daily(landed(spark, tables_dir))


def duplicate_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction IDs that occur with two or more distinct rows."""
    return quality.duplicate_id_conflicts(landed(spark, tables_dir))


def discount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose discount rate is negative (``negative``), exactly 1 (``full``) or above 1 (``above_one``)."""
    return quality.discount_anomalies(raw(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the highest total revenue, ranked 1..100 (ties by Customer_ID)."""
    return customers.top_customers(_sales(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.customer_rfm(_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue expected from each customer over the next year."""
    return customers.customer_lifetime_value(_sales(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers active in each later month."""
    return customers.monthly_cohort_retention(_sales(spark, tables_dir))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: new and returning customers and their revenue."""
    return customers.new_vs_returning_monthly(_sales(spark, tables_dir))


def customer_interpurchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days between purchase days, for customers buying on two or more days."""
    return customers.customer_interpurchase_gap(_sales(spark, tables_dir))


def repeat_purchase_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: customers, those buying in it on two or more days, and their share."""
    return customers.repeat_purchase_rate_by_category(_sales(spark, tables_dir))


def category_affinity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers buying in both categories of every pair, and the pair's lift."""
    return customers.category_affinity_pairs(_sales(spark, tables_dir))


def running_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale date and the running total since the first sale date."""
    return timeseries.running_daily_revenue(_sales(spark, tables_dir))


def revenue_7day_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale date and its trailing seven-calendar-day average (missing days count as 0)."""
    return timeseries.revenue_7day_moving_avg(_sales(spark, tables_dir))


def revenue_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale days whose revenue lies three or more standard deviations from the previous four weeks."""
    return timeseries.revenue_anomaly_days(_sales(spark, tables_dir))


def category_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: revenue, the previous calendar month's revenue and the growth."""
    return timeseries.category_mom_growth(_sales(spark, tables_dir))


def exp_smoothing_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed daily revenue over every calendar day of the sales period."""
    return timeseries.exp_smoothing_daily_revenue(_sales(spark, tables_dir))


def parse_transaction_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their strictly parsed event time; fails on an unreadable date."""
    return events.parse_transaction_time(raw(spark, tables_dir))


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their position in event-time order."""
    return events.sort_by_date(raw(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue by hour of day, from deduplicated raw rows written with a time."""
    return events.hourly_sales_profile(raw(spark, tables_dir))


def purchase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's timed purchases grouped into sessions split by gaps over thirty minutes."""
    return events.purchase_sessions(raw(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq`` and the payload text; null when ``data`` is not padded base64 or not UTF-8."""
    return inbound.decode_payloads(messages(spark, tables_dir))


def landing_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per landing day (resends counted each time) and the day's folder path."""
    return inbound.landing_day_counts(messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages that arrived on a later calendar day than the day they land in."""
    return inbound.late_arrivals(messages(spark, tables_dir))


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row encoded as a keyed JSON message and decoded back."""
    from pyspark.sql import functions as F

    from ledgerflow.functions.messages import encode_row
    from ledgerflow.plans.publish import decode_messages
    from ledgerflow.schema import TXN_COLUMNS, TXN_SCHEMA

    rows = raw(spark, tables_dir)
    encoded = rows.select(
        F.col("Transaction_ID").cast("string").alias("key"), encode_row(TXN_COLUMNS, TXN_SCHEMA).alias("value")
    )
    return decode_messages(encoded)


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table written as a CSV export in a fresh folder and read back with its schema."""
    from ledgerflow.sources.csv_files import read_export, write_csv
    from ledgerflow.workspace import new_folder

    folder = new_folder(spark, "csv-export")
    write_csv(raw(spark, tables_dir), folder)
    return read_export(spark, folder)


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: exact sales and an HLL estimate of distinct customers."""
    return sketches.approx_daily_distinct_customers(_sales(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: sales and approximate 50th, 90th and 99th percentile of revenue."""
    return sketches.approx_revenue_quantiles(_sales(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all sales rows, with their share."""
    return sketches.heavy_hitter_products(_sales(spark, tables_dir))


def stratified_sample_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one percent sample of sales, each row kept independently (so independently per month)."""
    return sketches.stratified_sample_monthly(_sales(spark, tables_dir))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered into four segments by recency, frequency and spend (k-means)."""
    from ledgerflow.operators import models

    return models.customer_segments_kmeans(_sales(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue forecast for the thirty days after the last sale date."""
    from ledgerflow.operators import models

    return models.daily_revenue_forecast(_sales(spark, tables_dir))


def discount_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression predicting whether a sale carries a discount."""
    from ledgerflow.operators import models

    return models.discount_propensity_model(_sales(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted messages arrive, per arrival month."""
    return inbound.arrival_delay_profile(messages(spark, tables_dir))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales and revenue at its close and now."""
    return inbound.month_close_restatement(messages(spark, tables_dir))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and kinds of value in the message payloads."""
    return inbound.payload_field_inventory(messages(spark, tables_dir))


def also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products that most customers of each product also bought."""
    return products.also_bought(_sales(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer that customers with the same purchases bought."""
    return products.recommend(_sales(spark, tables_dir))


def fill_product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records with missing product names and categories restored."""
    return products.fill_product_details(landed(spark, tables_dir))


def customer_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each sale's customer before its day."""
    return customers.history_features(_sales(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, category, city and payment method, with every subtotal."""
    return revenue.sales_cube(_sales(spark, tables_dir))


# Reference SQL (DuckDB): a message decodes to its row, NaN coming back null.
MESSAGE_ROUNDTRIP_SQL = """
SELECT Transaction_ID AS key, Transaction_ID, Customer_ID, Product_ID, Product_Name, Category, Units_Sold,
       CASE WHEN isnan(Revenue) THEN NULL ELSE Revenue END AS Revenue,
       CASE WHEN isnan(Discount_Applied) THEN NULL ELSE Discount_Applied END AS Discount_Applied,
       Payment_Method, Ship_City, Transaction_Date
FROM txn_raw
"""

# Reference SQL (DuckDB): a CSV export reads back unchanged, empty text coming back null.
CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT nullif(Transaction_ID, '') AS Transaction_ID, Customer_ID, nullif(Product_ID, '') AS Product_ID,
       nullif(Product_Name, '') AS Product_Name, nullif(Category, '') AS Category, Units_Sold, Revenue,
       Discount_Applied, nullif(Payment_Method, '') AS Payment_Method, nullif(Ship_City, '') AS Ship_City,
       nullif(Transaction_Date, '') AS Transaction_Date
FROM txn_raw
"""
