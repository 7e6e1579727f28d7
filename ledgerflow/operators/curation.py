"""Curation: turn landed records into the curated sales table.

``curate`` is the transformation of the ETL job: exact duplicates removed,
incomplete rows dropped, the written date replaced by its curated date, and
five columns added (discount amount, year, month, day of week and the weekend
flag). Rows whose date cannot be read are kept with null calendar fields, and
rows that differ only in how the date is spelled both stay, because the
deduplication runs before the date is parsed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import WEEKEND_DAYS, day_of_week, is_weekend, sale_date
from ledgerflow.functions.money import discount_amount
from ledgerflow.operators.cleaning import clean_rows
from ledgerflow.schema import CURATED_COLUMNS


def add_features(df: DataFrame, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Parse ``Transaction_Date`` to a date and add the five derived columns."""
    d = sale_date("Transaction_Date")
    out = df.select(
        *[c for c in df.columns if c not in ("Transaction_Date", "year", "month")],
        d.alias("Transaction_Date"),
    )
    dow = day_of_week("Transaction_Date")
    return (
        out.withColumn("Discount_Amount", discount_amount("Revenue", "Discount_Applied"))
        .withColumn("year", F.year("Transaction_Date"))
        .withColumn("month", F.month("Transaction_Date"))
        .withColumn("Day_of_Week", dow)
        .withColumn("Is_Weekend", is_weekend(dow, weekend_days))
    )


def curate(landed: DataFrame, weekend_days=WEEKEND_DAYS, optional: Collection[str] = ()) -> DataFrame:
    """Clean and enrich landed records into curated rows (see module doc).

    Columns beyond the known ones pass through, after them. They count when
    rows are compared, and a row without a value in one of them is incomplete
    unless the column is named in ``optional``.
    """
    featured = add_features(clean_rows(landed, optional), weekend_days)
    cols = [c for c in CURATED_COLUMNS if c in featured.columns]
    return featured.select(*cols, *[c for c in featured.columns if c not in CURATED_COLUMNS])


def calendar_features(landed: DataFrame, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Curated date, year, month, day of week and weekend flag for every landed row."""
    d = sale_date("Transaction_Date")
    dow = day_of_week(d)
    return landed.select(
        "Transaction_ID",
        "Transaction_Date",
        d.alias("sale_date"),
        F.year(d).alias("cal_year"),
        F.month(d).alias("cal_month"),
        dow.alias("Day_of_Week"),
        is_weekend(dow, weekend_days).alias("Is_Weekend"),
    )


def discount_amounts(landed: DataFrame) -> DataFrame:
    """Money discounted on every landed row; no row is dropped."""
    return landed.select(
        "Transaction_ID",
        "Revenue",
        "Discount_Applied",
        discount_amount("Revenue", "Discount_Applied").alias("Discount_Amount"),
    )



def routing_dates(landed: DataFrame) -> DataFrame:
    """Every landed row's calendar date as written, as ingest reads it to route the row."""
    from ledgerflow.functions.dates import routing_date

    return landed.select("Transaction_ID", "Transaction_Date", routing_date("Transaction_Date").alias("event_date"))


_SALE_DATE_SQL = (
    r"TRY_CAST(regexp_extract(trim(Transaction_Date), '(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1) AS DATE)"
)

CALENDAR_FEATURES_SQL = f"""
SELECT Transaction_ID, Transaction_Date, sd AS sale_date, CAST(year(sd) AS INT) AS cal_year,
       CAST(month(sd) AS INT) AS cal_month, CAST(dayofweek(sd) + 1 AS INT) AS Day_of_Week,
       CASE WHEN dayofweek(sd) + 1 IN (6, 7) THEN 1 ELSE 0 END AS Is_Weekend
FROM (SELECT *, {_SALE_DATE_SQL} AS sd FROM txn_landed)
"""

DISCOUNT_AMOUNTS_SQL = """
SELECT Transaction_ID, Revenue, Discount_Applied,
       CASE WHEN isnan(Revenue) THEN CAST('NaN' AS DOUBLE)
            ELSE CAST(round(CAST(CAST(Revenue / nullif(1 - Discount_Applied, 0) * Discount_Applied AS VARCHAR)
                 AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS Discount_Amount
FROM txn_landed
"""

CURATE_LANDED_SQL = f"""
SELECT Transaction_ID, Customer_ID, Product_ID, Product_Name, Category, Units_Sold, Revenue, Discount_Applied,
       Payment_Method, Ship_City, sd AS Transaction_Date, day,
       CAST(round(CAST(CAST(Revenue / nullif(1 - Discount_Applied, 0) * Discount_Applied AS VARCHAR)
            AS DECIMAL(38, 20)), 2) AS DOUBLE) AS Discount_Amount,
       CAST(year(sd) AS INT) AS year, CAST(month(sd) AS INT) AS month,
       CAST(dayofweek(sd) + 1 AS INT) AS Day_of_Week,
       CASE WHEN dayofweek(sd) + 1 IN (6, 7) THEN 1 ELSE 0 END AS Is_Weekend
FROM (SELECT *, {_SALE_DATE_SQL} AS sd FROM (SELECT DISTINCT * FROM txn_landed)
      WHERE Transaction_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Product_ID IS NOT NULL
        AND Product_Name IS NOT NULL AND Category IS NOT NULL AND Units_Sold IS NOT NULL
        AND Revenue IS NOT NULL AND NOT isnan(Revenue) AND Discount_Applied IS NOT NULL
        AND NOT isnan(Discount_Applied) AND Payment_Method IS NOT NULL AND Ship_City IS NOT NULL
        AND Transaction_Date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
"""

ROUTING_DATE_SQL = r"""
SELECT Transaction_ID, Transaction_Date,
  CASE WHEN regexp_matches(Transaction_Date, '^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$')
         THEN TRY_CAST(substr(Transaction_Date, 1, 10) AS DATE)
       WHEN regexp_matches(Transaction_Date, '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN try_strptime(Transaction_Date, '%m/%d/%Y')::DATE
       WHEN regexp_matches(Transaction_Date, '^\d{8}$')
         THEN try_strptime(Transaction_Date, '%Y%m%d')::DATE END AS event_date
FROM txn_landed
"""
