"""Cleaning: exact deduplication and removal of incomplete rows.

Both operators compare whole rows. ``distinct`` and ``na.drop`` already treat
null as equal to null and NaN as equal to NaN, and drop NaN like null in
floating-point columns, so they are used as they are.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import sale_date


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows over every column (not by ID).

    Planned as a partial aggregate before the shuffle, so a large group of
    copies collapses on the map side instead of landing in one task.
    """
    return df.distinct()


def drop_incomplete_rows(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Drop rows holding a null in any column or NaN in a floating-point column.

    Empty text and the text ``NaN`` are values, not missing. Columns named in
    ``optional`` may be missing.
    """
    return df.na.drop(how="any", subset=[c for c in df.columns if c not in optional])


def filter_not_null(df: DataFrame, column: str = "Transaction_Date") -> DataFrame:
    """Rows whose ``column`` (by default the unparsed date) is not null.

    After :func:`drop_incomplete_rows` this keeps every row; on its own it
    removes only undated rows.
    """
    return df.where(F.col(column).isNotNull())


def clean_rows(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Deduplicate, then drop incomplete rows; columns named in ``optional`` may be missing.

    The null filter is written first: it depends only on the row's own values,
    so filtering before or after the deduplication keeps the same rows, and
    filtering first shrinks the deduplication shuffle.
    """
    return filter_not_null(dedup_rows(drop_incomplete_rows(df, optional)))


def sales(landed: DataFrame) -> DataFrame:
    """Clean landed rows that carry a sale date, with a ``sale_date`` column.

    A sale is a landed row that survives :func:`clean_rows` and whose trimmed
    ``Transaction_Date`` begins with a real ``yyyy-[m]m-[d]d`` date.
    """
    dated = drop_incomplete_rows(landed).where(sale_date("Transaction_Date").isNotNull())
    return dedup_rows(dated).withColumn("sale_date", sale_date("Transaction_Date"))


def sales_from_curated(curated: DataFrame) -> DataFrame:
    """The same sales rows read from the curated table instead of the landing records.

    The curated table already holds landed rows deduplicated and complete,
    with the curated date in ``Transaction_Date``; the sales are its dated
    rows. Reading it skips the whole-row deduplication shuffle, and filters on
    ``year`` and ``month`` prune partitions.
    """
    return curated.where(F.col("Transaction_Date").isNotNull()).withColumn("sale_date", F.col("Transaction_Date"))


# Reference SQL (DuckDB) for the sales rows that reports build on: landed rows
# deduplicated over all columns, without nulls or NaN, with a readable sale date.
SALES_SQL = r"""
SELECT * FROM (
  SELECT *, TRY_CAST(regexp_extract(trim(Transaction_Date),
           '(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$', 1) AS DATE) AS sale_date
  FROM (SELECT DISTINCT * FROM txn_landed)
  WHERE Transaction_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Product_ID IS NOT NULL
    AND Product_Name IS NOT NULL AND Category IS NOT NULL AND Units_Sold IS NOT NULL
    AND Revenue IS NOT NULL AND NOT isnan(Revenue)
    AND Discount_Applied IS NOT NULL AND NOT isnan(Discount_Applied)
    AND Payment_Method IS NOT NULL AND Ship_City IS NOT NULL AND Transaction_Date IS NOT NULL
    AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
) WHERE sale_date IS NOT NULL
"""

# Reference SQL (DuckDB) for the discount amount, rounded on its decimal text.
DISCOUNT_AMOUNT_SQL = (
    "CAST(round(CAST(CAST(Revenue / nullif(1 - Discount_Applied, 0) * Discount_Applied "
    "AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"
)

DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM txn_landed"

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM txn_landed
WHERE Transaction_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Product_ID IS NOT NULL
  AND Product_Name IS NOT NULL AND Category IS NOT NULL AND Units_Sold IS NOT NULL
  AND Revenue IS NOT NULL AND NOT isnan(Revenue)
  AND Discount_Applied IS NOT NULL AND NOT isnan(Discount_Applied)
  AND Payment_Method IS NOT NULL AND Ship_City IS NOT NULL AND Transaction_Date IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM txn_landed WHERE Transaction_Date IS NOT NULL"
