"""Column names and schemas of the sales data at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction columns as exported, in export order.
TXN_COLUMNS = [
    "Transaction_ID",
    "Customer_ID",
    "Product_ID",
    "Product_Name",
    "Category",
    "Units_Sold",
    "Revenue",
    "Discount_Applied",
    "Payment_Method",
    "Ship_City",
    "Transaction_Date",
]

TXN_SCHEMA = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Revenue", T.DoubleType()),
        T.StructField("Discount_Applied", T.DoubleType()),
        T.StructField("Payment_Method", T.StringType()),
        T.StructField("Ship_City", T.StringType()),
        T.StructField("Transaction_Date", T.StringType()),
    ]
)

# Landing partition columns, derived from the folder names year=/month=/day=.
LANDING_PARTITIONS = ["year", "month", "day"]

LANDED_SCHEMA = T.StructType(
    TXN_SCHEMA.fields
    + [T.StructField(c, T.IntegerType()) for c in LANDING_PARTITIONS]
)

LANDED_COLUMNS = TXN_COLUMNS + LANDING_PARTITIONS

# Curated table columns, in the order the curation job writes them.
CURATED_COLUMNS = [
    "Transaction_ID",
    "Customer_ID",
    "Product_ID",
    "Product_Name",
    "Category",
    "Units_Sold",
    "Revenue",
    "Discount_Applied",
    "Payment_Method",
    "Ship_City",
    "Transaction_Date",
    "day",
    "Discount_Amount",
    "year",
    "month",
    "Day_of_Week",
    "Is_Weekend",
]

# A message as a stream consumer receives it: base64 text payload plus envelope.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

# A message as the publishing job writes it: key plus raw UTF-8 JSON bytes.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Curated table partitioning.
CURATED_PARTITIONS = ["year", "month"]
