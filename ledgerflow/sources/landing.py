"""The landing zone: accepted payloads as JSON lines under year=YYYY/month=MM/day=DD.

Records are the payload texts exactly as received (every field kept, line
breaks replaced by spaces). The zone is read back either as raw lines
(:func:`read_landing_lines`) or as typed records through a catalog table
(:func:`register_landing_table`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.messages import payload_fields, text_of
from ledgerflow.schema import LANDING_PARTITIONS, TXN_SCHEMA
from ledgerflow.sources.versions import live_version, publish_version


def padded_partitions(d) -> list:
    """Zero-padded ``year``, ``month``, ``day`` text columns of a date."""
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed line as ``payload`` with integer ``year``, ``month``, ``day`` from the folder names."""
    df = spark.read.text(landing_dir)
    return df.select(
        F.col("value").alias("payload"),
        *[F.col(c).cast("int").alias(c) for c in LANDING_PARTITIONS],
    )


def read_padded_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed line as ``value`` with zero-padded text ``year``, ``month``, ``day``, ready to be written again."""
    parts = [F.lpad(F.col(c).cast("string"), 4 if c == "year" else 2, "0").alias(c) for c in LANDING_PARTITIONS]
    return spark.read.text(landing_dir).select("value", *parts)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines with padded partition columns as day folders; only a large day gets several files."""
    lines.hint("rebalance", *LANDING_PARTITIONS).write.partitionBy(*LANDING_PARTITIONS).text(folder)


def landed_schema(spark: SparkSession, landing_dir: str, known: T.StructType = TXN_SCHEMA) -> T.StructType:
    """``known`` and after it, in name order, every further field that any landed record carries.

    The types of further fields are inferred from all records of the zone.
    """
    found = spark.read.option("allowNonNumericNumbers", True).json(landing_dir).schema
    names = {*known.names, *LANDING_PARTITIONS, "_corrupt_record"}
    return T.StructType([*known.fields, *(f for f in found.fields if f.name not in names)])


def read_landed_records(spark: SparkSession, landing_dir: str, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Every landed record with the fields of ``schema`` and its day; a bare NaN in a text field is missing.

    Spark's JSON source reads such a NaN as the text ``NaN``, which is a value.
    """
    return landed_records(read_landing_lines(spark, landing_dir), schema)


def landed_records(lines: DataFrame, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Lines with ``payload`` and their day as records; see :func:`read_landed_records`.

    Fields and their texts are unpacked from lists of one struct: Spark does not move later filters
    below such a step, where they would parse the line anew for every column they look at.
    """
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    fields = T.StructType([T.StructField(f.name, T.VariantType()) if f.name in text else f for f in schema.fields])
    rows = lines.select(F.explode(F.array(payload_fields("payload", fields))).alias("row"), *LANDING_PARTITIONS)
    values = F.struct(*(text_of(F.col("row")[n]).alias(n) if n in text else F.col("row")[n].alias(n) for n in schema.names))
    return rows.select(F.explode(F.array(values)).alias("row"), *LANDING_PARTITIONS).select("row.*", *LANDING_PARTITIONS)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Unregister an external table so that its name can point elsewhere; its files stay.

    A managed table of that name holds data of its own and is never dropped.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table; choose another name")
        spark.sql(f"DROP TABLE {table}")


def register_landing_table(spark: SparkSession, landing_dir: str, table: str, schema=TXN_SCHEMA) -> DataFrame:
    """Register the landing folder as an external JSON table, discover its partitions, return the table.

    The table's partition columns are integers; folder names such as
    ``month=01`` are read as 1.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table):
        raise ValueError(f"table name must be letters, digits and underscores: {table!r}")
    parts = ", ".join(f"`{c}` int" for c in LANDING_PARTITIONS)
    drop_external_table(spark, table)
    spark.sql(
        f"CREATE TABLE {table} ({_ddl(schema)}, {parts}) USING json "
        f"OPTIONS (allowNonNumericNumbers 'true') "
        f"PARTITIONED BY ({', '.join(LANDING_PARTITIONS)}) LOCATION '{landing_dir}'"
    )
    cols = [f.name for f in schema.fields] + LANDING_PARTITIONS
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
        return spark.table(table).select(*cols)
    # Over a zone written by a streaming file sink, Spark gives the table a
    # schema inferred from the records instead of this one.
    return read_landed_records(spark, landing_dir, schema)


def compact_landing(spark: SparkSession, table_dir: str) -> str:
    """Rewrite the many small files of a zone's days into few larger ones; records are unchanged.

    The zone is a versioned table (see :mod:`ledgerflow.sources.versions`). Its
    lines are read once and written once, to a new version that then becomes
    live; the old one stays for its readers until it is cleared. A day becomes
    one file, or several written by as many tasks once it exceeds
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. Returns the new
    version's folder.
    """
    lines = read_padded_lines(spark, live_version(spark, table_dir))
    return publish_version(spark, table_dir, lambda folder: write_lines(lines, folder))
