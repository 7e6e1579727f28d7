"""Profile tables of unknown text columns: types, missing cells and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column of a table of text cells: ``column, type, cells, missing, distinct_values``.

    ``type`` is bigint when every cell that is not missing is a whole number in
    64 bits, else double when each is a decimal number, else string. Equal
    cells are counted together before anything is compared, and before the
    shuffle, so a value that most cells hold is no burden.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in rows.columns)))
    values = rows.select(cells.alias("cell")).groupBy("cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    # Null for a missing cell, which says nothing about the type.
    whole = F.when(value.isNotNull(), value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull())
    kind = F.when(F.count("value") == 0, "string").when(F.bool_and(whole), "bigint").when(F.bool_and(value.rlike(DECIMAL_NUMBER)), "double").otherwise("string")
    return values.groupBy("column").agg(
        kind.alias("type"),
        F.sum("n").alias("cells"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """The same table with each text column cast to the type that all its cells have."""
    types = {r.column: r.type for r in column_profile(rows).select("column", "type").collect()}
    return rows.select(*(F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in rows.columns))
