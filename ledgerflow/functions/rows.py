"""Expressions over whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest, as text, that is equal for rows that are equal in every column.

    Null equals null, NaN equals NaN and zero equals negative zero, as in ``distinct``.
    """
    floating = {name for name, kind in df.dtypes if kind in ("double", "float")}
    values = [(F.col(c) + F.lit(0.0) if c in floating else F.col(c)).alias(c) for c in df.columns]
    return F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}))
