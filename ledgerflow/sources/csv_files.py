"""CSV exports: read a folder of exports, write an export.

The dialect is the one sales exports use: a header line, comma separators,
cells holding a comma or a double quote quoted with inner quotes doubled, and
missing cells written as empty, ``NA`` or ``NULL``. Every cell is read as text
first; missing-value tokens become null and only then are the numeric
columns cast, so a token never makes a whole row malformed.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import TXN_SCHEMA

# Cell texts that mean "missing" in the exports.
NULL_TOKENS = ("", "NA", "NULL")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = TXN_SCHEMA,
    pattern: str = "*.csv",
    null_tokens=NULL_TOKENS,
) -> DataFrame:
    """Every file matching ``pattern`` in ``folder`` (not recursive), one row per data line.

    Adds ``file_name``, the source file's name. Raises ``FileNotFoundError``
    when no file matches: with an explicit schema Spark would otherwise
    return no rows silently. A file whose header names other columns, or the
    same in another order, fails the job.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        c = F.when(~c.isin(*null_tokens), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols, F.col("_metadata.file_name").alias("file_name"))


def _cells(spark: SparkSession, paths, names: list[str] | None, line_breaks: bool):
    """A reader of all cells as text, spaces kept; without ``names`` the columns are those of the files' header."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if names is not None:
        reader = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
    return reader.csv(paths)


def read_csv_by_header(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    pattern: str = "*.csv",
    null_tokens=NULL_TOKENS,
    line_breaks: bool = True,
) -> DataFrame:
    """Every file matching ``pattern`` in ``folder``, its cells matched to columns by the file's own header.

    Files may name their columns in any order and lack some. The result has the
    columns of ``schema``, typed, and after them every other column as text, in
    name order; without a schema all columns are text. A column that a file
    lacks is null in its rows, and so are empty cells and those in
    ``null_tokens``. Raises ``FileNotFoundError`` when no file matches.

    Only the first line of each file is read to find its header; files with the
    same header are then read together. Cells may hold line breaks, which keeps
    a file from being split over tasks; set ``line_breaks`` to false for large
    exports without them.
    """
    found = spark.read.option("pathGlobFilter", pattern).format("binaryFile").load(folder).select("path")
    paths = sorted(row.path for row in found.collect())
    if not paths:
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: tuple(_cells(spark, path, None, line_breaks).columns), paths))
    groups = defaultdict(list)
    for path, header in zip(paths, headers, strict=True):
        groups[header].append(path)
    parts = [_cells(spark, members, list(header), line_breaks) for header, members in groups.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    known = {f.name: f.dataType for f in schema.fields} if schema else {}
    columns = [*known, *sorted(c for c in rows.columns if c not in known)]
    cells = []
    for name in columns:
        cell = F.col(f"`{name}`") if name in rows.columns else F.lit(None).cast("string")
        cell = F.when(~cell.isin(*null_tokens), cell)
        cells.append(cell.try_cast(known.get(name, T.StringType())).alias(name))
    return rows.select(*cells)


def write_csv(df: DataFrame, folder: str, single_file: bool = False, append: bool = False) -> None:
    """Write ``df`` as CSV files with a header, keeping outer spaces, quoting as the exports do.

    ``folder`` must not exist yet, unless ``append`` adds files to it.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``. With ``single_file``
    the rows are written by one task in their current order (for an ordered
    export); otherwise each task writes its own part file.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("append" if append else "error")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(folder)
    )


def read_export(spark: SparkSession, folder: str, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Read back an export written by :func:`write_csv` with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(folder)
    )

