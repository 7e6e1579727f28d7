"""Tables kept as versions, so that a rewrite is all or nothing.

A table folder holds a ``table_version=*`` folder for each write, and ``_log``
holds a numbered entry for each one that was published. The highest entry lists
the folders with the table's rows: one whole version, or partitions of several.
New rows are written beside the live ones and published by moving an entry into
the log, one step of the file system. A writer that fails, or that another one
overtakes, leaves the table as it was.

Nothing is removed but superseded folders that this same process wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

PREFIX = "table_version"
# Version folders that this process wrote.
_written: set[str] = set()


def _paths(spark: SparkSession, table_dir: str):
    """The table's file system, and a function that makes paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(table_dir).getFileSystem(spark._jsc.hadoopConfiguration()), path


def _entries(spark: SparkSession, table_dir: str) -> list[str]:
    fs, path = _paths(spark, table_dir)
    log = path(f"{table_dir}/_log")
    return sorted(s.getPath().getName() for s in fs.listStatus(log)) if fs.exists(log) else []


def _listed(spark: SparkSession, table_dir: str, entry: str) -> list[str]:
    fs, path = _paths(spark, table_dir)
    lines = fs.open(path(f"{table_dir}/_log/{entry}"))
    try:
        return list(iter(lines.readLine, None))
    finally:
        lines.close()


def live_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that hold the table's rows, relative to its own; none before the first version."""
    entries = _entries(spark, table_dir)
    return _listed(spark, table_dir, entries[-1]) if entries else []


def live_version(spark: SparkSession, table_dir: str) -> str:
    """The one folder that holds all of the table's rows."""
    folders = live_folders(spark, table_dir)
    if not folders:
        raise FileNotFoundError(f"{table_dir} has no published version")
    if len(folders) > 1 or "/" in folders[0]:
        raise ValueError(f"{table_dir} is spread over partitions of several versions; rebuild it first")
    return f"{table_dir}/{folders[0]}"


def read_live(reader: DataFrameReader, spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a versioned Parquet table."""
    folders = live_folders(spark, table_dir)
    if not folders:
        raise FileNotFoundError(f"{table_dir} has no published version")
    return reader.option("basePath", table_dir).parquet(*(f"{table_dir}/{f}" for f in folders)).drop(PREFIX)


def _partitions(spark: SparkSession, table_dir: str, folders: list[str], levels: int) -> list[str]:
    """The partition folders, ``levels`` deep, of whole versions among ``folders``; others are partitions already."""
    fs, path = _paths(spark, table_dir)
    found = []
    for folder in folders:
        inner = [] if "/" in folder else fs.globStatus(path(f"{table_dir}/{folder}" + "/*=*" * levels))
        found += [folder] if "/" in folder else ["/".join(str(s.getPath()).split("/")[-levels - 1 :]) for s in inner]
    return found


def _next_version(spark: SparkSession, table_dir: str) -> tuple[str, str]:
    name = f"{PREFIX}={uuid.uuid4().hex}"
    _written.add(f"{table_dir}/{name}")
    return f"{len(_entries(spark, table_dir)) + 1:010d}", name


def _publish(spark: SparkSession, table_dir: str, number: str, folders: list[str]) -> None:
    fs, path = _paths(spark, table_dir)
    fs.mkdirs(path(f"{table_dir}/_log"))
    draft = path(f"{table_dir}/_draft-{uuid.uuid4().hex}")
    entry = fs.create(draft, False)
    entry.writeBytes("\n".join(folders))
    entry.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    no_overwrite = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    files.rename(draft, path(f"{table_dir}/_log/{number}"), no_overwrite)


def publish_version(spark: SparkSession, table_dir: str, write: Callable[[str], bool | None]) -> str | None:
    """Have ``write(folder)`` write all of the table anew, make that live and return its folder.

    Where ``write`` returns false, the table stays as it is and nothing is
    returned. Fails, publishing nothing, if another version was published
    meanwhile.
    """
    number, name = _next_version(spark, table_dir)
    if write(f"{table_dir}/{name}") is False:
        return None
    _publish(spark, table_dir, number, [name])
    return f"{table_dir}/{name}"


def publish_partitions(spark: SparkSession, table_dir: str, write: Callable[[str], None], levels: int, append: bool = False) -> bool:
    """Have ``write(folder)`` write some partitions, ``levels`` folders deep, and make them live.

    They replace the table's partitions of the same values or, with ``append``,
    add to them; files of other partitions stay as they are. Returns whether
    anything was written. Fails like :func:`publish_version`.
    """
    live = _partitions(spark, table_dir, live_folders(spark, table_dir), levels)
    number, name = _next_version(spark, table_dir)
    write(f"{table_dir}/{name}")
    new = _partitions(spark, table_dir, [name], levels)
    replaced = set() if append else {p.split("/", 1)[1] for p in new}
    if new:
        _publish(spark, table_dir, number, [p for p in live if p.split("/", 1)[1] not in replaced] + new)
    return bool(new)


def remove_superseded(spark: SparkSession, table_dir: str, keep: int = 1) -> list[str]:
    """Remove the folders of this process's writes that none of the last ``keep`` published versions uses.

    Returns the unused folders that are left because an earlier run wrote them;
    whoever runs the table decides about those. Readers of removed versions
    fail, and nothing else may be writing the table.
    """
    fs, path = _paths(spark, table_dir)
    used = {folder for entry in _entries(spark, table_dir)[-keep:] for folder in _listed(spark, table_dir, entry)}
    left = []
    for name in sorted(s.getPath().getName() for s in fs.listStatus(path(table_dir))):
        if not name.startswith(f"{PREFIX}=") or name in used:
            continue
        depth = next((u.count("/") for u in used if u.startswith(f"{name}/")), 0)
        unused = [p for p in _partitions(spark, table_dir, [name], depth) if p not in used] if depth else [name]
        if f"{table_dir}/{name}" in _written:
            for folder in unused:
                fs.delete(path(f"{table_dir}/{folder}"), True)
        else:
            left += [f"{table_dir}/{folder}" for folder in unused]
    return left
