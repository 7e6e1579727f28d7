"""CSV exports matched by header, column profiles and the publish command, on files made up for the test."""

import subprocess
import sys
from pathlib import Path

import pytest

from ledgerflow.operators.profile import column_profile, with_inferred_types
from ledgerflow.sources.csv_files import read_csv_by_header

FILES = {
    "a.csv": "id,name,price\r\n1,\" Tea, green \",2.5\r\n2,NA,NULL\r\n",
    "b.csv": 'price,id,colour\n7,3,"say ""red"""\n,4,"two\nlines"\n',
    "notes.txt": "id,name\n9,not an export\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_cells_go_where_their_own_header_says(spark, folder):
    from pyspark.sql.types import StructType

    rows = read_csv_by_header(spark, folder, StructType().add("id", "long").add("price", "double").add("size", "integer"))
    assert rows.columns == ["id", "price", "size", "colour", "name"]
    assert sorted(map(tuple, rows.collect())) == [
        (1, 2.5, None, None, " Tea, green "),
        (2, None, None, None, None),
        (3, 7.0, None, 'say "red"', None),
        (4, None, None, "two\nlines", None),
    ]
    with pytest.raises(FileNotFoundError):
        read_csv_by_header(spark, folder, pattern="*.tsv")


def test_profiles_and_types_cover_all_cells(spark, folder):
    rows = read_csv_by_header(spark, folder)
    got = {r.column: tuple(r)[1:] for r in column_profile(rows).collect()}
    assert got == {"id": ("bigint", 4, 0, 4), "price": ("double", 4, 2, 2), "colour": ("string", 4, 2, 2), "name": ("string", 4, 3, 1)}
    assert dict(with_inferred_types(rows).dtypes) == {c: kind for c, (kind, *_) in got.items()}
    cells = [("9223372036854775807", "1e3", "NaN", None), ("-9223372036854775809", ".5", "1", None)]
    cells = [(*row, part) for row, part in zip(cells, ("-12", None), strict=True)]
    odd = spark.createDataFrame(cells, "big string, sign string, nan string, none string, part string")
    expected = {"big": "double", "sign": "double", "nan": "string", "none": "string", "part": "bigint"}
    assert {r.column: r.type for r in column_profile(odd).collect()} == expected
    assert column_profile(odd.limit(0)).count() == 0


def publish(*folders):
    """Run the publish command in a shell of its own."""
    run = [sys.executable, "-m", "ledgerflow", "publish", *map(str, folders)]
    return subprocess.run(run, cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True, timeout=300)
