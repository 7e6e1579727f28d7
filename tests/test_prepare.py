"""The prepare job on a hand-made CSV folder."""

import os

import pytest
from ledgerflow.sources.csv_files import read_csv_folder

HEADER = "Transaction_ID,Customer_ID,Product_ID,Product_Name,Category,Units_Sold,Revenue,Discount_Applied,Payment_Method,Ship_City,Transaction_Date"

# Invented export rows for the test: quoting, NA/NULL tokens, CRLF endings and every date spelling.
ROWS_A = [
    'T3,1,P1,"say ""hi"", ok",Toys,1,10.0,0.0,Card,Alpha ,2024-01-05 10:00:00\r',
    "T1,2,P2,NA,Toys,2,NULL,0.1,Card,Beta,01/05/2024\r",
    "T2,3,P3,Plain,Toys,3,5.5,,Card,Gamma,20240104\r",
]
ROWS_B = [
    "T0,4,P4,Other,Toys,1,1.0,0.5,Cash,Delta,2024-01-05T09:00:00-05:00",
    "T9,5,P5,Other,Toys,1,2.0,0.5,Cash,Delta,",
    "T1,2,P2,NA,Toys,2,NULL,0.1,Card,Beta,2024-01-05",
]


def _folder(tmp_path, extra=None):
    d = tmp_path / "exports"
    d.mkdir()
    (d / "a.csv").write_text("\n".join([HEADER + "\r"] + ROWS_A) + "\n", encoding="utf-8")
    (d / "b.csv").write_text("\n".join([HEADER] + ROWS_B + (extra or [])) + "\n", encoding="utf-8")
    (d / "manifest.txt").write_text("not,a,csv\n", encoding="utf-8")
    return str(d)


def test_read_folder_dialect(spark, tmp_path):
    read = read_csv_folder(spark, _folder(tmp_path))
    rows = {(r.Transaction_ID, r.file_name): r for r in read.collect()}
    assert len(rows) == read.count() == 6 and read.select("Revenue", "Category").distinct().count() == 5
    t3 = rows[("T3", "a.csv")]
    assert t3.Product_Name == 'say "hi", ok' and t3.Ship_City == "Alpha " and t3.Transaction_Date == "2024-01-05 10:00:00"
    t1 = rows[("T1", "a.csv")]
    assert t1.Product_Name is None and t1.Revenue is None and t1.Transaction_Date == "01/05/2024"
    assert rows[("T2", "a.csv")].Discount_Applied is None
    assert rows[("T9", "b.csv")].Transaction_Date is None


def test_no_csv_is_an_error(spark, tmp_path):
    d = tmp_path / "empty"
    d.mkdir()
    (d / "notes.txt").write_text("x\n")
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(d))


def test_columns_in_another_order_fail(spark, tmp_path):
    folder = _folder(tmp_path)
    names = HEADER.split(",")
    (tmp_path / "exports" / "c.csv").write_text(",".join(names[::-1]) + "\n" + ROWS_B[0] + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_folder(spark, folder).collect()
