"""Physical plans: no Python in the hot path, the expected shuffles, pruning."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, revenue
from ledgerflow.operators.curation import curate
from ledgerflow.sources.curated import read_month, write_curated
from ledgerflow.sources.tables import landed


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_curation_is_one_shuffle_without_python(spark, small_dir):
    p = plan(curate(landed(spark, small_dir)))
    assert "EvalPython" not in p
    assert p.count(") Exchange") == 1


def test_daily_revenue_is_two_shuffles_without_python(spark, small_dir):
    p = plan(revenue.daily_revenue(cleaning.sales(landed(spark, small_dir))))
    assert "EvalPython" not in p
    assert p.count(") Exchange") == 2
    assert "partial_sum" in p


def test_city_spellings_scan_one_column(spark, small_dir):
    table = landed(spark, small_dir)
    p = plan(revenue.city_revenue(cleaning.sales(table), table.select("Ship_City")))
    assert p.count(") ArrowEvalPython") == 1
    assert "ReadSchema: struct<Ship_City:string>" in p


def test_month_lookup_reads_one_partition(spark, small_dir, tmp_path):
    path = str(tmp_path / "curated")
    write_curated(curate(landed(spark, small_dir)), path)
    month = read_month(spark, path, 2024, 2)
    p = plan(month)
    pruning = p.split("PartitionFilters: ")[1].split("\n")[0]
    assert "(year#" in pruning and "= 2024)" in pruning and "(month#" in pruning and "= 2)" in pruning
    files = {r[0] for r in month.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("year=2024/month=2/" in f for f in files)
