"""Reports over curated sales, compared with their reference SQL."""

import pytest

from ledgerflow.operators import cleaning, revenue
from ledgerflow.plans import reports
from ledgerflow.sources.tables import landed
from tests.compare import check_query
from tests.conftest import duck


def test_filter_not_null(spark, tables_dir):
    check_query(reports.filter_not_null(spark, tables_dir), duck(tables_dir), cleaning.FILTER_NOT_NULL_SQL)


@pytest.mark.parametrize(
    "name,sql",
    [("message_roundtrip", reports.MESSAGE_ROUNDTRIP_SQL), ("csv_export_roundtrip", reports.CSV_EXPORT_ROUNDTRIP_SQL)],
)
def test_round_trips(spark, tables_dir, name, sql):
    check_query(getattr(reports, name)(spark, tables_dir), duck(tables_dir), sql, rel=0, abs_=0)
