"""Round-trip properties of the message and CSV codecs on generated rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerflow.schema import TXN_SCHEMA
from ledgerflow.sources.csv_files import read_export, write_csv

text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\'\\\n\r\t–éß東😀NA')), max_size=12),
)
number = st.one_of(st.none(), st.floats(allow_infinity=False, width=64), st.sampled_from([0.0, -0.0, 1.005, 1e22]))
integer = st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62))
row = st.tuples(text, integer, text, text, text, integer, number, number, text, text, text)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_csv_round_trip(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv") / "export")
    write_csv(spark.createDataFrame(rows, TXN_SCHEMA), folder)
    back = [tuple(r) for r in read_export(spark, folder).collect()]
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert len(back) == len(want)
    for a, b in zip(sorted(back, key=repr), sorted(want, key=repr)):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
