"""Every packaged report against its DuckDB statement, on the small and the odd tables."""

import pytest

from cargobloom.operators import commercial_sql, customer_names_sql, logistics_sql
from cargobloom.plans import jobs, reports_sql
from cargobloom.sources import order_lines_sql
from tests.oracle import assert_same_rows


def _statements():
    for module in (order_lines_sql, commercial_sql, customer_names_sql, logistics_sql, reports_sql):
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                yield attr[: -len("_SQL")].lower(), getattr(module, attr)


STATEMENTS = sorted(_statements())


@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_report_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
