"""Each query with reference SQL returns the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from luxrank.plans import queries
from luxrank.plans.queries_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duck_rows

# Reports whose row order is part of the result.
ORDERED = {"tier_summary", "source_summary", "risk_summary", "validation_report"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    df = getattr(queries, name)(spark, folder)
    columns, expected = duck_rows(folder, REFERENCE_SQL[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected, columns, ordered=name in ORDERED)
