"""Check that each query with an equivalent SQL statement matches it and has no cross join in its plan."""

import pytest

from sluice.plans import all_queries, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, equivalent_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert "CartesianProduct" not in get_physical_plan(
        result_df
    ) and "NestedLoopJoin" not in get_physical_plan(result_df)
    assert spark.streams.active == []
