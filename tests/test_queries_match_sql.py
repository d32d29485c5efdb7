"""Check every query that has reference SQL against the DuckDB result for that SQL.

Each query runs twice: on the unmodified sample tables, and on an adversarial copy with broadcast
joins disabled and an unusual session time zone. The physical plans of all writes are checked too.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from featureloom.queries.catalog import all_queries, get_reference_sql
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    physical_plan,
    settings,
    connect_duckdb,
)

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
ADVERSARIAL_SESSION_CONF = {
    **NO_BROADCASTS,
    "spark.sql.session.timeZone": "America/St_Johns",
}
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="module", params=["sample", "hostile"])
def runs(request, spark, data_dir, hostile_dir):
    """Return the input directory and a completed future per query. The small queries run concurrently."""
    input_dir, session_conf = data_dir / "sf0.001", {}
    if request.param == "hostile":
        input_dir, session_conf = hostile_dir, ADVERSARIAL_SESSION_CONF

    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def init_and_capture_plan(writer, df):
        # Threads started by a job or stream inherit the local property.
        plans[spark.sparkContext.getLocalProperty("query")].append(physical_plan(df))
        original_init(writer, df)

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        result_df = QUERIES[name](spark, str(input_dir))
        return result_df.toArrow(), "".join([*plans[name], physical_plan(result_df)])

    with pytest.MonkeyPatch.context() as patch, settings(spark, session_conf):
        patch.setattr(DataFrameWriter, "__init__", init_and_capture_plan)
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {name: pool.submit(run_query, name) for name in QUERIES}
    return input_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_avoids_slow_operators(runs, name):
    input_dir, futures = runs
    result, plan = futures[name].result()
    expected = (
        connect_duckdb(input_dir).sql(get_reference_sql(QUERIES[name])).to_arrow_table()
    )
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
