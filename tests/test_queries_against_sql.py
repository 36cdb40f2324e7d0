"""Every query with a reference SQL statement must return the same result as that statement."""

import pytest

from spindlecast.queries import get_all_queries
from tests.compare import assert_same_table, run_sql, collect_sql_statements
from tests.conftest import large_table_settings, configured

QUERIES = get_all_queries()
STATEMENTS = collect_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_table_plans_match_reference_sql_on_edge_case_data(
    spark, awkward_folder, name
):
    with configured(spark, large_table_settings(heavy_rows=80, chunk_rows=700)):
        result = QUERIES[name](spark, awkward_folder).toArrow()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(STATEMENTS[name], awkward_folder))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_telemetry_csv",
        "training_set",
        "daily_alerts",
        "saved_model_threshold_alerts",
    ],
)
def test_end_to_end_jobs_match_reference_sql_on_sample_data(spark, sample_folder, name):
    assert_same_table(
        QUERIES[name](spark, sample_folder).toArrow(),
        run_sql(STATEMENTS[name], sample_folder),
    )
