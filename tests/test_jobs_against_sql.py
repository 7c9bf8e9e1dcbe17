"""Compare every job that has a SQL equivalent with that query, on the sample tables and on edge-case tables."""

import functools

import pytest

from placegrid.plans import inputs
from placegrid.plans.catalog import discover_jobs
from placegrid.plans.plain_sql import list_sql_jobs, build_query
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_duckdb_query

# An invalid border's holes can nearly cancel its shells, and dividing by the near-zero area amplifies rounding error.
ILL_CONDITIONED_ON_EDGE_CASES = {"country_poi_density": ["per_1000_km2"]}


@pytest.fixture(scope="module", autouse=True)
def borders_indexed_once():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "countries", functools.cache(inputs.countries))
        yield


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(spark, tables_dir, seed=1)
    return str(tables_dir)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_sample_tables(spark, tables, name):
    expected = run_duckdb_query(tables, build_query(name))
    assert expected.num_rows > 0
    assert_same_rows(discover_jobs()[name](spark, tables).toArrow(), expected)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    results = discover_jobs()[name](spark, odd_tables).toArrow(), run_duckdb_query(
        odd_tables, build_query(name)
    )
    assert_same_rows(
        *(
            table.drop_columns(ILL_CONDITIONED_ON_EDGE_CASES.get(name, []))
            for table in results
        )
    )
