"""Tests that compare each query expressible in SQL with its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

from loadbay.queries import get_queries_by_name, loads, loads_sql, quality, quality_sql
from tests.compare import assert_matches_sql
from tests.runs import parametrize_runs


def sql_of(query):
    """Return the SQL constant named after the query in its sibling `_sql` module, or None."""
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


@parametrize_runs(*filter(sql_of, get_queries_by_name().values()))
def test_query_matches_reference_sql(run, database):
    assert_matches_sql(run.result, database, sql_of(run.query))


@parametrize_runs(quality.audit_dimension)
def test_audit_dimension_has_one_key_per_outcome(run, database):
    assert_matches_sql(
        run.result.drop("audit_key"), database, quality_sql.AUDIT_OUTCOMES
    )
    keys = run.result.values("audit_key")
    assert len(set(keys) - {None}) == len(keys)


@parametrize_runs(loads.nightly_warehouse_run)
def test_nightly_sales_audit_keys_map_one_to_one_to_outcomes(run, database):
    assert_matches_sql(run.result.drop("audit_key"), database, loads_sql.NIGHTLY_SALES)
    audit_rows = set(
        run.result.select("audit_key", "fecha_archivo", "failed_screens").rows()
    )
    assert (
        len(audit_rows)
        == len({row[0] for row in audit_rows} - {None})
        == len({row[1:] for row in audit_rows})
    )
