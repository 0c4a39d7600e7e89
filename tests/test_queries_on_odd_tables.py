"""Run every query on edge-case data with the large-input code paths enabled."""

import numpy as np
import pytest

from lodgeclime.models import sql as models_sql
from lodgeclime.registry import discover_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    force_large_input_code_paths,
    run_sql,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    with force_large_input_code_paths(spark):
        yield odd_dir


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if get_reference_sql(name)]
)
def test_query_matches_sql(query_result, tables, name):
    assert (
        assert_matches_sql(query_result(name), tables, get_reference_sql(name)).num_rows
        > 0
    )


# Model queries mapped to the reference SQL for their non-estimated columns.
PARTIAL_REFERENCE_SQL = {
    "climate_zones": models_sql.CELL_CLIMATES,
    "next_day_temperature_forecast": models_sql.FORECAST_DAYS,
    "unobserved_cell_temperature_model": models_sql.WITHHELD_CELL_DAYS,
    "geocode_trust_model": models_sql.LABELLED_ANSWERS,
    "hotel_temperature_with_uncertainty": models_sql.ESTIMATED_HOTEL_DAYS,
}


@pytest.mark.parametrize("name", PARTIAL_REFERENCE_SQL)
def test_model_returns_expected_rows_with_finite_estimates(query_result, tables, name):
    actual = query_result(name)
    expected = run_sql(tables, PARTIAL_REFERENCE_SQL[name])
    assert_same_rows(actual.select(expected.column_names), expected)
    estimates = actual.drop_columns(expected.column_names).to_pandas().to_numpy()
    assert estimates.size > 0 and np.isfinite(estimates).all()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in discover_queries()
        if not (get_reference_sql(name) or name in PARTIAL_REFERENCE_SQL)
    ],
)
def test_query_without_sql_returns_rows(query_result, name):
    assert query_result(name).num_rows > 0
