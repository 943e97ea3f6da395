"""Test every job on realistic, messy and empty tables against a reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from slopeledger.jobs import discover_jobs
from tests.support import by_hand
from tests.support.tables import to_multiset, get_physical_plan, query

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    "apply_batches": by_hand.batch_receipts,
    "apply_change_requests": lambda source: by_hand.apply_changes_sequentially(source)[
        0
    ],
    "refuse_oversold_lines": by_hand.served_lines,
}

# Estimates and models have no exact expected result. Here they must return one row per key; their
# accuracy is tested in test_estimates.py and test_models.py.
APPROXIMATE_RESULT_KEYS = {
    "approx_bill_percentiles": ["store_id"],
    "approx_distinct_customers": ["grouped_by", "store_id", "start_month"],
    "approx_heavy_equipment": ["equipment_id"],
    "forecast_category_demand": ["category", "day"],
    "plan_next_season_stock": ["equipment_id"],
    "predict_late_returns": ["rental_id"],
    "predict_rating_from_review": ["rental_id", "employee_id"],
    "recommend_equipment": ["customer_id", "place"],
    "segment_customers": ["customer_id"],
    "unusual_rentals": ["rental_id"],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def runs(request, spark, written_plans):
    """Yield a future of (DataFrame, rows, physical plans) for each selected test case.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """

    def run_job(name: str, source: str):
        session = spark.newSession()
        result_df = JOBS[name](session, source, **get_job_options(name, source))
        return (
            result_df,
            result_df.collect(),
            [*written_plans[session], get_physical_plan(result_df)],
        )

    def get_job_options(name: str, source: str) -> dict:
        namespace = f"built_from_{Path(source).name.replace('.', '_')}"
        return {"database": namespace} if name == "build_database" else {}

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def read_job_sql(name: str) -> str:
    path = Path(inspect.getfile(JOBS[name])).parent / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8")


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_job_returns_expected_rows(request, runs, name, tables):
    source = request.getfixturevalue(tables)
    result_df, rows, plans = runs[name, tables].result()

    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
    if name in APPROXIMATE_RESULT_KEYS:
        keys = {
            tuple(row[column] for column in APPROXIMATE_RESULT_KEYS[name])
            for row in rows
        }
        assert len(keys) == len(rows)
        assert bool(rows) == (tables != "empty")
    elif name in REFERENCE_IMPLEMENTATIONS:
        assert to_multiset(rows) == to_multiset(REFERENCE_IMPLEMENTATIONS[name](source))
    else:
        expected = query(source, read_job_sql(name)).to_arrow_table()
        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert result_df.schema.simpleString() == expected_schema.simpleString()
        assert to_multiset(rows) == to_multiset(expected.to_pylist())
