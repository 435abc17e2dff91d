"""Cross-check commands against their reference SQL on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwarden.cli import COMMANDS
from stockwarden.crosscheck import has_reference_sql
from stockwarden.plans import manual, upkeep
from tests.compare import assert_matches_sql

# Query planning dominates the runtime of small jobs, so run several checks concurrently.
CONCURRENT_CHECKS = 5

QUERIES = [
    name for name in COMMANDS if not hasattr(upkeep, name) and not hasattr(manual, name)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_reference_sql(name)]


@pytest.fixture(scope="module")
def checks(request, spark, strained, small, awkward, empty):
    scenarios = {
        "ordinary": (spark, small),
        "awkward": (strained, awkward),
        "empty": (spark, empty),
    }

    def run_check(name: str, data: str) -> None:
        session, data_dir = scenarios[data]
        result_df = COMMANDS[name](session, data_dir)
        if has_reference_sql(name):
            assert_matches_sql(result_df, name, data_dir)
        else:
            result_df.write.format("noop").mode("append").save()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(CONCURRENT_CHECKS)
    yield {
        (case["name"], case["data"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_data(checks, name, data):
    checks[name, data].result()
