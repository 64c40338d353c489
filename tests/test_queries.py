"""Check each catalog query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import make_edge_case_tables, write_input_file
from tests.compare import assert_matches_sql, collect_rows
from tickloom.plans.slicing import SLICE_ROWS_SETTING
from tickloom.queries.catalog import discover_queries, get_reference_sql

QUERIES = discover_queries()


def check(session, data_dir, name):
    result = QUERIES[name](session, str(data_dir))
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        rows = collect_rows(result)
        assert len(rows) == len(set(rows))
        assert not any(
            value != value for row in rows for value in row
        ), "NaN in the result"


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Submit the selected cases to a thread pool, since one small query leaves most cores idle."""
    data_dirs = {"given": data_root / "sf0.001"}
    data_dirs |= {
        dataset: tmp_path_factory.mktemp(dataset) for dataset in ("awkward", "empty")
    }
    for name, rows in make_edge_case_tables().items():
        write_input_file(data_dirs["awkward"], name, rows)
        write_input_file(data_dirs["empty"], name, [])

    sessions = {dataset: spark.newSession() for dataset in data_dirs}
    sessions["awkward"].conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    sessions["awkward"].conf.set(SLICE_ROWS_SETTING, 5)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(check, sessions[dataset], data_dirs[dataset], name)
        for dataset, name in ((case["tables"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
def test_query(outcomes, tables, name):
    outcomes[tables, name].result()
