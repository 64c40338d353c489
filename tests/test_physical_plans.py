"""Check the physical plan properties that queries need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.builders import timestamp_at, table
from tickloom.operators.summaries import volume_per_minute
from tickloom.queries import alerts, audits, market, summaries


def get_explain_output(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_explain_output(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "query, windows",
    [
        (alerts.trailing_stats, 2),
        (alerts.price_spikes, 2),
        (alerts.volume_spikes, 2),
        (audits.bad_prints, 1),
        (audits.find_replayed_trades, 1),
        (market.running_vwap, 1),
    ],
)
def test_window_queries_shuffle_and_sort_once_without_joins_or_python_udfs(
    plan_of, query, windows
):
    nodes = extract_operators(plan_of(query))
    assert (nodes.count("Exchange"), nodes.count("Sort"), nodes.count("Window")) == (
        1,
        1,
        windows,
    )
    assert not any(re.search("Join|Cartesian|Python|Pandas", node) for node in nodes)


@pytest.mark.parametrize("query", [audits.reconcile_topic_with_table])
def test_filters_do_not_reparse_json(plan_of, query):
    parse_exprs = re.findall(r"from_json\(ArrayType.*", plan_of(query))
    is_retry = ["AS _retried" in expr for expr in parse_exprs]
    assert is_retry == [False, True] and "".join(parse_exprs).count("from_json(") == 2


def test_threshold_sweep_scans_and_sorts_trades_once(plan_of):
    plan = plan_of(alerts.alert_threshold_sweep)
    assert (plan.count("trades.parquet"), extract_operators(plan).count("Sort")) == (
        1,
        1,
    )


def test_order_flow_scans_trades_at_most_twice(plan_of, any_slicing):
    assert plan_of(market.order_flow_imbalance).count("trades.parquet") in (1, 2)


def test_summaries_prune_columns_and_aggregate_before_shuffle(plan_of):
    plan = plan_of(summaries.vwap_by_symbol)
    assert "ReadSchema: struct<symbol:string,price:decimal(12,4),volume:int>" in plan
    assert extract_operators(plan)[:3] == ["Scan", "HashAggregate", "Exchange"]


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in extract_operators(
        plan_of(summaries.recent_trades)
    )
    nodes = extract_operators(plan_of(market.largest_trades))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")
