"""Compare distributed primitives with brute-force results and check their skew handling."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    lit,
    sort_array,
    timestamp_micros,
    when,
)

from tests.compare import assert_same_rows, collect_rows
from tickloom.plans.components import find_connected_components
from tickloom.plans.running import (
    First,
    Highest,
    Last,
    Lowest,
    Reach,
    Total,
    with_row_number,
    with_running_aggregates,
    with_neighbours,
)
from tickloom.plans.scratch import materialize, release, replace_materialized
from tickloom.plans.selection import exact_percentile
from tickloom.plans.slicing import has_no_hot_keys, slice_hot_keys
from tickloom.plans.sliding import (
    Oldest,
    aggregate_lookback,
    with_trailing_aggregates,
    with_trailing_aggregates_by_width,
)

BRUTE_FORCE = {
    Total: sum,
    Lowest: lambda values: min(values, default=None),
    Highest: lambda values: max(values, default=None),
    First: lambda values: next(iter(values), None),
    Last: lambda values: next(reversed(values), None),
}


def generate_rows(seed, count=240):
    """Generate ordered (key, time, id, value) rows with a hot null key, ties and long null runs."""
    rng = random.Random(seed)
    times = sorted(rng.choice([0, 0, rng.randrange(-40, 40)]) for _ in range(count))
    keys = rng.choices([None, "warm", "cold"], [12, 4, 1], k=count)
    values = [
        None if 60 < n < 120 or n % 7 == 0 else rng.randrange(-50, 50)
        for n in range(count)
    ]
    return list(zip(keys, times, range(count), values))


def make_dataframe(spark, rows):
    rows = random.Random(0).sample(rows, len(rows))
    columns = dict(zip(["key", "time", "id", "value"], map(list, zip(*rows))))
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "time", timestamp_micros("time")
    )


def brute_force(rows):
    values = [row[3] for row in rows if row[3] is not None]
    return [agg_fn(values) for agg_fn in BRUTE_FORCE.values()]


def build_all_measures(frame=Reach.SO_FAR):
    return {
        f"{agg_cls.__name__}_{frame.name}": agg_cls("value", frame)
        for agg_cls in BRUTE_FORCE
    }


def test_running_aggregates(spark, any_slicing):
    rows, expected = generate_rows(1), []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        idx = group.index(row)
        windows = [group[: idx + 1], group[:idx], group[idx + 1 :], group]
        expected.append(
            (row[2], *[value for window in windows for value in brute_force(window)])
        )
    measures = {
        name: agg for frame in Reach for name, agg in build_all_measures(frame).items()
    }
    result = with_running_aggregates(
        make_dataframe(spark, rows), ["key"], ["time", "id"], measures
    )
    assert sorted(collect_rows(result.select("id", *measures))) == expected


def test_row_numbers_have_no_gaps(spark, any_slicing):
    rows = generate_rows(2)
    key_counts = Counter()
    expected = []
    for key, _, row_id, _ in rows:
        key_counts[key] += 1
        expected.append((row_id, key_counts[key]))
    result = with_row_number(
        make_dataframe(spark, rows), ["key"], ["time", "id"], "place"
    )
    assert sorted(collect_rows(result.select("id", "place"))) == expected


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_trailing_windows(spark, any_slicing, kind):
    rows, expected = generate_rows(3), []
    for key, time, row_id, _ in rows:
        window = [
            row for row in rows[: row_id + 1] if row[0] == key and row[1] >= time - 10
        ]
        expected.append((row_id, *brute_force(window), *brute_force(window[:-1])))
    measures = build_all_measures() | build_all_measures(Reach.BEFORE)
    typed_df = make_dataframe(spark, rows).withColumn("value", col("value").cast(kind))
    result = with_trailing_aggregates(typed_df, ["key"], "time", "id", 10, measures)
    assert sorted(collect_rows(result.select("id", *measures))) == expected


@pytest.mark.parametrize("width", [1, 3, 50])
def test_trailing_windows_with_invertible_aggregates(spark, any_slicing, width):
    rows, expected = generate_rows(9), []
    for key, time, row_id, _ in rows:
        window = [
            row
            for row in rows[: row_id + 1]
            if row[0] == key and row[1] >= time - width
        ]
        expected.append(
            (row_id, brute_force(window)[0], brute_force(window[:-1])[0], window[0][2])
        )
    measures = {
        "all": Total("value"),
        "prior": Total("value", Reach.BEFORE),
        "first": Oldest("id"),
    }
    result = with_trailing_aggregates(
        make_dataframe(spark, rows), ["key"], "time", "id", width, measures
    )
    assert sorted(collect_rows(result.select("id", *measures))) == expected


@pytest.mark.parametrize("widths", [[40], [30, 60, 300]])
def test_trailing_windows_on_dense_buckets_do_not_materialize(
    spark, any_slicing, scratch, widths
):
    rng = random.Random(10)
    existing_paths = set(scratch.iterdir())
    times = sorted(round(rng.gauss(0, rng.choice([40, 900]))) for _ in range(900))
    rows = [
        (key, times[row_id], row_id, value)
        for key, _, row_id, value in generate_rows(10, 900)
    ]
    expected = []
    for key, time, row_id, _ in rows:
        expected_row = [row_id]
        for width in widths:
            window = [
                row
                for row in rows[: row_id + 1]
                if row[0] == key and row[1] >= time - width
            ]
            expected_row += [len(window), brute_force(window[:-1])[0], window[0][2]]
        expected.append(tuple(expected_row))
    measures = {
        "size": Total(lit(1)),
        "prior": Total("value", Reach.BEFORE),
        "first": Oldest("id"),
    }
    windows = {
        width: {f"{name}_{width}": agg for name, agg in measures.items()}
        for width in widths
    }
    result = with_trailing_aggregates_by_width(
        make_dataframe(spark, rows), ["key"], "time", "id", windows
    )
    assert sorted(collect_rows(result.drop("key", "time", "value"))) == expected
    assert set(scratch.iterdir()) == existing_paths


def test_lookback_aggregates_facts_per_probe_row(spark, any_slicing):
    probes = generate_rows(4, 60)
    facts = generate_rows(5)
    expected = [
        (
            row_id,
            *brute_force(
                [f for f in facts if f[0] == key and time - 10 <= f[1] <= time]
            ),
        )
        for key, time, row_id, _ in probes
    ]
    probes_df = make_dataframe(spark, probes).drop("value")
    result = aggregate_lookback(
        probes_df,
        make_dataframe(spark, facts),
        ["key"],
        "time",
        "id",
        10,
        build_all_measures(),
    )
    assert sorted(collect_rows(result.select("id", *build_all_measures()))) == expected


def test_neighbours_span_multiple_slices(spark, any_slicing):
    rows, expected = generate_rows(6), []
    for key, _, row_id, _ in rows:
        group_ids = [row[2] for row in rows if row[0] == key]
        idx = group_ids.index(row_id)
        expected.append(
            (row_id, group_ids[max(idx - 12, 0) : idx] + group_ids[idx + 1 : idx + 13])
        )
    result = with_neighbours(
        make_dataframe(spark, rows), ["key"], ["time", "id"], "id", 12
    )
    neighbours = sort_array(array_compact("neighbours"))
    assert sorted(collect_rows(result.select("id", neighbours))) == expected


def test_slicing_balances_hot_key_with_identical_timestamps(spark):
    total, is_hot = 1_500_000, col("id") % 3 == 0
    skewed_df = spark.range(total).select(
        "id",
        when(is_hot, -1).otherwise(col("id") % 1_000).alias("key"),
        when(is_hot, 0).otherwise(col("id")).alias("time"),
    )
    assert has_no_hot_keys(skewed_df, ["id"]) and not has_no_hot_keys(
        skewed_df, ["key", "time"]
    )
    slices = slice_hot_keys(skewed_df, ["key"], ["time", "id"])
    assert (
        slices.rows.groupBy(*slices.keys).count().agg(F.max("count")).first()[0]
        < total / 50
    )
    assert collect_rows(slices.rows.filter(slices.is_cut).select("key").distinct()) == [
        (-1,)
    ]


def test_exact_percentile(spark, any_slicing):
    rng = random.Random(7)
    values = {
        "spread": [rng.lognormvariate(0, 8) for _ in range(333)],
        "one bin": [1 + rng.random() / 1e6 for _ in range(200)],
        "zeros": [0.0] * 150 + [5.0],
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "k STRING, v DOUBLE"
    )
    expected = [
        (key, sorted(group)[-(-99 * len(group) // 100) - 1])
        for key, group in values.items()
    ]
    assert sorted(collect_rows(exact_percentile(df, ["k"], "v", 99))) == sorted(
        expected
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(8).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(7, 7)]
    result = find_connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cleanup_deletes_only_superseded_materializations(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = replace_materialized(source_df, source_df)
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    second_df = replace_materialized(first_df, first_df)
    release(first_df, second_df.filter("id > 0"))
    assert (
        not any(file.exists() for file in files)
        and source_df.count() == second_df.count() == 3
    )
