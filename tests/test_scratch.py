"""Test tracking and cleanup of materialized intermediate results."""

from tickloom.plans.scratch import (
    materialize,
    recorded_steps,
    release,
    replace_materialized,
)


def test_only_materializations_inside_context_are_recorded_and_released(spark, scratch):
    existing_paths = set(scratch.iterdir())
    before_df = materialize(spark.range(3))
    with recorded_steps() as steps:
        first_df = materialize(before_df.filter("id > 0"))
        second_df = replace_materialized(first_df, first_df.filter("id > 1"))
    after_df = materialize(second_df)
    release(*steps)

    assert len(steps) == 2 and len(set(scratch.iterdir()) - existing_paths) == 2
    assert (before_df.count(), after_df.count()) == (3, 1)
