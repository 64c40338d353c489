"""Split a message backlog into bounded chunks, preserving order within each partition."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size

from tickloom.functions.columns import map_lookup
from tickloom.plans.scratch import materialize, release
from tickloom.sources.files import Folder
from tickloom.sources.loads import Load

MESSAGES_PER_CHUNK = 50_000_000
_CHUNK_INDEX_BITS = 24


def split_by_offset_range(
    messages: DataFrame,
    load: Load,
    plans_dir: Folder,
    chunk_size: int = MESSAGES_PER_CHUNK,
) -> Iterator[tuple[DataFrame, Load]]:
    """Split a micro-batch into offset ranges of about ``chunk_size`` messages, one load per range.

    Files may arrive out of offset order, so an order-sensitive consumer receives all pending files
    at once. Chunking limits the work lost on failure to one chunk rather than the whole backlog.
    Boundaries are persisted under ``plans_dir``, so a restart produces the same chunks and tables
    can skip those already committed.
    """
    base_load_number = load.number << _CHUNK_INDEX_BITS
    plan_dir = plans_dir / f"batch-{load.number}"
    num_chunks = -(-messages.count() // chunk_size)
    if num_chunks <= 1 and not plan_dir.exists():
        yield messages, Load(load.source, base_load_number)
        return

    def compute_boundaries() -> dict[int, list[int]]:
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        offsets = percentile_approx("msg_offset", quantiles, 100 * num_chunks)
        return dict(messages.groupBy("msg_partition").agg(offsets).collect())

    boundaries = plan_dir.remember(compute_boundaries)
    partition_boundaries = map_lookup("msg_partition", boundaries, "ARRAY<BIGINT>")
    chunk_index = size(
        F.filter(partition_boundaries, lambda bound: bound < col("msg_offset"))
    )
    staged = materialize(messages.withColumn("step", chunk_index), partition_by="step")
    for i in range(max(map(len, boundaries.values())) + 1):
        yield staged.filter(col("step") == i).drop("step"), Load(
            load.source, base_load_number + i
        )
    release(staged)
