"""Read and write trades and alerts over JDBC. The driver JAR must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES

ROWS_PER_REQUEST = 10_000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read "trades" or "alerts" over parallel connections, partitioned by id range."""
    schema = StructType.fromDDL(INPUT_TABLES[name])
    properties = {"fetchsize": str(ROWS_PER_REQUEST), **(properties or {})}
    bounds_query = (
        f"(SELECT MIN(id) AS first_id, MAX(id) AS last_id FROM {name}) id_range"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url, name, "id", min_id or 0, max_id or 0, connections, properties=properties
    )
    return df.to(schema)


def append_jdbc_table(
    df: DataFrame,
    url: str,
    name: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append to "trades" or "alerts". Writes are at-least-once: task retries may duplicate rows."""
    writer = df.to(StructType.fromDDL(INPUT_TABLES[name])).write.options(
        batchsize=ROWS_PER_REQUEST, numPartitions=connections
    )
    writer.jdbc(url, name, "append", dict(properties or {}))
