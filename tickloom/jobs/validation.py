"""Dry-run the table writer, splitting the topic's messages into accepted and rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.operators.ingest import split_validated, decode_and_validate_messages


def validate_to_folder(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``outcome=accepted`` and ``outcome=rejected`` under a new ``path``, and read both back.

    Messages are parsed only once. Rejected rows retain their rejection reason and raw value.
    """
    outcome = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
    validated = decode_and_validate_messages(messages).withColumn("outcome", outcome)
    validated.write.partitionBy("outcome").parquet(path)
    outputs = split_validated(
        messages.sparkSession.read.schema(validated.schema).parquet(path)
    )
    return tuple(
        df.filter(col("outcome") == name).drop("outcome")
        for df, name in zip(outputs, ["accepted", "rejected"])
    )
