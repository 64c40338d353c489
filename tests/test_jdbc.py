"""Tests for the JDBC helpers. Spark's JDBC calls are mocked and the URL is a placeholder."""

from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.builders import table, make_trade
from tests.compare import collect_rows
from tickloom.operators.intraday import with_trade_date
from tickloom.sources.jdbc import append_jdbc_table, read_jdbc_table

URL = "jdbc:postgresql://db.example/market"


def test_read_partitions_by_id_range_and_casts_to_schema(spark, monkeypatch):
    source_df = table(spark, "trades", [make_trade(5, 0), make_trade(90, 1)])
    jdbc_calls = []

    def fake_jdbc_read(reader, url, table_name, *partition_args, properties):
        if not partition_args:
            return source_df.selectExpr("min(id)", "max(id)")
        jdbc_calls.append((url, table_name, *partition_args))
        return with_trade_date(source_df).withColumn("id", source_df["id"].cast("int"))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    trades = read_jdbc_table(spark, URL, "trades", connections=4)
    assert jdbc_calls == [(URL, "trades", "id", 5, 90, 4)]
    assert (trades.dtypes, collect_rows(trades)) == (
        source_df.dtypes,
        collect_rows(source_df),
    )


def test_append_writes_only_schema_columns(spark, monkeypatch):
    source_df = table(spark, "trades", [make_trade(1, 0)])
    jdbc_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args: jdbc_calls.append((writer._df.columns, *args)),
    )
    append_jdbc_table(with_trade_date(source_df), URL, "trades")
    assert jdbc_calls == [(source_df.columns, URL, "trades", "append", {})]
