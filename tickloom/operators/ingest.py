"""Convert vendor frames to topic messages, and messages to validated rows for the trades table.

All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get_json_object,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    rpad,
    size,
    split,
    struct,
    to_json,
    when,
)

from tickloom.functions import text
from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.functions.json_fields import (
    OUTPUT_OPTIONS,
    as_integer,
    as_number,
    as_string,
    parse_iso_timestamp,
    with_json_object,
)
from tickloom.plans.lookup import join_lookup
from tickloom.schemas import (
    MAX_SYMBOL_LENGTH,
    MESSAGE_POSITION,
    PRICE,
    TICK_POSITION,
    TRADE_FIELDS,
)

# Wire-format field names for vendor ticks and topic messages.
_TICK_ARRAY_SCHEMA = "ARRAY<STRUCT<s: VARIANT, p: VARIANT, v: VARIANT, t: VARIANT>>"
_MESSAGE_FIELDS = ["symbol", "price", "volume", "timestamp", "ingested_at"]

# Fast path for the producer's canonical format: unescaped ASCII and unsigned numbers. Nearly all
# messages match, and a single regex parses them in half the time of the strict JSON parser.
_TEXT, _NUMBER = r'"([ !#-\[\]-~]*+)"', r"((?:0|[1-9]\d*+)(?:\.\d++)?)"
_CANONICAL_MESSAGE_PATTERN = (
    rf'^\{{"symbol": ?{_TEXT}, ?"price": ?{_NUMBER}, ?"volume": ?{_NUMBER}, ?'
    rf'"timestamp": ?([1-9]\d{{0,17}}), ?"ingested_at": ?{_TEXT}\}}\z'
)

# Tape line fields: consumer, symbol, price, volume, partition, offset.
_TAPE_LINE_FORMAT = "[%s] %s $%10s vol=%s partition=%s offset=%s"
_TAPE_SYMBOL_WIDTH = 5


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame, classify it by ``kind`` and extract ``ticks`` from trade frames.

    Non-object elements of the frame's data array become nulls in ``ticks``.
    """
    parsed = with_columns_evaluated_once(
        with_json_object(frames, "body", col("payload"), ["type", "data"]),
        is_trade=as_string("body.type").eqNullSafe("trade"),
        ticks=col("body.data").try_cast(_TICK_ARRAY_SCHEMA),
    )
    kind = (
        when(col("body").isNull(), "malformed")
        .when(~col("is_trade"), "other_type")
        .when(col("ticks").isNull(), "no_data")
        .when(size("ticks") == 0, "empty")
        .otherwise("trade")
    )
    return parsed.select(
        "frame_id",
        "received_at",
        kind.alias("kind"),
        when(col("is_trade"), col("ticks")).alias("ticks"),
    )


def flatten_frames(frames: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Explode trade frames into one row per tick; missing or mistyped fields become null.

    ``keep_raw`` adds ``raw_tick``, which preserves the four original fields for quarantine.
    """
    ticks = (
        classify_frames(frames)
        .select(
            "frame_id",
            col("received_at").alias("ingested_at"),
            posexplode("ticks").alias("tick_index", "raw_tick"),
        )
        .filter(col("raw_tick").isNotNull())
    )
    typed = with_columns_evaluated_once(
        ticks,
        symbol=as_string("raw_tick.s"),
        price=as_number("raw_tick.p"),
        volume=as_number("raw_tick.v"),
        trade_ts=as_integer("raw_tick.t"),
    )
    return typed.select(
        "frame_id", "tick_index", *TRADE_FIELDS, *["raw_tick"] * keep_raw
    )


def filter_by_watchlist(
    trades: DataFrame, watchlist: DataFrame | Iterable[str]
) -> DataFrame:
    """Keep rows whose symbol is in ``watchlist``, a subscriptions table or a list of symbols."""
    if isinstance(watchlist, DataFrame):
        symbols = watchlist.select("symbol").distinct()
        return join_lookup(trades, symbols, ["symbol"], "semi").select(*trades.columns)
    return trades.filter(col("symbol").isin(list(watchlist)))


def encode_messages(trades: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the symbol) and ``msg_value`` (the trade as JSON, including null fields)."""
    fields = [
        col(name).alias(field) for name, field in zip(TRADE_FIELDS, _MESSAGE_FIELDS)
    ]
    payload = to_json(struct(*fields), OUTPUT_OPTIONS)
    # A value that overflows a double must stay a JSON number; Spark would write it as a string.
    overflowed = expr("greatest(abs(double(price)), abs(double(volume)))") == float(
        "inf"
    )
    overflow_payload = regexp_replace(
        payload, '(,"(?:price|volume)":)"(-?)Infinity"', r"$1$2\1e999"
    )
    return trades.withColumns(
        {
            "msg_key": col("symbol").cast("binary"),
            "msg_value": when(overflowed, overflow_payload)
            .otherwise(payload)
            .cast("binary"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the five trade fields and a ``malformed`` flag (not a single JSON object in valid UTF-8).

    A missing or mistyped field becomes null without affecting the other fields.
    """
    payload = col("msg_value").cast("string")
    # Non-canonical messages match the second alternative, which yields five empty parts.
    parts = split(
        regexp_replace(
            payload, f"{_CANONICAL_MESSAGE_PATTERN}|^(?s).*", '$1"$2"$3"$4"$5'
        ),
        '"',
    )
    symbol, price, volume, trade_ts, ingested_at = (
        col("parts")[index] for index in range(5)
    )
    is_canonical = price != ""
    parsed = with_json_object(
        messages.withColumn("parts", parts),
        "body",
        when(~is_canonical, payload),
        _MESSAGE_FIELDS,
    )
    typed = parsed.withColumns(
        {
            "symbol": when(is_canonical, symbol).otherwise(as_string("body.symbol")),
            "price": when(is_canonical, price.cast("double")).otherwise(
                as_number("body.price")
            ),
            "volume": when(is_canonical, volume.cast("double")).otherwise(
                as_number("body.volume")
            ),
            "trade_ts": when(is_canonical, trade_ts.cast("bigint")).otherwise(
                as_integer("body.timestamp")
            ),
            "ingested_at": when(is_canonical, ingested_at).otherwise(
                as_string("body.ingested_at")
            ),
        }
    )
    # VARIANT drops the sign of negative zero, which must still appear in formatted prices.
    raw_price = get_json_object(payload, "$.price").try_cast("double")
    is_zero = (col("price") == 0) & (raw_price == 0)
    return with_columns_evaluated_once(
        typed,
        malformed=~is_canonical.eqNullSafe(True) & col("body").isNull(),
        symbol=col("symbol"),
        price=when(is_zero, raw_price).otherwise(col("price")),
        ingested_at=parse_iso_timestamp(col("ingested_at")),
    ).select(*messages.columns, "malformed", *TRADE_FIELDS)


def validate_trades(trades: DataFrame) -> DataFrame:
    """Cast decoded messages or ticks to the trades table's types and add ``reject_reason``.

    The reason names the first field that violates the table schema, and is null for a valid
    trade. Rejected rows have their trade fields nulled but keep the rest, such as the raw value.
    """
    # Casting to decimal rounds the shortest decimal representation, with ties away from zero.
    rounded = trades.withColumns(
        {
            "price": col("price").try_cast(PRICE),
            "volume": col("volume").try_cast("decimal(10,0)").try_cast("int"),
        }
    )
    malformed = col("malformed") if "malformed" in trades.columns else lit(False)
    reason = (
        when(malformed, "malformed")
        .when(col("symbol").isNull() | (length("symbol") > MAX_SYMBOL_LENGTH), "symbol")
        .when(col("price").isNull(), "price")
        .when(col("volume").isNull(), "volume")
        .when(col("ingested_at").isNull(), "ingested_at")
    )
    return (
        with_columns_evaluated_once(rounded, reject_reason=reason)
        .withColumns({name: when(_is_valid(), col(name)) for name in TRADE_FIELDS})
        .drop("malformed")
    )


def decode_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate messages, setting ``raw_value`` and ``arrived_at`` on rejected rows."""
    return validate_trades(decode_messages(messages)).select(
        *[
            name
            for name in MESSAGE_POSITION + TICK_POSITION
            if name in messages.columns
        ],
        *TRADE_FIELDS,
        "reject_reason",
        when(~_is_valid(), col("msg_value")).alias("raw_value"),
        when(~_is_valid(), col("appended_at")).alias("arrived_at"),
    )


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`validate_trades` into accepted and rejected rows."""
    accepted = validated.filter(_is_valid()).drop(
        "reject_reason", "raw_value", "arrived_at"
    )
    return accepted, validated.filter(~_is_valid()).drop(*TRADE_FIELDS)


def extract_valid_trades(messages: DataFrame) -> DataFrame:
    """Return the valid trades, cast to the trades table's types, with their message positions."""
    accepted, _ = split_validated(decode_and_validate_messages(messages))
    return accepted


def trade_tape(messages: DataFrame, consumer: str) -> DataFrame:
    """Format each message as a readable ``line``, or null if its symbol or price is missing."""
    symbol = rpad("symbol", greatest(length("symbol"), lit(_TAPE_SYMBOL_WIDTH)), " ")
    line = format_string(
        _TAPE_LINE_FORMAT,
        lit(consumer),
        symbol,
        text.fixed("price", 2),
        coalesce(text.plain("volume"), lit("None")),
        *MESSAGE_POSITION,
    )
    is_printable = col("symbol").isNotNull() & col("price").isNotNull()
    return decode_messages(messages).select(
        *MESSAGE_POSITION, when(is_printable, line).alias("line")
    )


def _is_valid() -> Column:
    return col("reject_reason").isNull()
