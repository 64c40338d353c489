"""Tests for ingest parsing, encoding and validation. All malformed payloads are synthetic."""

import json
import math
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    timestamp_at,
    make_message_body,
    make_trade_frame,
    make_message,
    table,
)
from tests.compare import collect_rows
from tickloom.functions.oversized_json import shrink_json
from tickloom.operators import ingest
from tickloom.schemas import TRADE_FIELDS

VALID_JSON_OBJECTS = [
    "{}",
    ' \n{"symbol": "A", "price": 1e2, "volume": 2.0, "timestamp": -7}\t',
    '{"symbol": 7, "price": "1.5", "volume": true, "timestamp": 1.0}',
    '{"symbol": ["A"], "price": {"a": 1, "a": 2}, "volume": [], "timestamp": "1"}',
    '{"symbol": "A", "symbol": "B", "price": 1, "price": "x", "volume": "x", "volume": 3}',
    '{"sym\\u0062ol": "\\u00c5\\n\\"", "Price": 1, "extra": {"price": 2}, "_seal": 3}',
    '{"price": 1e999, "volume": -1e999, "timestamp": 9223372036854775808}',
    '{"price": 0.1234567890123456789012345678901234567890123, "timestamp": 9223372036854775807}',
    '{"price": 9007199254740993, "volume": 123456789012345678901234567890, "timestamp": 1e3}',
]
INVALID_JSON_OBJECTS = [
    *["", " ", "null", "7", '"text"', '""', "[]", '[{"price": 1}]', "plain words"],
    *[
        '{"price": 1',
        '{"price": 1} x',
        '{"price": 1}{}',
        '{"price": 1},{}',
        '{"price": 1}]',
    ],
    *[
        "{'price': 1}",
        '{"price": NaN}',
        '{"price": 01}',
        '{"price": 1,}',
        '{"x": "\t"}',
    ],
]


def make_messages_df(spark, payloads):
    return table(
        spark,
        "trade_messages",
        [make_message(n, payload) for n, payload in enumerate(payloads)],
    )


def expected_fields(record, field_names):
    symbol, price, volume, timestamp = map(record.get, field_names)
    return (
        symbol if type(symbol) is str else None,
        *(
            float(value) if type(value) in (int, float) else None
            for value in (price, volume)
        ),
        timestamp if type(timestamp) is int and abs(timestamp) < 2**63 else None,
    )


def test_decoding_matches_stdlib_json_parser(spark):
    decoded_df = ingest.decode_messages(
        make_messages_df(spark, VALID_JSON_OBJECTS)
    ).select("malformed", *TRADE_FIELDS[:4])
    field_names = ["symbol", "price", "volume", "timestamp"]
    assert collect_rows(decoded_df) == [
        (False, *expected_fields(json.loads(v), field_names))
        for v in VALID_JSON_OBJECTS
    ]


def test_producer_format_decodes_same_as_generic_json(spark):
    symbols = ["", "A B", "$1", "Å", 'Q"', "\\", "\x7f"]
    payloads = [
        make_message_body(0, price, price, symbol)
        for price in (0, 0.1, -1, 1e22, 7)
        for symbol in symbols
    ]
    payloads += [
        make_message_body(timestamp=time) for time in (0, 10**18 - 1, 2**63, 1.0)
    ]
    payloads += [
        make_message_body(ingested_at="soon"),
        make_message_body() + "x",
        make_message_body() + "\n",
        make_message_body() * 2,
    ]
    payloads += [
        make_message_body().replace(": 100", variant)
        for variant in (":100", ": 0100", ": 100.", ": ١")
    ]
    original_rows, indented_rows = (
        collect_rows(
            ingest.decode_messages(make_messages_df(spark, batch)).drop("msg_value")
        )
        for batch in (payloads, [f" {payload}" for payload in payloads])
    )
    assert original_rows == indented_rows


def test_payload_is_malformed_unless_single_utf8_json_object(spark):
    payloads = [
        *INVALID_JSON_OBJECTS,
        None,
        b'{"symbol": "\xff"}',
        "{}".encode("utf-16"),
    ]
    decoded_df = ingest.decode_messages(make_messages_df(spark, payloads)).select(
        "malformed", *TRADE_FIELDS
    )
    assert collect_rows(decoded_df) == [(True, *[None] * 5)] * len(payloads)


def test_valid_oversized_messages_and_frames_are_parsed(spark):
    nested_array = "[" * 50_000 + "]" * 50_000
    long_number = "1" * 1_001
    extra_fields = [
        f'"x": {"[" * 999}{"]" * 999}',
        f'"x": {nested_array}',
        f'"x": {long_number}',
        f'"{"n" * 60_000}": 1',
    ]
    payloads = [f"{{{field}, {make_message_body()[1:]}" for field in extra_fields]
    payloads += [
        make_message_body().replace(": 100", f":{whitespace}100.{'0' * 1_100}")
        for whitespace in (" ", "  ")
    ]
    decoded_df = ingest.decode_messages(
        make_messages_df(spark, [*payloads, *(payload[:-1] for payload in payloads)])
    )
    assert collect_rows(decoded_df.select("malformed", *TRADE_FIELDS)) == (
        [(False, "AAA", 100, 10, 1, timestamp_at(0))] * 6 + [(True, *[None] * 5)] * 6
    )

    data = f'{{"s": "A", "t": {long_number}, "p": -{long_number}}}, {nested_array}, {{"s": "B", "t": 7, "v": {nested_array}}}'
    frames = table(
        spark,
        "feed_frames",
        [(1, timestamp_at(0), f'{{"type": "trade", "data": [{data}]}}')],
    )
    assert collect_rows(ingest.flatten_frames(frames)) == [
        (1, 0, "A", -math.inf, None, None, timestamp_at(0)),
        (1, 2, "B", None, None, 7, timestamp_at(0)),
    ]


@settings(max_examples=2_000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},: 10-."', '"a"', '"a":', "null", "[1]"]), max_size=7
    )
)
def test_shrink_json_accepts_valid_and_rejects_invalid_json(tokens):
    for text in ("".join(tokens), f"[{''.join(tokens)}]", f"{{{''.join(tokens)}}}"):
        try:
            expected = [json.loads(text)]
        except ValueError:
            expected = None
        assert (
            (shrunk_json := shrink_json(text)) and [json.loads(shrunk_json)]
        ) == expected


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    noon = datetime(2024, 3, 13, 12)
    expected = dict.fromkeys(
        [
            *[
                "2024-03-13T12:00:00",
                "2024-03-13T12:00:00Z",
                "2024-03-13T08:00:00-04:00",
            ],
            *["2024-03-13T17:30:00+0530", "2024-03-13T13:00+01", "2024-03-13 12:00:00"],
            *["20240313T120000Z", "2024-03-13T12:00Z"],
        ],
        noon,
    )
    expected["2024-03-13T12:00:00.5"] = noon.replace(microsecond=500_000)
    expected["2024-03-13T12:00:00,123456999+00:00"] = noon.replace(microsecond=123_456)
    invalid_timestamps = [
        "",
        "pending",
        "now",
        "2024",
        "2024-03-13",
        "12:00:00",
        "2024-02-30T12:00:00Z",
    ]
    invalid_timestamps += [
        "2024-03-13T25:00:00Z",
        "2024-03-13T12:00:00 Europe/Paris",
        1710331200,
    ]
    expected |= dict.fromkeys(invalid_timestamps)

    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    messages = make_messages_df(
        tokyo_session,
        [make_message_body(ingested_at=raw_timestamp) for raw_timestamp in expected],
    )
    actual = [
        time
        for (time,) in collect_rows(
            ingest.decode_messages(messages).select("ingested_at")
        )
    ]
    assert dict(zip(expected, actual)) == expected


def test_invalid_tick_or_field_does_not_affect_others(spark):
    field_mapping = dict(zip(["symbol", "price", "volume", "timestamp"], "spvt"))
    elements = ["null", "5", '"{}"', "[{}]", *VALID_JSON_OBJECTS]
    payload = '{"type": "ping", "data": [' + ",".join(elements) + '], "type": "trade"}'
    for long_name, short_name in field_mapping.items():
        payload = payload.replace(f'"{long_name}"', f'"{short_name}"')
    ticks = ingest.flatten_frames(
        table(spark, "feed_frames", [(1, timestamp_at(0), payload)])
    )
    assert collect_rows(ticks) == [
        (1, index, *expected_fields(tick, "spvt"), timestamp_at(0))
        for index, tick in enumerate(json.loads(payload)["data"])
        if isinstance(tick, dict)
    ]


def test_frames_are_classified_by_first_matching_kind(spark):
    expected_kinds = dict.fromkeys([*INVALID_JSON_OBJECTS, None], "malformed") | {
        '{"data": [{}]}': "other_type",
        '{"type": "Trade", "data": [{}]}': "other_type",
        '{"type": ["trade"], "data": [{}]}': "other_type",
        '{"type": "trade"}': "no_data",
        '{"type": "trade", "data": null}': "no_data",
        '{"type": "trade", "data": {"s": "A"}}': "no_data",
        '{"type": "trade", "data": "[{}]"}': "no_data",
        '{"type": "trade", "data": []}': "empty",
        '{"type": "trade", "data": [null]}': "trade",
    }
    frames = table(
        spark,
        "feed_frames",
        [(n, timestamp_at(0), payload) for n, payload in enumerate(expected_kinds)],
    )
    assert collect_rows(ingest.classify_frames(frames).select("kind")) == [
        (k,) for k in expected_kinds.values()
    ]
    assert ingest.flatten_frames(frames).isEmpty()


numbers = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), numbers, numbers), min_size=30, max_size=60
    )
)
def test_encode_decode_round_trip(spark, ticks):
    ticks_df = ingest.flatten_frames(
        table(spark, "feed_frames", [make_trade_frame(1, 0.000_001, *ticks)])
    )
    decoded_df = ingest.decode_messages(
        ingest.encode_messages(ticks_df).select("msg_value")
    )
    assert collect_rows(decoded_df.select(*TRADE_FIELDS)) == [
        (*t, None, timestamp_at(0.000_001)) for t in ticks
    ]


def test_encoded_message_has_exactly_the_trade_fields(spark):
    payload = '{"type": "trade", "data": [{"s": "A", "p": -1e999, "x": 1}]}'
    ticks = ingest.flatten_frames(
        table(spark, "feed_frames", [(1, timestamp_at(0), payload)])
    )
    [(key, value)] = collect_rows(
        ingest.encode_messages(ticks).select("msg_key", "msg_value")
    )
    assert key == b"A"
    assert json.loads(value) == {
        "symbol": "A",
        "price": -math.inf,
        "volume": None,
        "timestamp": None,
        "ingested_at": "2024-01-02T15:00:00.000000+00:00",
    }


def test_watchlist_filter_accepts_list_or_dataframe(spark):
    frame_rows = [
        make_trade_frame(1, 0, ("A", 1, 1), ("a", 1, 1), (None, 1, 1), ("A", 1, 1))
    ]
    ticks = ingest.flatten_frames(table(spark, "feed_frames", frame_rows))
    subscriptions = table(
        spark,
        "subscriptions",
        [("A", timestamp_at(0)), ("A", timestamp_at(1)), (None, timestamp_at(0))],
    )
    for watchlist in (["A"], subscriptions):
        filtered_df = ingest.filter_by_watchlist(ticks, watchlist)
        assert sorted(collect_rows(filtered_df.select("tick_index"))) == [(0,), (3,)]


def test_validation_rounds_values_and_reports_first_reject_reason(spark):
    valid_cases = {
        make_message_body(price=1.00005, volume=2.5): (Decimal("1.0001"), 3),
        make_message_body(price=-1.00005, volume=-2.5): (Decimal("-1.0001"), -3),
        make_message_body(price=99999999.99994, volume=2147483647.4): (
            Decimal("99999999.9999"),
            2**31 - 1,
        ),
        make_message_body(
            price=0, volume=0.49999999999999994, symbol="", timestamp=None
        ): (0, 0),
        make_message_body(symbol="\U0001d538" * 10): (100, 10),
    }
    rejected_cases = {
        "{": "malformed",
        make_message_body(symbol="ELEVENCHARS", price=None): "symbol",
        make_message_body(price=99999999.99995, volume=None): "price",
        make_message_body(price=1e300): "price",
        make_message_body(volume=2147483647.5): "volume",
        make_message_body(volume=-1e30): "volume",
        make_message_body(ingested_at=None): "ingested_at",
    }
    validated_df = ingest.validate_trades(
        ingest.decode_messages(make_messages_df(spark, valid_cases | rejected_cases))
    )
    valid_df, rejected_df = ingest.split_validated(validated_df)
    assert collect_rows(valid_df.select("price", "volume")) == list(
        valid_cases.values()
    )
    assert collect_rows(
        rejected_df.selectExpr("string(msg_value)", "reject_reason")
    ) == list(rejected_cases.items())


def test_trade_tape_formats_lines(spark):
    expected_lines = {
        make_message_body(price=1234.5, volume=7): "[c1] AAA   $   1234.50 vol=7",
        make_message_body(
            0, 2.675, 0.5, "\U0001d538"
        ): "[c1] \U0001d538     $      2.67 vol=0.5",
        make_message_body(
            0, 123456789012, None, "LONG%sNAME"
        ): "[c1] LONG%sNAME $123456789012.00 vol=None",
        make_message_body(
            price=-0.0, volume=3e9
        ): "[c1] AAA   $     -0.00 vol=3000000000",
        make_message_body(price=None): None,
        make_message_body(symbol=None): None,
    }
    assert collect_rows(
        ingest.trade_tape(make_messages_df(spark, expected_lines), "c1")
    ) == [
        (0, n, line and f"{line} partition=0 offset={n}")
        for n, line in enumerate(expected_lines.values())
    ]
