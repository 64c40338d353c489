"""Strict per-field JSON parsing and JSON output options.

Fields are parsed as VARIANT and cast afterwards. A typed ``from_json`` would coerce ``7`` to the
symbol "7" and let one element of the wrong type invalidate its whole array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.functions.oversized_json import MIN_OVERSIZED_LENGTH, shrink_json_column
from tickloom.session import configure

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
OUTPUT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_SENTINEL = "_seal"

# ISO-8601 timestamps: the common format, which Spark casts directly, and the general form.
_COMMON_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of VARIANT ``fields``, null unless ``text`` is a single UTF-8 JSON object.

    Long input that fails to parse may just exceed JVM parser limits, so it is shrunk and retried.
    """
    configure(df.sparkSession)
    parsed_df = _with_parsed_json(df, output_col, text, fields)
    needs_retry = col(output_col).isNull() & (
        octet_length(text) >= MIN_OVERSIZED_LENGTH
    )
    shrunk_json = shrink_json_column(when(needs_retry & is_valid_utf8(text), text))
    retried_df = _with_parsed_json(
        parsed_df.withColumn("_rescued", shrunk_json),
        "_retried",
        col("_rescued"),
        fields,
    )
    return retried_df.withColumn(output_col, coalesce(output_col, "_retried")).drop(
        "_rescued", "_retried"
    )


def _with_parsed_json(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse a JSON object, rejecting trailing content that Spark would otherwise ignore.

    Spark stops after the first value, so the text is wrapped in an array, followed by a sentinel
    element holding its hash. The result is valid only if the parser reaches that sentinel.
    """
    text_hash = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL}":'), text_hash.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(f"`{field}`: VARIANT" for field in [*fields, _SENTINEL])
    parsed_array = from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}>>", _STRICT_OPTIONS
    )
    is_complete = (size(output_col) == 2) & (
        get(output_col, 1)[_SENTINEL].try_cast("bigint") == text_hash
    )
    parsed_object = when(is_complete & is_valid_utf8(text), get(output_col, 0))
    return with_columns_evaluated_once(
        df.withColumn(output_col, parsed_array), **{output_col: parsed_object}
    )


def as_string(field: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", col(field).try_cast("string"))


def as_number(field: str) -> Column:
    """Return the nearest double if the field is a JSON number, otherwise null."""
    # Strings and booleans are the only non-numeric JSON types that can be cast to double.
    is_wrong_type = schema_of_variant(field).isin("STRING", "BOOLEAN")
    return when(~is_wrong_type, col(field).try_cast("double"))


def as_integer(field: str) -> Column:
    """Return the field if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(field) == "BIGINT", col(field).try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would also accept year-only or time-only strings, and would apply the Spark
    session time zone.
    """
    normalized = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7 UTC$8"
    )
    normalized = replace(normalized, lit(":."), lit(":00."))
    normalized = replace(normalized, lit("UTCZ"), lit("UTC"))
    timestamp_str = when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return timestamp_str.try_cast("timestamp")
