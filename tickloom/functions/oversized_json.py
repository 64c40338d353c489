"""Fallback for well-formed JSON that exceeds the JVM parser's size limits.

The limits are about 1,000 nesting levels, 1,000 digits per number and 50,000 characters per key.
No valid trade field is that deep or long, so the document can safely be shrunk to fit.
"""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tickloom.session import register_pickle_by_value

# Shorter input cannot reach any of the parser's limits.
MIN_OVERSIZED_LENGTH = 1000
_MAX_DEPTH = 8
_MAX_TOKEN_LENGTH = 500

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SPACE = r"[ \t\n\r]*+"
_TOKEN = re.compile(
    rf"{_SPACE}(?:(?P<name>{_STRING}{_SPACE}:)|(?P<value>{_STRING}|{_NUMBER}|true|false|null)"
    rf"|(?P<open>[\[{{])|(?P<close>[\]}}])|(?P<comma>,)){_SPACE}"
)
_VALUE_TOKEN_KINDS = {"value", "open"}


def shrink_json(text: str) -> str | None:
    """Shrink JSON by emptying deeply nested containers and long keys, and rounding long numbers.

    Return ``None`` unless ``text`` is exactly one well-formed value. Parsing is non-recursive.
    """
    output_tokens = []
    bracket_stack = []
    expected_kinds = _VALUE_TOKEN_KINDS
    pos = 0
    while (match := _TOKEN.match(text, pos)) and match.lastgroup in expected_kinds:
        kind = match.lastgroup
        token = match[match.lastgroup]
        pos = match.end()
        if kind == "close" and bracket_stack.pop() != token:
            return None
        if len(bracket_stack) <= _MAX_DEPTH:
            output_tokens.append(_shorten_token(kind, token))
        if kind == "open":
            bracket_stack.append("]" if token == "[" else "}")
        if kind in ("value", "close"):
            expected_kinds = {"comma", "close"} if bracket_stack else set()
        else:
            expected_kinds = (
                {"name"}
                if kind != "name" and bracket_stack[-1] == "}"
                else _VALUE_TOKEN_KINDS
            )
            expected_kinds = (
                expected_kinds | {"close"} if kind == "open" else expected_kinds
            )
    return "".join(output_tokens) if pos == len(text) and not expected_kinds else None


def shrink_json_column(text: Column) -> Column:
    """Apply :func:`shrink_json` to a column. Pass null for all but the rare rows that need it."""
    register_pickle_by_value()

    @arrow_udf(StringType())
    def shrink_json_udf(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return batch
        return pa.array(
            [text and shrink_json(text) for text in batch.to_pylist()], batch.type
        )

    return shrink_json_udf(text)


def _shorten_token(kind: str, token: str) -> str:
    if len(token) <= _MAX_TOKEN_LENGTH or (kind == "value" and token.startswith('"')):
        return token
    return '"":' if kind == "name" else repr(float(token)).replace("inf", "1e999")
