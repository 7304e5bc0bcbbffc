"""Spark SQL expressions that parse raw JSON-lines text.

Written as SQL text so the same expressions serve DataFrame jobs (through
``F.expr``) and catalog views declared over raw lines.

A line is *blank* when it is empty or only space, tab, CR and LF.  It is
*accepted* when, apart from that white space, it is exactly one JSON object,
and *rejected* otherwise (truncated text, arrays, bare values, markup, a
byte-order mark, two objects on one line).

Acceptance is decided by a single parse of ``[<line>,{"\\u0000":<h>}]`` as an
array of maps, where ``<h>`` is the line's own xxhash64: the parse yields two
elements, the first an object and the second the sentinel carrying ``h``,
only when the line holds one complete object and nothing after it.  A line
cannot smuggle in a sentinel that closes the array early without containing
its own hash.

Keys match a column when, lower-cased, they equal its name; when a line
spells a column several ways the last spelling wins.  Values are typed
strictly: bigint and int columns take JSON integers or strings holding only
a base-10 integer in range, double columns take JSON numbers or strings
holding only a decimal number, string columns take the decoded string (or a
number's JSON text).  Anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructType

# Sentinel object appended after the line inside the wrapping array, keyed by
# the JSON escape \u0000 (SQL text: the doubled backslash survives unescaping)
# and holding the line's hash.
_SENTINEL_OPEN = '{"\\\\u0000":'
_LINE_HASH = "xxhash64(value)"

WRAPPED = (
    f"from_json(concat('[', value, ',{_SENTINEL_OPEN}', cast({_LINE_HASH} AS string), '}}]'), "
    "'array<map<string,variant>>', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
)
# \\z: the very end of the text; $ would also match before a final line terminator.
BLANK = "(value rlike '^[ \\t\\r\\n]*\\\\z')"
ACCEPTED = (
    "(_w IS NOT NULL AND size(_w) = 2 AND try_element_at(_w, 1) IS NOT NULL "
    f"AND try_variant_get(try_element_at(try_element_at(_w, 2), chr(0)), '$', 'bigint') = {_LINE_HASH})"
)
OUTCOME = f"CASE WHEN {BLANK} THEN 'blank' WHEN {ACCEPTED} THEN 'accepted' ELSE 'rejected' END"
# The parse as a generator's only row: nothing that reads ``_w`` is moved below it, so each
# line is parsed once, whatever filters and columns follow. It is made in a column below the
# generator, since Spark takes a generator's output to be no larger than its input. Without
# that column, typed rows would seem far smaller than they are, and a join would collect a
# whole feed on the driver to broadcast it.
PARSED = f"{WRAPPED} AS _parsed"
PARSED_ONCE = "inline(array(struct(_parsed AS _w)))"
# The line with every number outside a string put in quotes, as written.
_QUOTED_NUMBERS = (
    "regexp_replace(value, "
    """'(?s)\\\\G((?:[^"0-9-]|"(?:[^"\\\\\\\\]|\\\\\\\\.)*+")*+)([-0-9][-+.0-9eE]*+)', '$1"$2"')"""
)
FEED = "regexp_extract(path, '^landing/([^/]+)/', 1)"
NESTED = "(path rlike '/replay/[^/]+$')"

_INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_INTEGER_TEXT = "'^[+-]?[0-9]+\\\\z'"
_DECIMAL_TEXT = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\\\z'"


def parse(lines: DataFrame) -> DataFrame:
    """Add ``_w``, the wrapped parse of each line's ``value``.

    A nested object may repeat a key. Spark accepts that only by a session setting, which
    is made here so that results don't depend on who built the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines.select("*", F.expr(PARSED)).select("*", F.expr(PARSED_ONCE)).drop("_parsed")


def _entry(column: str) -> str:
    return f"try_element_at(filter(map_entries(try_element_at(_w, 1)), e -> lower(e.key) = '{column}'), -1)"


def field(column: str) -> str:
    """The JSON value (variant) of the last key spelling ``column`` in any case."""
    return f"{_entry(column)}.value"


def _number_text(column: str) -> str:
    """The column's number as the line writes it: ``1.50`` and ``1e5``, not ``1.5`` and ``100000.0``."""
    return f"try_element_at(cast(try_parse_json({_QUOTED_NUMBERS}) AS map<string,string>), {_entry(column)}.key)"


def typed(column: str, data_type: DataType) -> str:
    """SQL for one strictly typed column of an accepted line."""
    v = field(column)
    kind = f"schema_of_variant({v})"
    text = f"cast({v} AS string)"
    if isinstance(data_type, StringType):
        # A parsed number loses its spelling. Only lines with such a number are read again.
        respelled = f"{kind} IN ('DOUBLE', 'FLOAT') OR {kind} LIKE 'DECIMAL%' OR ({text} = '0' AND {kind} <> 'STRING')"
        return f"CASE WHEN {respelled} THEN {_number_text(column)} ELSE {text} END"
    if isinstance(data_type, (LongType, IntegerType)):
        target = data_type.simpleString()
        return (
            f"CASE WHEN {kind} IN {_INTEGER_TYPES} THEN try_cast({v} AS {target}) "
            f"WHEN {kind} = 'STRING' AND {text} rlike {_INTEGER_TEXT} THEN try_cast({text} AS {target}) END"
        )
    if isinstance(data_type, DoubleType):
        return (
            f"CASE WHEN {kind} IN {_INTEGER_TYPES} OR {kind} = 'DOUBLE' OR {kind} = 'FLOAT' "
            f"OR {kind} LIKE 'DECIMAL%' THEN try_cast({v} AS double) "
            f"WHEN {kind} = 'STRING' AND {text} rlike {_DECIMAL_TEXT} THEN try_cast({text} AS double) END"
        )
    raise TypeError(f"no JSON typing rule for {data_type.simpleString()}")


def typed_columns(schema: StructType) -> list[str]:
    """``typed(...) AS name`` for every column of a feed schema."""
    return [f"{typed(f.name, f.dataType)} AS `{f.name}`" for f in schema.fields]
