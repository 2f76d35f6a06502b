"""Typed field extraction from one JSON log line.

Each line is parsed once into a VARIANT (``try_parse_json``); fields are then
read with ``try_variant_get``.  Rules shared by every log:

* a line is kept only when it parses and its first non-blank character is
  ``{`` (text after a complete object is tolerated);
* integer fields accept quoted or unquoted whole numbers; anything else is
  NULL, and a missing or ``null`` key gives 0 (member and quiz logs) or NULL
  (sales logs);
* text fields keep the value as written; a JSON number keeps its own text
  (``578.60`` stays ``578.60``), which the variant would normalize, so that
  text is cut from the line itself;
* scores are decimals rounded half-up to one place, money to four places;
  values that do not fit the column type become NULL.

Field expressions are built as SQL text, so a whole table's projection is
sent to Spark in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value the variant renders as a number (3871.00 renders as 3871, 1e3 as 1000.0).
_RENDERED_NUMBER = r"^-?[0-9]"
_WHOLE = r"^\\s*[-+]?[0-9]+\\s*$"
# A full date, with or without a time of day and a zone.
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def parse_line(line: Column) -> Column:
    """VARIANT of a JSON line, NULL when the text is not valid JSON."""
    return F.try_parse_json(line)


def is_json_object(line: Column, parsed: Column) -> Column:
    """True when the line parsed and holds a JSON object."""
    return parsed.isNotNull() & F.coalesce(line.rlike(r"^\s*\{"), F.lit(False))


# A string that is no key, a whole object or list inside another one, and the sign that there is one.
_STRING = r'("[^"\\]*"\s*:)|"(?:[^"\\]|\\.)*"'
_INNER = r"[\[{][^\[\]{}]*[\]}]"
_NESTED = r"[\[{:,]\s*[\[{]"


def top_level(line: Column) -> Column:
    """The line without what stands inside nested objects and lists, for ``text_sql``.

    Lines with nesting, which are rare, lose their text values as well.
    """
    body = F.regexp_replace(F.regexp_replace(line, r"^\s*\{", ""), _STRING, "$1")
    levels = F.sequence(F.lit(0), F.regexp_count(body, F.lit(r"[\[{]")))
    flat = F.aggregate(levels, body, lambda text, _: F.regexp_replace(text, _INNER, ""))
    return F.when(line.rlike(_NESTED), F.concat(F.lit("{"), flat)).otherwise(line)


def _get(parsed: str, key: str, type_name: str = "string") -> str:
    return f"try_variant_get({parsed}, '$.{key}', '{type_name}')"


def _first_present(parsed: str, keys: tuple[str, ...]) -> str:
    """Text rendering of the first key that is present and not null."""
    parts = [_get(parsed, k) for k in keys]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def _number_text(parsed: str, line: str, key: str) -> str:
    """The literal text of an unquoted number stored under the top-level ``key``.

    A key can only be preceded by ``{`` or ``,`` (and blanks) outside a string,
    so a look-alike inside a quoted value never matches.  ``line`` is the ``top_level`` of a
    line, as nested objects may use the same key.
    """
    pattern = r'[{,]\\s*"' + key + r'"\\s*:\\s*(-?[0-9][0-9.eE+\\-]*)'
    own = f"try_variant_get({parsed}, '$.{key}', 'variant')"
    same = f"try_cast(x AS DOUBLE) = {_get(parsed, key, 'double')}"
    return (f"CASE WHEN schema_of_variant({own}) <> 'STRING' "
            f"THEN get(filter(regexp_extract_all({line}, '{pattern}', 1), x -> {same}), 0) END")


def text_sql(parsed: str, line: str, keys: tuple[str, ...]) -> str:
    """Text field: the value as written, NULL when missing or null."""
    rendered = _first_present(parsed, keys)
    literals = [f"CASE WHEN {_get(parsed, k)} IS NOT NULL THEN {_number_text(parsed, line, k)} END" for k in keys]
    literal = literals[0] if len(keys) == 1 else f"coalesce({', '.join(literals)})"
    return (f"CASE WHEN {rendered} RLIKE '{_RENDERED_NUMBER}' "
            f"THEN coalesce({literal}, {rendered}) ELSE {rendered} END")


def int_sql(parsed: str, keys: tuple[str, ...], type_name: str = "int", missing_as_zero: bool = True) -> str:
    """Whole-number field; non-whole or out-of-range values give NULL."""
    text = _first_present(parsed, keys)
    value = f"CASE WHEN {text} RLIKE '{_WHOLE}' THEN try_cast({text} AS {type_name}) END"
    if missing_as_zero:
        return f"CASE WHEN {text} IS NULL THEN CAST(0 AS {type_name}) ELSE {value} END"
    return value


def score_sql(parsed: str, keys: tuple[str, ...], missing_as_zero: bool = False) -> str:
    """Score as DECIMAL(4,1), rounded half-up; 1000 or more in size gives NULL."""
    text = _first_present(parsed, keys)
    value = f"try_cast({text} AS DECIMAL(4,1))"
    if missing_as_zero:
        return f"CASE WHEN {text} IS NULL THEN CAST(0 AS DECIMAL(4,1)) ELSE {value} END"
    return value


def money_sql(parsed: str, keys: tuple[str, ...]) -> str:
    """Money as DECIMAL(10,4), rounded half-up; 1,000,000 or more gives NULL."""
    return f"try_cast({_first_present(parsed, keys)} AS DECIMAL(10,4))"


def timestamp_sql(parsed: str, keys: tuple[str, ...]) -> str:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` or ISO-8601 text (session zone UTC); other text gives NULL."""
    text = _first_present(parsed, keys)
    return f"CASE WHEN {text} RLIKE '{_TIMESTAMP}' THEN try_cast({text} AS TIMESTAMP) END"


# Column forms of the same rules, for use outside the ingest projection.
def json_text(parsed: str, line: str, *keys: str) -> Column:
    return F.expr(text_sql(parsed, line, keys))


def json_int(parsed: str, *keys: str, type_name: str = "int", missing_as_zero: bool = True) -> Column:
    return F.expr(int_sql(parsed, keys, type_name, missing_as_zero))


def json_score(parsed: str, *keys: str, missing_as_zero: bool = False) -> Column:
    return F.expr(score_sql(parsed, keys, missing_as_zero))


def json_money(parsed: str, *keys: str) -> Column:
    return F.expr(money_sql(parsed, keys))


def json_timestamp(parsed: str, *keys: str) -> Column:
    return F.expr(timestamp_sql(parsed, keys))
