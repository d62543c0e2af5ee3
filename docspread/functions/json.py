"""SQL expression builders for JSON documents held as text.

Documents are parsed once to VARIANT. Objects are read as
``map<string,variant>`` and arrays as ``array<variant>``; both casts are
``try_cast`` so a value of another shape reads as NULL instead of failing.

Every builder returns SQL text rather than a ``Column``. The same text then
serves ``DataFrame.selectExpr`` and ``CREATE VIEW ... AS SELECT``, and all
identifier and literal quoting goes through the two helpers below, because
keys come from the data and must be treated as untrusted.
"""

from __future__ import annotations

from collections.abc import Sequence

OBJECT_TYPE = "MAP<STRING, VARIANT>"
ARRAY_TYPE = "ARRAY<VARIANT>"

# A JSON string that closes the wrapper used by ``parse``. It starts
# with an escaped control character, which never appears unescaped in JSON.
_END_MARK = "\\u0001docspread-end"
_END_MARK_VALUE = "\u0001docspread-end"


def quote_ident(name: str) -> str:
    """Backtick-quote an identifier; keys may hold dots, spaces and quotes."""
    return "`" + name.replace("`", "``") + "`"


def quote_str(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslash escapes)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse(text_sql: str, strict: bool = False) -> str:
    """Parse text that holds exactly one JSON value to VARIANT; other text gives NULL, or an error if ``strict``.

    Spark's parser ignores text after the first value, so the text is parsed
    inside an array that ends with a marker string. The marker is the second
    element only if the text was one complete value. Repeated keys are accepted.
    """
    closing = quote_str(',"' + _END_MARK + '"]')
    value = (f"transform(array(try_parse_json(concat('[', {text_sql}, {closing}))), w -> "
             f"IF(try_variant_get(w, '$[1]', 'string') = {quote_str(_END_MARK_VALUE)}, "
             f"try_variant_get(w, '$[0]', 'variant'), NULL))[0]")
    return f"coalesce({value}, parse_json(concat('not one JSON value: ', {text_sql})))" if strict else value


def as_object(v_sql: str) -> str:
    """The value as a map of its entries, NULL unless it is an object."""
    return f"try_cast({v_sql} AS {OBJECT_TYPE})"


def as_array(v_sql: str) -> str:
    """The value as an array of its elements, NULL unless it is an array."""
    return f"try_cast({v_sql} AS {ARRAY_TYPE})"


def as_text(v_sql: str) -> str:
    """Text of a value: strings unquoted, containers and numbers as JSON, JSON null as NULL."""
    return f"CAST({v_sql} AS STRING)"


# Strings, numbers, and the text between them, of a compact JSON document.
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|[^"0-9-]+'


def canonical_number(t: str) -> str:
    """A number's text as its significant digits and a power of ten, so equal values give equal texts."""
    fraction = f"regexp_extract({t}, '[.]([0-9]+)', 1)"
    power = f"coalesce(try_cast(regexp_extract({t}, '[eE]([+-]?[0-9]+)', 1) AS BIGINT), 0)"
    digits = f"ltrim('0', concat(regexp_extract({t}, '^-?([0-9]+)', 1), {fraction}))"
    return (f"transform(array({digits}), d -> IF(d = '', '0', concat(IF(startswith({t}, '-'), '-', ''), rtrim('0', d), 'e', "
            f"{power} - length({fraction}) + length(d) - length(rtrim('0', d)))))[0]")


def canonical(v_sql: str) -> str:
    """Text that is equal for equal JSON values at every depth: numbers by value, keys in any order."""
    tokens = f"regexp_extract_all(CAST({v_sql} AS STRING), {quote_str(_TOKENS)}, 0)"
    plain = f"array_join(transform({tokens}, t -> IF(t RLIKE '^-?[0-9]', {canonical_number('t')}, t)), '')"
    return (f"CASE schema_of_variant({v_sql}) WHEN 'STRING' THEN concat('\"', CAST({v_sql} AS STRING)) WHEN 'VOID' THEN 'null' "
            f"ELSE {plain} END")


def variant_path(segments: Sequence[str]) -> str | None:
    """A ``variant_get`` path addressing object keys only, or None if not expressible.

    Each segment is a literal key, so dots and digits never split a key or
    index an array. The path syntax has no escapes, so a key holding both
    quote characters cannot be written as a path.
    """
    parts = []
    for seg in segments:
        if "'" not in seg:
            parts.append("['" + seg + "']")
        elif '"' not in seg:
            parts.append('["' + seg + '"]')
        else:
            return None
    return "$" + "".join(parts)


def get(v_sql: str, segments: Sequence[str]) -> str:
    """The VARIANT found by following object keys; NULL when missing or crossing a non-object."""
    if not segments:
        return v_sql
    path = variant_path(segments)
    if path is not None:
        return f"try_variant_get({v_sql}, {quote_str(path)}, 'variant')"
    expr = v_sql
    for seg in segments:
        expr = f"try_element_at({as_object(expr)}, {quote_str(seg)})"
    return expr


def get_text(v_sql: str, segments: Sequence[str]) -> str:
    """Text of the value at a key path (see ``as_text``)."""
    if not segments:
        return as_text(v_sql)
    path = variant_path(segments)
    if path is not None:
        return f"try_variant_get({v_sql}, {quote_str(path)}, 'string')"
    return as_text(get(v_sql, segments))


def string_value(v_sql: str) -> str:
    """The text of a value only when it is a JSON string, else NULL."""
    return f"CASE WHEN schema_of_variant({v_sql}) = 'STRING' THEN CAST({v_sql} AS STRING) END"


def get_string(v_sql: str, segments: Sequence[str]) -> str:
    """The string at a key path, NULL when absent or of another JSON type."""
    return string_value(get(v_sql, segments))


def key_set(v_sql: str) -> str:
    """Array of the top-level keys of an object, NULL unless it is an object."""
    return f"map_keys({as_object(v_sql)})"
