"""SQL expressions that reshape one document at a time.

All of them are row-local higher-order functions (``transform``, ``filter``,
``aggregate``), so they run inside the scan stage with no exchange.
"""

from __future__ import annotations

from .json import OBJECT_TYPE, as_array, as_object, quote_str, string_value
from .json import parse as parse_json

LEAF_TYPE = "ARRAY<STRUCT<path: ARRAY<STRING>, value: VARIANT>>"


def _children(entry: str) -> str:
    """Entries one level below an object-valued ``(path, value)`` entry."""
    return (
        f"transform(map_entries({as_object(entry + '.value')}), "
        f"kv -> named_struct('path', concat({entry}.path, array(kv.key)), 'value', kv.value))"
    )


def leaves(v_sql: str, text_sql: str) -> str:
    """Every non-object value reached by walking objects from the root.

    Returns ``array<struct<path: array<string>, value: variant>>``. Arrays,
    scalars and JSON null are leaves and arrays are not entered; empty objects
    give nothing; a root that is not an object gives an empty array.

    The walk is an ``aggregate`` fold that expands one object level per step.
    Its step count is the number of ``{`` characters in the text, an upper
    bound on the nesting depth, so any depth is handled; once nothing is left
    to expand a step returns its input unchanged.
    """
    root = (
        f"coalesce(transform(map_entries({as_object(v_sql)}), "
        f"kv -> named_struct('path', array(kv.key), 'value', kv.value)), "
        f"CAST(array() AS {LEAF_TYPE}))"
    )
    steps = f"greatest(1, length({text_sql}) - length(replace({text_sql}, '{{', '')))"
    is_obj = "e -> " + as_object("e.value") + " IS NOT NULL"
    is_leaf = "e -> " + as_object("e.value") + " IS NULL"
    step = (
        "(acc, i) -> IF(size(acc.pending) = 0, acc, named_struct("
        f"'done', concat(acc.done, filter(acc.pending, {is_leaf})), "
        f"'pending', flatten(transform(filter(acc.pending, {is_obj}), e -> {_children('e')}))))"
    )
    return (
        f"aggregate(sequence(1, {steps}), "
        f"named_struct('done', CAST(array() AS {LEAF_TYPE}), 'pending', {root}), "
        f"{step}, acc -> acc.done)"
    )


def nodes(v_sql: str, text_sql: str) -> str:
    """Like ``leaves``, but also keeps every object below the root, with its path.

    A cell of a deep view reads its path from the row's own document, so a
    path that is a leaf elsewhere but an object here shows the object; this
    lists exactly the values such cells can show.
    """
    root = (
        f"coalesce(transform(map_entries({as_object(v_sql)}), "
        f"kv -> named_struct('path', array(kv.key), 'value', kv.value)), "
        f"CAST(array() AS {LEAF_TYPE}))"
    )
    steps = f"greatest(1, length({text_sql}) - length(replace({text_sql}, '{{', '')))"
    is_obj = "e -> " + as_object("e.value") + " IS NOT NULL"
    step = (
        "(acc, i) -> IF(size(acc.pending) = 0, acc, named_struct("
        "'done', concat(acc.done, acc.pending), "
        f"'pending', flatten(transform(filter(acc.pending, {is_obj}), e -> {_children('e')}))))"
    )
    return (
        f"aggregate(sequence(1, {steps}), "
        f"named_struct('done', CAST(array() AS {LEAF_TYPE}), 'pending', {root}), "
        f"{step}, acc -> acc.done)"
    )


KEYED_VALUE_TYPE = "ARRAY<STRUCT<key: STRING, value: VARIANT>>"


def keyed_values(v_sql: str, text_sql: str) -> str:
    """Every value inside a document, objects and arrays entered, with the key that holds it.

    Returns ``array<struct<key: string, value: variant>>``; array elements
    carry the key of their array. The fold's step count is the number of
    ``{`` and ``[`` characters, an upper bound on the nesting depth, plus one for
    the innermost values.
    """
    obj = as_object("e.value")
    arr = as_array("e.value")
    expand = (
        f"e -> coalesce(transform(map_entries({obj}), kv -> named_struct('key', kv.key, 'value', kv.value)), "
        f"transform({arr}, x -> named_struct('key', e.key, 'value', x)), CAST(array() AS {KEYED_VALUE_TYPE}))"
    )
    root = f"array(named_struct('key', CAST(NULL AS STRING), 'value', {v_sql}))"
    steps = f"1 + length({text_sql}) - length(replace(replace({text_sql}, '{{', ''), '[', ''))"
    step = (
        "(acc, i) -> IF(size(acc.pending) = 0, acc, named_struct("
        "'done', concat(acc.done, acc.pending), "
        f"'pending', flatten(transform(acc.pending, {expand}))))"
    )
    return (
        f"aggregate(sequence(1, {steps}), "
        f"named_struct('done', CAST(array() AS {KEYED_VALUE_TYPE}), 'pending', {root}), "
        f"{step}, acc -> acc.done)"
    )


ELEMENT_TYPE = "ARRAY<STRUCT<array_path: ARRAY<STRING>, positions: ARRAY<INT>, value: VARIANT>>"


def array_elements(v_sql: str, text_sql: str) -> str:
    """Every element of every array inside a document, at any depth.

    Returns ``array<struct<array_path: array<string>, positions: array<int>, value: variant>>``: the keys from the root to
    the array, and the 1-based positions of the elements around this one and its
    own. An array inside an array adds a position but no key. Steps are bounded as in ``keyed_values``.
    """
    keys = (f"transform(map_entries({as_object('e.value')}), kv -> named_struct("
            f"'array_path', concat(e.array_path, array(kv.key)), 'positions', e.positions, 'value', kv.value))")
    elements = (f"transform({as_array('e.value')}, (x, i) -> named_struct("
                f"'array_path', e.array_path, 'positions', concat(e.positions, array(i + 1)), 'value', x))")
    none = f"CAST(array() AS {ELEMENT_TYPE})"
    root = (f"array(named_struct('array_path', CAST(array() AS ARRAY<STRING>), 'positions', CAST(array() AS ARRAY<INT>), "
            f"'value', {v_sql}))")
    steps = f"1 + length({text_sql}) - length(replace(replace({text_sql}, '{{', ''), '[', ''))"
    step = (
        "(acc, i) -> IF(size(acc.pending) = 0, acc, named_struct("
        f"'done', concat(acc.done, flatten(transform(acc.pending, e -> coalesce({elements}, {none})))), "
        f"'pending', flatten(transform(acc.pending, e -> coalesce({keys}, {elements}, {none})))))"
    )
    return f"aggregate(sequence(1, {steps}), named_struct('done', {none}, 'pending', {root}), {step}, acc -> acc.done)"


def path_label(path_sql: str) -> str:
    """Dotted label of a key path."""
    return f"array_join({path_sql}, '.')"


def object_elements(array_v_sql: str) -> str:
    """The elements of an array value that are objects, as maps; JSON nulls and others skipped."""
    return (
        f"filter(transform(coalesce({as_array(array_v_sql)}, CAST(array() AS ARRAY<VARIANT>)), "
        f"e -> {as_object('e')}), m -> m IS NOT NULL)"
    )


def keyed_entries(array_v_sql: str, title: str, item: str) -> str:
    """Entries ``title.<item value>.<attribute>`` of an array of objects, in array order.

    Each object element contributes one entry per attribute other than
    ``item``; an element without ``item`` gives ``title..attribute``. The
    result may repeat a key; ``keyed_map`` keeps the last.
    """
    item_lit = quote_str(item)
    prefix = quote_str(title + ".")
    return (
        f"flatten(transform({object_elements(array_v_sql)}, m -> transform("
        f"filter(map_entries(m), kv -> kv.key != {item_lit}), "
        f"kv -> named_struct('key', concat({prefix}, coalesce(CAST(try_element_at(m, {item_lit}) AS STRING), ''), '.', kv.key), "
        f"'value', kv.value))))"
    )


def last_wins_map(entries_sql: str) -> str:
    """Entries as a map that keeps the last value of a repeated key, whatever the session's settings.

    Most documents repeat no key, which a hash set of the keys shows. Otherwise
    keys are sorted with their positions, and each that differs from the next one is a last one.
    """
    ordered = "array_sort(transform(es, (e, i) -> named_struct('key', e.key, 'at', i)))"
    last = "filter(o, (k, i) -> i = size(o) - 1 OR get(o, i + 1).key != k.key)"
    return (f"transform(array({entries_sql}), es -> IF(size(array_distinct(transform(es, e -> e.key))) = size(es), "
            f"map_from_entries(es), "
            f"map_from_entries(transform(transform(array({ordered}), o -> {last})[0], k -> es[k.at]))))[0]")


def keyed_map(array_v_sql: str, title: str, item: str) -> str:
    """``keyed_entries`` folded into a map where later elements win."""
    return last_wins_map(keyed_entries(array_v_sql, title, item))


def embedded_object(v_sql: str) -> str:
    """A JSON string value that holds an object, decoded to a map; NULL otherwise."""
    return as_object(parse_json(string_value(v_sql)))


def embedded_object_list(v_sql: str) -> str:
    """A JSON string holding an array whose elements are objects or strings encoding objects.

    Returns the decoded objects as ``array<map<string,variant>>`` in array
    order; elements that do not decode to an object are skipped. NULL when
    the string does not hold an array.
    """
    elements = as_array(parse_json(string_value(v_sql)))
    decoded = f"coalesce({as_object('e')}, {as_object(parse_json(string_value('e')))})"
    return f"filter(transform({elements}, e -> {decoded}), m -> m IS NOT NULL)"


def named_entries(objects_sql: str, name_key: str) -> str:
    """Entries ``(task, attribute, value)`` of objects named by one of their own keys.

    ``task`` is the text of ``name_key`` (empty when absent) and every other
    attribute gives one entry, in order.
    """
    name_lit = quote_str(name_key)
    return (
        f"flatten(transform(coalesce({objects_sql}, CAST(array() AS ARRAY<{OBJECT_TYPE}>)), m -> transform("
        f"filter(map_entries(m), kv -> kv.key != {name_lit}), "
        f"kv -> named_struct('task', coalesce(CAST(try_element_at(m, {name_lit}) AS STRING), ''), "
        f"'attribute', kv.key, 'value', kv.value))))"
    )


def named_map(objects_sql: str, name_key: str, title: str) -> str:
    """``named_entries`` as a map keyed ``title.<task>.<attribute>``, later entries winning."""
    entries = named_entries(objects_sql, name_key)
    labelled = (
        f"transform({entries}, e -> named_struct('key', concat({quote_str(title + '.')}, e.task, '.', e.attribute), "
        f"'value', e.value))"
    )
    return last_wins_map(labelled)


__all__ = [
    "array_elements",
    "embedded_object",
    "embedded_object_list",
    "keyed_entries",
    "keyed_map",
    "leaves",
    "named_entries",
    "keyed_values",
    "named_map",
    "nodes",
    "object_elements",
    "path_label",
]
