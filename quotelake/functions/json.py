"""Lossless field access on JSON text, built on ``from_json``.

On its own ``from_json`` is too permissive for an audit trail. It ignores trailing content after the first
value, converts numbers through a double (``1.50`` becomes ``1.5``) and returns a nested object
as text that is indistinguishable from a string. Two extra steps address this:

* the text is parsed as the first element of an array whose second element is a sentinel, which is only
  reached if the text is exactly one JSON value;
* unquoted literals, and strings that could be mistaken for an object or array, are first converted to strings
  prefixed with a marker, the character U+0001. Most documents contain neither and skip this step.

The parsing functions return *members*: encoded strings that are decoded by :func:`scalar_value`,
:func:`value_type` and :func:`json_text`.
"""

from __future__ import annotations

from collections.abc import Iterable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import expr

_NO_LIMIT = 2**31 - 1
_STRICT_SYNTAX_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unfit'"
# By default the parser treats a document with a long number or deep nesting as corrupt.
_UNLIMITED_SIZE_OPTIONS = (
    f"'maxStringLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}'"
)
_OPTIONS = (
    f"{_STRICT_SYNTAX_OPTIONS}, {_UNLIMITED_SIZE_OPTIONS}, 'maxNumLen', '{_NO_LIMIT}'"
)
_REJECT_NUMBERS_OPTIONS = (
    f"{_STRICT_SYNTAX_OPTIONS}, {_UNLIMITED_SIZE_OPTIONS}, 'maxNumLen', '0'"
)
_SENTINEL_KEY = "__end_of_document__"
# Randomized per process so that input text cannot spoof the sentinel.
_SENTINEL_VALUE = token_hex(8)
_SENTINEL = f'{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}'
_MARKER = "chr(1)"

# Java regex fragments for JSON syntax. None of them backtracks.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_LITERAL = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)"
_AMBIGUOUS_START = r"(?:[{\[]|\\u00(?:[57][bB]|01))"
_END_OF_VALUE = r"(?=\s*+[,}\]])"

# Cheap prefilters for values that need a marker. False positives only affect performance.
_NEEDS_MARKERS_PREFILTER = r':\s*+(?:[-0-9tf\[]|"[{\[\\])'
_SCALAR_NEEDS_MARKERS_PREFILTER = r':\s*+(?:-?\d++[.eE]|-0|"[{\[\\])'

# Group 1 consumes punctuation, keys and ordinary strings, so a match never starts inside a string. It is followed by a
# literal (group 2) or the body of an ambiguous string (group 3).
_NEXT_VALUE_TO_MARK = (
    rf'\G((?:(?>[^"\-0-9tf]+)|"(?!{_AMBIGUOUS_START}){_STRING_BODY}"|"{_STRING_BODY}"\s*+:)*+)'
    rf'(?:({_LITERAL})|"({_STRING_BODY})"){_END_OF_VALUE}'
)
# Used to remove markers: the groups capture everything except the marker and the quotes around a literal.
_MARKED_VALUE = (
    rf'(?<!\\)(?:"\\u0001({_LITERAL})"|(")\\u0001({_STRING_BODY}")){_END_OF_VALUE}'
)


def is_json(text: str) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Return false for null input."""
    return expr(_is_json_sql(text))


def parse_object_as_map(text: str) -> Column:
    """Parse ``text`` into a map of top-level keys to members. Return null unless it is exactly one JSON object."""
    return expr(
        _parse_object_sql(
            _add_markers_if_matches(text, _NEEDS_MARKERS_PREFILTER),
            "map<string, string>",
        )
    )


def parse_object_as_struct(text: str, keys: Iterable[str]) -> Column:
    """Parse the members under ``keys`` into a struct. Return null unless ``text`` is exactly one JSON object.

    Cheaper than :func:`parse_object_as_map`, because other values are validated but never materialized, and integers
    and booleans may be left unmarked. :func:`value_type` and :func:`json_text` would treat those as strings.
    """
    return expr(
        _parse_object_sql(
            _add_markers_if_matches(text, _SCALAR_NEEDS_MARKERS_PREFILTER),
            _string_struct_type([*keys, _SENTINEL_KEY]),
        )
    )


def parse_keyed_records(text: str, key: str, fields: Iterable[str]) -> Column:
    """Parse the object under ``key`` into a map from its keys to structs like those of :func:`parse_object_as_struct`.

    The map is null if ``text`` is not JSON and empty if it has no such object. Non-object entries map to a null
    struct. These documents are large, so the fast path skips the regex scan and parses in a single pass, rejecting
    unquoted numbers. Only documents that it rejects are marked and parsed level by level.
    """
    record_schema = _string_struct_type(fields)
    may_be_ambiguous = " or ".join(
        f"contains({text}, r'{prefix}')" for prefix in ('"{', "[", r"\u00")
    )
    document_schema = (
        f"struct<`{key}`: map<string, {record_schema}>, {_SENTINEL_KEY}: string>"
    )
    fast_path = _parse_object_sql(
        f"if({may_be_ambiguous}, null, {text})",
        document_schema,
        _REJECT_NUMBERS_OPTIONS,
    )
    has_unique_keys = "r is not null and size(array_distinct(map_keys(r))) = size(r)"
    return expr(
        _let(
            "r",
            f"{fast_path}.`{key}`",
            f"if({has_unique_keys}, r, {_parse_records_by_level(text, key, record_schema)})",
        )
    )


def scalar_value(member: str) -> Column:
    """Return a string, number or boolean member as text, or null for JSON null, objects and arrays."""
    return expr(
        f"""
        case when startswith({member}, {_MARKER}) then substr({member}, 2)
             when not (startswith({member}, '{{') or startswith({member}, '[')) then {member} end"""
    )


def value_type(member: str) -> Column:
    """Return the member's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    return expr(rf"""
        case when {member} is null then 'null'
             when startswith({member}, '{{') then 'object'
             when startswith({member}, '[') then 'array'
             when not startswith({member}, {_MARKER}) then 'string'
             when {member} rlike r'\A.[tf]' then 'boolean'
             when {member} rlike r'\A.[-0-9]' then 'number'
             else 'string' end""")


def json_text(member: str) -> Column:
    """Serialize the member as compact JSON, preserving the original number formatting."""
    quoted = rf"regexp_extract(to_json(array({member})), r'(?s)\A\[(.*)\]\z', 1)"
    marked = f"if(startswith({member}, '{{') or startswith({member}, '['), {member}, {quoted})"
    unmarked = f"trim(trailing ',' from regexp_replace(concat(j, ','), r'{_MARKED_VALUE}', '$1$2$3'))"
    return expr(_let("j", marked, rf"if(contains(j, r'\u0001'), {unmarked}, j)"))


def _parse_records_by_level(text: str, key: str, record_schema: str) -> str:
    """Parse the document, the nested object, then each entry.

    This is the slower fallback for :func:`parse_keyed_records` and handles any document structure.
    """
    document = _parse_object_sql(
        _add_markers(text), _string_struct_type([key, _SENTINEL_KEY])
    )
    entries = f"from_json(if(startswith(d.`{key}`, '{{'), d.`{key}`, '{{}}'), 'map<string, string>', map({_OPTIONS}))"
    entry = _let(
        "v",
        "e[k]",
        f"from_json(if(startswith(v, '{{'), v, null), '{record_schema}', map({_OPTIONS}))",
    )
    records = _let(
        "e",
        entries,
        f"map_from_entries(transform(array_distinct(map_keys(e)), k -> struct(k, {entry})))",
    )
    return _let(
        "d", document, f"if(d is not null or {_is_json_sql(text)}, {records}, null)"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so that it is evaluated once, however often ``body`` references it."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def _string_struct_type(keys: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"


def _add_markers(text: str) -> str:
    return rf"""regexp_replace({text}, r'{_NEXT_VALUE_TO_MARK}', r'$1"\\u0001$2$3"')"""


def _add_markers_if_matches(text: str, pattern: str) -> str:
    return f"if({text} rlike r'{pattern}', {_add_markers(text)}, {text})"


def _parse_with_sentinel(text: str, element_type: str, options: str = _OPTIONS) -> str:
    wrapped = f"""concat('{{"items":[', {text}, ',{_SENTINEL}]}}')"""
    return f"from_json({wrapped}, 'struct<items: array<{element_type}>, unfit: string>', map({options}))"


def _is_json_sql(text: str) -> str:
    is_single_value = (
        f"p.unfit is null and size(p.items) = 2 and get(p.items, 1) = '{_SENTINEL}'"
    )
    return _let(
        "p", _parse_with_sentinel(text, "string"), f"coalesce({is_single_value}, false)"
    )


def _parse_object_sql(text: str, object_type: str, options: str = _OPTIONS) -> str:
    is_single_value = f"p.unfit is null and size(p.items) = 2 and get(p.items, 1).{_SENTINEL_KEY} = '{_SENTINEL_VALUE}'"
    return _let(
        "p",
        _parse_with_sentinel(text, object_type, options),
        f"if({is_single_value}, get(p.items, 0), null)",
    )
