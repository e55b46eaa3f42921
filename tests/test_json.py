from __future__ import annotations

import json
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from quotelake.functions.json import (
    parse_object_as_map,
    is_json,
    json_text,
    parse_keyed_records,
    parse_object_as_struct,
    scalar_value,
    value_type,
)
from tests.builders import make_df

# Synthetic documents that are intentionally malformed.
INVALID_JSON = [
    "",
    " ",
    '{"a": "x"} junk',
    '{"a": "x"}{"a": "y"}',
    '{"a": "x"}, {"a": "y"}',
    '{"a": "x"}]',
    '{"a": "x"}], "b": [{}',
    '{"a": "x"},{"__end_of_document__":""}]} junk',
    '{"a": "x"',
    '{"a": "x',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": -}',
    '{"a": NaN}',
    '{"a": tru}',
    '{"a": 1 2}',
    '{"a": "\\q"}',
    '{"a": "tab\there"}',
    '{"b": {"c": "tab\there"}, "a": 1}',
    "{1: 2}",
    "{'a': 1}",
    "﻿{}",
]


class RawNumber(str):
    """A JSON number stored as its original text."""


def loads_with_raw_numbers(text: str):
    return json.loads(text, parse_int=RawNumber, parse_float=RawNumber)


def tag_types(value):
    """Recursively tag scalars with their type so a number and a string with the same text compare unequal."""
    if isinstance(value, dict):
        return {key: tag_types(member) for key, member in value.items()}
    return (
        [tag_types(member) for member in value]
        if isinstance(value, list)
        else (type(value), value)
    )


def expected_scalar(value) -> str | None:
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


JSON_TYPE_NAMES = {
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
texts = st.text(
    st.sampled_from('{}[]:,"\\ -01.etruf\x01\né\U0001f600'), max_size=6
) | st.sampled_from(["\\u0001", "\x0112", "\x01true", '"\x011"', "true", "1.5", "{}"])
values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(texts, inner, max_size=3),
    max_leaves=5,
)
dump_options = st.sampled_from(
    [{}, {"indent": 1}, {"separators": (",", ":"), "ensure_ascii": False}]
)
property_test_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.generate],
)


def documents(spark, docs):
    return make_df(spark, "doc string", [(doc,) for doc in docs])


@property_test_settings
@given(
    objects=st.lists(
        st.dictionaries(texts, values, min_size=1, max_size=4), min_size=25, max_size=25
    ),
    layout=dump_options,
)
def test_parse_object_as_map_matches_stdlib_json(spark, objects, layout):
    docs = {json.dumps(value, **layout) for value in objects}
    members_df = documents(spark, docs).select(
        "doc", explode(parse_object_as_map("doc")).alias("key", "member")
    )
    rows = members_df.select(
        "doc", "key", scalar_value("member"), value_type("member"), json_text("member")
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc, key) for doc in docs for key in json.loads(doc)
    )
    for doc, key, actual_scalar, actual_type, actual_json in rows:
        value = loads_with_raw_numbers(doc)[key]
        assert (actual_scalar, actual_type) == (
            expected_scalar(value),
            JSON_TYPE_NAMES[type(value)],
        ), doc
        assert tag_types(loads_with_raw_numbers(actual_json)) == tag_types(value), doc


@property_test_settings
@given(
    contents=st.lists(
        values
        | st.dictionaries(
            texts, values | st.fixed_dictionaries({"x. y": values}), max_size=3
        ),
        min_size=25,
        max_size=25,
    ),
    layout=dump_options,
)
def test_parse_keyed_records_matches_stdlib_json(spark, contents, layout):
    docs = {
        json.dumps({"before": 1, "the (key)": content, "after": "z"}, **layout)
        for content in contents
    }
    records_df = documents(spark, docs).select(
        "doc", explode(parse_keyed_records("doc", "the (key)", ["x. y"]))
    )
    actual = {
        tuple(row)
        for row in records_df.select(
            "doc", "key", scalar_value("value.`x. y`")
        ).collect()
    }
    assert actual == {
        (
            doc,
            key,
            expected_scalar(record.get("x. y")) if isinstance(record, dict) else None,
        )
        for doc in docs
        if isinstance(content := loads_with_raw_numbers(doc)["the (key)"], dict)
        for key, record in content.items()
    }


def test_invalid_json_parses_to_null(spark):
    parsers = [
        is_json("doc"),
        parse_object_as_map("doc"),
        parse_object_as_struct("doc", ["a"]),
        parse_keyed_records("doc", "a", ["b"]),
    ]
    for doc, *parsed in (
        documents(spark, [*INVALID_JSON, None]).select("doc", *parsers).collect()
    ):
        assert parsed == [False, None, None, None], doc


def test_validation_of_fuzzed_documents_matches_stdlib_json(spark):
    rng, docs = Random(5), set()
    seed_docs = [
        '{"m": {"k": "v"}, "s": {"d1": {"v": "1.5", "w": "x"}, "d2": {"v": "2"}}, "z": "end"}',
        '{"m": [1, true, null], "s": {"d1": {"v": -1.5e3, "w": "a\\"b"}, "d2": null}, "z": "[\\u00e9"}',
    ]
    while len(docs) < 6000:
        doc = rng.choice(seed_docs)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(doc))
            doc = (
                doc[:position]
                + rng.choice(["", *'{}[]":,\\ 0-.et\n'])
                + doc[position + rng.randrange(3) :]
            )
        docs.add(doc)
    parsers = [
        is_json("doc"),
        parse_object_as_map("doc"),
        parse_object_as_struct("doc", ["z"]),
        parse_keyed_records("doc", "s", ["v"]),
    ]
    for doc, is_valid, parsed_map, parsed_struct, records in (
        documents(spark, docs).select("doc", *parsers).collect()
    ):
        try:
            value = json.loads(doc)
        except ValueError:
            assert (is_valid, parsed_map, parsed_struct, records) == (
                False,
                None,
                None,
                None,
            ), doc
        else:
            assert (
                is_valid and parsed_struct is not None and set(parsed_map) == set(value)
            ), doc
            assert set(records) == set(
                value["s"] if isinstance(value.get("s"), dict) else ()
            ), doc


def test_non_object_json_is_valid_but_has_no_members(spark):
    docs_df = documents(
        spark, ["null", "1.5", '""', "true", "[]", '[{"a": {"b": 1}}]', ' "a" ']
    )
    parsers = [
        is_json("doc"),
        parse_object_as_map("doc"),
        parse_keyed_records("doc", "a", ["b"]),
    ]
    for doc, *parsed in docs_df.select("doc", *parsers).collect():
        assert parsed == [True, None, {}], doc


@pytest.mark.parametrize(
    "number", ["1.50", "1e3", "100.00", "-0", "1E400", "12345678901234567890.123456789"]
)
def test_numbers_preserve_original_text(spark, number):
    docs_df = documents(
        spark, [f'{{"a" :\n{number} , "b": [{number}]}}', f'{{"b": [{number}]}}']
    )
    rows = (
        docs_df.select(parse_object_as_map("doc").alias("m"))
        .select(scalar_value("m.a"), json_text("m.b"))
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (number, f"[{number}]"),
        (None, f"[{number}]"),
    ]


def test_keys_match_exactly_after_unescaping(spark):
    docs_df = documents(
        spark, ['{"name": "lower", "N\\u0061me": "escaped", " Name": "padded"}']
    )
    assert (
        docs_df.select(parse_object_as_struct("doc", ["Name"]).alias("m"))
        .select(scalar_value("m.Name"))
        .first()[0]
        == "escaped"
    )


def test_duplicate_key_yields_one_record(spark):
    docs_df = documents(spark, ['{"s": {"day": {"v": "1"}, "day": {"v": "2"}}}'])
    records = (
        docs_df.select(explode(parse_keyed_records("doc", "s", ["v"])))
        .select(scalar_value("value.v"))
        .collect()
    )
    assert [value for (value,) in records] in (["1"], ["2"])


def test_records_can_be_counted_with_empty_field_list(spark):
    docs = [
        '{"a": {"k": null}}',
        '{"a": { }}',
        '{"a": [{"k": 1}]}',
        '{"a": "{\\"k\\": 1}"}',
        '{"a": null}',
        "{}",
    ]
    sizes = (
        documents(spark, docs)
        .select(F.size(parse_keyed_records("doc", "a", [])))
        .collect()
    )
    assert [size for (size,) in sizes] == [1, 0, 0, 0, 0, 0]
