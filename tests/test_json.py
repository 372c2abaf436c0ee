"""Test strict JSON parsing. All malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.json_text import (
    upsert_json_fields,
    parse_json_members,
    may_contain_keywords,
)
from claimlake.operators.conform import rename_to_snake_case
from claimlake.operators.decoding import decode_json
from claimlake.operators.parsing import with_json_fields
from claimlake.plans.platform.api import parse_listing_items
from tests.building import evaluate, make_df
from tests.comparing import collect_rows, to_sorted_tuples

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"a":"x"}]',
    '{"a":"x"',
    '{"a":"x"} tail',
    '{"a":"x"}]',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x",}',
    "{'a':'x'}",
    '{"a":"x","b":NaN}',
    '{"a":"x","b":01}',
    '{"a":"x","b":"line\nbreak"}',
]


def read(spark, texts, fields, embedded=None) -> list[tuple]:
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = with_json_fields(df, "text", fields, embedded).drop("text")
    return [tuple(row.values()) for row in collect_rows(parsed_df)]


def test_invalid_json_objects_yield_null_fields(spark):
    assert set(read(spark, INVALID_JSON_OBJECTS, {"a": "a"})) == {(None, False)}


def test_preserves_numeric_and_boolean_literals(spark):
    literals = [
        "2.10",
        "1.0",
        "1e3",
        "-0",
        "1e400",
        "-1e400",
        "-1.5E+10",
        "0.00001",
        "12345678.5",
        "0.1234567890123456789",
        "1" * 30,
        "true",
    ]
    texts = [f'{{"note": "costs 1.50,", "a": {literal} }}' for literal in literals]
    expected = [(literal, "costs 1.50,", True) for literal in literals]
    assert read(spark, texts, {"a": "a", "note": "note"}) == expected


def test_preserves_random_numeric_literals_in_arrays_and_maps(spark):
    rng = random.Random(3)
    numbers = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-6, 12):.{rng.randint(1, 12)}f}"
        for _ in range(500)
    ]
    texts = [f'{{"l":[{number}],"m":{{"k":{number}}}}}' for number in numbers]
    assert read(spark, texts, {"l": "l[]"}) == [([number], True) for number in numbers]
    assert read(spark, texts, {"m": "m{}"}) == [
        ([("k", number)], True) for number in numbers
    ]


def test_parses_payload_from_object_or_json_encoded_string(spark):
    payload = '{"v":2.50,"in":{"w":"x"}}'
    payload_variants = [
        payload,
        json.dumps(payload),
        json.dumps(payload[:-1]),
        json.dumps(f"{payload}!"),
        f"[{payload}]",
        "5",
    ]
    texts = [f'{{"id":1.10,"data":{variant}}}' for variant in payload_variants]
    actual = read(
        spark, texts, {"id": "id", "v": "data.v", "w": "data.in.w"}, embedded="data"
    )
    assert (
        actual == [("1.10", "2.50", "x", True)] * 2 + [("1.10", None, None, True)] * 4
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    mismatched_values = ['"text"', "3", "[1,[2]]", '[{"b":"no"}]', '""']
    texts = [
        f'{{"a":{value},"l":{{"x":[1]}},"z":"kept"}}' for value in mismatched_values
    ]
    assert set(read(spark, texts, {"b": "a.b", "l": "l[]", "z": "z"})) == {
        (None, None, "kept", True)
    }


def test_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    assert read(spark, ['{"A":"x"}', '{"a":"x","a":"y"}'], {"a": "a"}) == [
        (None, True),
        ("y", True),
    ]


def test_keyword_prefilter_accepts_unicode_escapes(spark):
    texts = ['{"kind":"ERROR"}', '{"kind":"\\u0045RROR"}', '{"kind":"INFO"}']
    assert evaluate(
        spark, lambda text: may_contain_keywords(text, ["ERROR"]), texts
    ) == [True, True, False]


def test_upsert_preserves_types_of_other_fields(spark):
    texts = ['{"n":1,"s":"2","l":[true],"count":3}', '{"n":0,"n":1,"s":"2","l":[true]}']
    updated = evaluate(
        spark,
        lambda text: upsert_json_fields(parse_json_members(text), count=F.lit(0)),
        texts,
    )
    assert [json.loads(text) for text in updated] == [
        {"n": 1, "s": "2", "l": [True], "count": 0}
    ] * 2


def test_parses_listing_items_from_all_response_formats(spark):
    expected = {
        '[{"id":1},5,null,{"id":"2"}]': ["1", "2"],
        '{"id":1.50}': ["1.50"],
        '{"media":[{"id":1}],"data":{"id":2}}': ["2"],
        '{"media":[{"id":1}]}': ["1"],
        '{"data":null,"media":[{"id":1}]}': [],
        '{"data":"[]"}': [],
        '[{"id":1},{"id":2.50,"x":1,"x":2},"{\\"id\\":3}",[{"id":4}]]': ["1", "2.50"],
        '{"data":[{"id":0}],"data":[{"id":0,"id":1},null]}': ["1"],
        '{"id":1,"x":1,"x":2}': ["1"],
        '{"data":"[{\\"id\\":1}]","x":1,"x":2}': [],
        '{"data":null,"media":{"id":1,"id":1}}': [],
        '[{"id":1,"id":1}': [],
        '[{"id":1}': [],
        None: [],
    }
    bodies_df = make_df(spark, "body string", [(body,) for body in expected])
    result_df = bodies_df.select(
        "body", F.coalesce(parse_listing_items("media", ["id"])["id"], F.array())
    )
    assert dict(to_sorted_tuples(result_df)) == expected


def test_renames_struct_fields_inside_arrays(spark):
    schema = StructType.fromDDL("line_items array<struct<unit_price double>>")
    text = '{"lineItems":[{"unitPrice":"2.5","other":1},3]}'
    expected = [{"line_items": [{"unit_price": 2.5}, None]}]
    assert evaluate(spark, lambda body: decode_json(body, schema), [text]) == expected

    typed_df = make_df(
        spark, "lineItems array<struct<unitPrice double>>", [([(2.5,), None],)]
    )
    assert collect_rows(rename_to_snake_case(typed_df)) == expected
