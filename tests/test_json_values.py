"""Test strict JSON parsing and lenient type coercion. All malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime
from random import Random

import pytest

from dwellflow.functions import json_values as js
from dwellflow.operators.json_parsing import parse_documents, parse_objects
from dwellflow.session import create_local_df


def parsed(spark, payloads, converter=js.number):
    documents_df = parse_documents(
        create_local_df(spark, enumerate(payloads), "id int, body string"), "body"
    )
    return parse_objects(documents_df, "body", {"v": converter})


def test_document_must_be_a_single_well_formed_json_value(spark):
    valid = [
        '{"a": 1}',
        " {}\n",
        "null",
        "17",
        '""',
        "[1, [2]]",
        "NaN",
        '{"a": -Infinity}',
        '{"a": "+INF \\" -INF"}',
    ]
    invalid = [None, "", " ", "{", '{"a": 1}}', '{"a": 1}]', "1, 2", "1] [2", "{} {}"]
    invalid += ["{'a': 1}", '{"a": 1,}', "{a: 1}"]
    invalid += [
        '{"a": 01}',
        '{"a": nan}',
        '{"a": +Infinity}',
        '{"a": -INF}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "/**/ {}",
    ]
    invalid += [
        '{"a": 1}, {"seal": 1}',
        '{"a": 1}, {"seal": 1}]}',
        '{"a": 1}], "items": [{"a": 1}',
    ]
    for is_valid_expr in ("document IS NOT NULL", "is_json"):
        rows = (
            parsed(spark, valid + invalid).selectExpr("body", is_valid_expr).collect()
        )
        assert dict(rows) == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parsing_matches_stdlib_json_on_fuzzed_input(spark):
    rng = Random(11)
    seed_payloads = [
        '{"v": "a\\"b\\u00e9", "w": [1, -2.5e3, true, null, {"v": NaN}], "x": "\\n"}',
        '{"w": {"k": -Infinity}, "v": 10}',
        '[0.5, "v", false]',
        "12",
    ]
    fuzz_tokens = [
        *'{}[]",:\\ \t\n\f\0-+.e0u/é\xa0\ufeff',
        "",
        "NaN",
        "null",
        "INF",
        "Infinity",
    ]
    payloads = set()
    for payload in rng.choices(seed_payloads, k=6_000):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(fuzz_tokens)
                + payload[position + rng.randint(0, 1) :]
            )
        payloads.add(payload)

    def parse_with_stdlib(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return False, False, False, None
        field_value = value.get("v") if isinstance(value, dict) else None
        return (
            True,
            True,
            isinstance(value, dict),
            field_value if isinstance(field_value, str) else None,
        )

    parsed_df = parsed(spark, payloads, js.text).selectExpr(
        "body", "document IS NOT NULL", "is_json", "is_object", "v"
    )
    assert [
        row for row in parsed_df.collect() if row[1:] != parse_with_stdlib(row.body)
    ] == []


def test_is_object_is_true_only_for_json_objects(spark):
    cases = {
        "{}": True,
        '{"seal": "wax", "v": []}': True,
        "[]": False,
        '[{"v": 1}]': False,
        "null": False,
        '""': False,
    }
    assert dict(parsed(spark, cases).select("body", "is_object").collect()) == cases


def test_duplicate_keys_use_last_value_and_keys_match_exactly(spark):
    payloads = [
        '{"v": 1, "v": 2}',
        '{"v": 1, "v": null}',
        '{"x": {"k": 1, "k": 2}, "v": 3}',
        '{"V": 4}',
        '{"\\u0076": 5}',
    ]
    rows = parsed(spark, payloads).orderBy("id").select("v").collect()
    assert [value for (value,) in rows] == [2.0, None, 3.0, None, 5.0]


def test_large_document_is_parsed_without_truncation(spark):
    payload = json.dumps({"padding": 'INF "quoted" ' * 200_000, "v": "end"})
    assert parsed(spark, [payload], js.text).select("v").first()[0] == "end"


PARSE_CASES = {
    js.text: {
        '"a"': "a",
        '""': "",
        "1": None,
        "true": None,
        '["a"]': None,
        "NaN": None,
    },
    js.letter: {'"A"': "A", '"G"': "G", '"a"': None, '"H"': None, '"B "': None},
    js.number: {
        "12.5": 12.5,
        '" -1.5e2 "': -150.0,
        '"5."': 5.0,
        "true": 1.0,
        "NaN": math.nan,
        '"-nan"': math.nan,
        '"INFINITY"': math.inf,
        "1e400": math.inf,
        "123456789012345678901234567890123456789012": 1.2345678901234568e41,
        '""': None,
        '"1d"': None,
        '"0x1p3"': None,
        '"64,5"': None,
        '"1 250"': None,
        '"true"': None,
        '"\\"NaN\\""': None,
        "[1]": None,
    },
    js.whole: {
        "3": 3,
        "3.0": 3,
        '"3.0"': 3,
        "3e2": 300,
        "true": 1,
        "-2147483648": -(2**31),
    }
    | dict.fromkeys(["3.7", "2147483648", "NaN", '"true"']),
    js.truncated: {"3.7": 3, "-3.7": -3, '" +3 "': 3, "2147483647.9": 2**31 - 1}
    | dict.fromkeys(['"3.0"', "true", "Infinity", "1e400"]),
    js.building_name_or_code: {
        '"HOUSE"': 1,
        '"OTHER"': 9,
        '"2"': 2,
        "9.0": 9,
        '"house"': None,
        "0": None,
        "10": None,
    },
    js.flag: {"true": True, "0": False, "1.0": True, '"Y"': True, '"off"': False}
    | dict.fromkeys(["2", '"1.0"', '"non"', '" yes"']),
    js.time: {
        '"2024-02-29"': datetime(2024, 2, 29),
        '"2025-03-30 02:30:00"': datetime(2025, 3, 30, 2, 30),
        '"2025-01-01T10:00:00.123456789+02:00"': datetime(2025, 1, 1, 10, 0, 0, 123456),
        "1743301800": datetime(2025, 3, 30, 2, 30),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        '"2023-02-29"': None,
        '"2025-01-01T10:00"': None,
        '"2025-01-01T10:00:60"': None,
        '"2025-01-01\\n"': None,
        '"1743301800"': None,
        "1743301800.0": None,
        "99999999999999999": None,
    },
}


@pytest.mark.parametrize("form", PARSE_CASES, ids=lambda converter: converter.__name__)
def test_value_converters(spark, form):
    cases = PARSE_CASES[form] | {"null": None}
    parsed_df = parsed(spark, [f'{{"v": {value}}}' for value in cases], form)
    rows = parsed_df.orderBy("id").select("v").collect()
    assert {case: repr(value) for case, (value,) in zip(cases, rows, strict=True)} == {
        case: repr(value) for case, value in cases.items()
    }


def test_parse_date_accepts_only_valid_iso_dates_without_time(spark):
    df = create_local_df(
        spark,
        [("2024-02-29",), ("2023-02-29",), ("2024-2-9",), ("2024-02-29 10:00:00",)],
        "t string",
    )
    dates = [value for (value,) in df.selectExpr(js.parse_date_sql("t")).collect()]
    assert dates == [date(2024, 2, 29), None, None, None]
