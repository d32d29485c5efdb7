"""Tests comparing column expressions with their plain Python equivalents."""

import math
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureloom.functions import dates, numbers, text, typed_json
from tests.support import at, make_df, settings, collect_tuples


def evaluate(spark, column_type, values, expression):
    df = make_df(spark, f"x {column_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(expression))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    timestamps = [at("1969-12-31 23:59:59.999999"), at("2024-03-10 15:00")]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        converted_df = make_df(
            spark, "x timestamp", [(timestamp,) for timestamp in timestamps]
        ).select(
            dates.utc_date("x"),
            dates.local_date("x", "Asia/Tokyo"),
            dates.utc_midnight(dates.utc_date("x")),
            dates.days_before("x", 1),
        )
        assert collect_tuples(converted_df) == [
            (
                date(1969, 12, 31),
                date(1970, 1, 1),
                at("1969-12-31"),
                timestamps[0].replace(day=30),
            ),
            (
                date(2024, 3, 10),
                date(2024, 3, 11),
                at("2024-03-10"),
                at("2024-03-09 15:00"),
            ),
        ]


def test_finite_and_positive_return_null_for_invalid_values(spark):
    values = [-2.0, 0.0, 3.0, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, "double", values, numbers.finite("x"))
        == [-2.0, 0.0, 3.0] + [None] * 4
    )
    assert evaluate(spark, "double", values, numbers.positive("x")).count(None) == 6


def test_whitespace_matches_unicode_definition():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {
        char for char in characters if unicodedata.category(char).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


@given(
    st.lists(
        st.text(alphabet='ab ,"\t\n\xa0\N{IDEOGRAPHIC SPACE}'), min_size=30, max_size=30
    )
)
@example([" b, ,a,b", "", ",", None, '"a,b"', "a b"])
def test_split_keys_preserves_order_and_duplicates(spark, key_lists):
    token_lists = [
        [key.strip() for key in (key_list or "").split(",")] for key_list in key_lists
    ]
    expected = [[key for key in keys if key] for keys in token_lists]
    actual = evaluate(spark, "string", key_lists, text.split_keys(F.col("x")))
    assert [keys or [] for keys in actual] == expected


def test_normalize_text_matches_python(spark):
    inputs = [
        " １ＬＤＫ\N{IDEOGRAPHIC SPACE} ﾍﾟｯﾄ可\n",
        "CAFE\N{COMBINING ACUTE ACCENT}",
        "㎡ ℡ İ ΟΔΟΣ",
    ]
    inputs += ["\xa0", None, "Ａ  " * 50_000]
    expected = [
        " ".join(unicodedata.normalize("NFKC", value or "").lower().split())
        for value in inputs
    ]
    assert (
        evaluate(spark, "string", inputs, text.normalize_text(F.col("x"))) == expected
    )


def test_parse_json_object_requires_single_valid_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"b": [{}]}', '{"a": 1, "a": 2}', '{"corrupt": "x"}']
    # Synthetic JSON, deliberately corrupted for this test.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        '""',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1}}',
        "{}]",
    ]
    invalid += [
        '{"a": 1} x',
        "{},{}",
        "{}{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "{a: 1}",
    ]
    is_parsed = typed_json.parse_json_object(
        F.col("x"), "struct<a: variant>"
    ).isNotNull()
    results = evaluate(spark, "string", valid + invalid, is_parsed)
    assert [
        document for document, is_valid in zip(valid + invalid, results) if is_valid
    ] == valid


@pytest.mark.parametrize(
    ("column_type", "accepted", "refused"),
    [
        (
            "string",
            {'""': "", r'"a\"\u5225"': 'a"別', '"7"': "7"},
            ["7", "true", "[]", "{}"],
        ),
        (
            "bigint",
            {"9007199254740993": 2**53 + 1, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e2", '"1"', "true"],
        ),
        (
            "double",
            {
                "1": 1.0,
                "0.30000000000000004": 0.1 + 0.2,
                "1E-7": 1e-7,
                str(10**20): 1e20,
            },
            ['"1.5"', '"NaN"', "false"],
        ),
        ("boolean", {"false": False}, ["0", '"true"']),
        ("date", {'"2024-02-29"': date(2024, 2, 29)}, ['"2023-02-29"', '"2024-2-9"']),
        (
            "timestamp",
            {
                '"2024-01-30T09:00:00+09:00"': at("2024-01-30"),
                '"2024-01-30T00:00:00.000001Z"': at("2024-01-30 00:00:00.000001"),
            },
            [
                '"2024-01-32T10:00:00Z"',
                '"2024-01-30T24:00:00Z"',
                '"2024-01-30T10:00Z"',
                '"2024-01-30T10:00:00"',
                '"2024-01-30 10:00:00Z"',
                '"2024-01-30T10:00:00.1234567Z"',
                r'"2024-01-30T10:00:00Z\n"',
                "1706572800",
            ],
        ),
    ],
)
def test_cast_variant_requires_matching_json_type(
    spark, column_type, accepted, refused
):
    documents = [f'{{"a": {value}}}' for value in (*accepted, *refused, "null")] + [
        '{"A": 1}'
    ]
    value = typed_json.parse_json_object(F.col("x"), "struct<a: variant>")["a"]
    actual = evaluate(
        spark, "string", documents, typed_json.cast_variant(value, column_type)
    )
    assert actual == [*accepted.values()] + [None] * (len(refused) + 2)
