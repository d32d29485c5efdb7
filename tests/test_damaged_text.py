"""Fuzz tests comparing the JSON and CSV parsers with plain Python on malformed input.

All inputs are synthetic and deliberately corrupted for the tests.
"""

import csv
import json
import random
import re
from datetime import datetime

from featureloom.operators import payloads
from featureloom.operators.landed import validate_records, valid_rows
from featureloom.plans.deliveries import EXPORT_FILES, LANDED_RECORDS
from featureloom.plans.listings import LISTING_VIEW, LOOKUP_RESPONSES, SEARCH_LOG
from tests.support import NOW, assert_same_rows, make_df, make_landed_record

TOKEN_PATTERN = re.compile(r'"[^"]*"|[\w.+-]+|.', re.DOTALL)
REPLACEMENT_TOKENS = [
    *'{}[],:" \t\\-.e0',
    "{}",
    "[]",
    "[{}]",
    "null",
    "true",
    '""',
    '"7"',
    "7",
    "1.5",
]
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
TYPES_BY_TAG = {
    "int64Value": [str],
    "doubleValue": [int, float],
    "stringValue": [str],
    "boolValue": [bool],
}
# Suffixes that try to break out of any JSON wrapper a parser puts around its input.
INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"intact":true} junk',
    ',{"_seal":""}]} junk',
    '],"documents":[{},{}',
]
PARSE_ERRORS = (
    AssertionError,
    AttributeError,
    KeyError,
    TypeError,
    ValueError,
    csv.Error,
)


def generate_mutations(text: str, count: int) -> list[str]:
    """Return distinct mutations of `text` with up to two token spans deleted or replaced."""
    rng = random.Random(11)
    mutations = {text, *(text + suffix for suffix in INJECTION_PAYLOADS)}
    while len(mutations) < count:
        tokens = TOKEN_PATTERN.findall(text)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(tokens) + 1)
            end = start + rng.choice(
                [0, 1, 1, 1, 2, 4, 5, rng.randrange(len(tokens) + 1)]
            )
            tokens[start:end] = rng.choices(
                REPLACEMENT_TOKENS + tokens, k=rng.choice([0, 1, 1])
            )
        mutations.add("".join(tokens))
    return sorted(mutations)


def parse_valid_texts(texts, parse) -> list[tuple]:
    """Return parsed rows prefixed with their input index, skipping texts that fail to parse."""
    rows = []
    for index, text in enumerate(texts):
        try:
            rows += [(index, *row) for row in parse(text)]
        except PARSE_ERRORS:
            continue
    assert len(texts) / 100 < len({row[0] for row in rows}) < len(texts) / 2
    return rows


def optional(document: dict, name: str, *types: type):
    value = document.get(name)
    assert value is None or type(value) in types
    return value


def test_landed_record_parsing_matches_python(spark):
    def parse_event(text):
        event = json.loads(text)
        assert type(event["property_id"]) is str and re.fullmatch(
            TIMESTAMP_PATTERN, event["timestamp"]
        )
        strings = (
            optional(event, name, str) for name in ("search_id", "property_id", "query")
        )
        yield *strings, optional(event, "rank", int), datetime.fromisoformat(
            event["timestamp"]
        )

    event = {
        "search_id": "s",
        "property_id": "別",
        "query": "q",
        "rank": 3,
        "client": {"a": [1]},
    }
    texts = generate_mutations(
        json.dumps({**event, "timestamp": "2024-01-29T10:00:00.5+09:00"}), 8_000
    )
    records = [
        make_landed_record(index, SEARCH_LOG.name, text)
        for index, text in enumerate(texts)
    ]
    validated_df = validate_records(
        make_df(spark, LANDED_RECORDS, records), [SEARCH_LOG]
    )
    actual_df = valid_rows(validated_df, SEARCH_LOG).select(
        "record_id", *SEARCH_LOG.columns
    )
    assert_same_rows(actual_df, parse_valid_texts(texts, parse_event))


def test_lookup_response_parsing_matches_python(spark):
    def build_validated_object(fields):
        # Validate first: in a dict, a later duplicate key would hide a malformed value.
        assert all(
            x is None or type(x) is dict for name, x in fields if name == "value"
        )
        return dict(fields)

    def parse_response(text):
        body = json.loads(text or "{}", object_pairs_hook=build_validated_object)
        key_values = optional(body, "keyValues", dict) or {}
        for position, pair in enumerate(optional(key_values, "features", list) or []):
            value = optional(pair, "value", dict) or {}
            assert type(pair["name"]) is str and len(value) <= 1
            assert all(
                type(content) in TYPES_BY_TAG[tag] for tag, content in value.items()
            )
            long, double, *others = (value.get(tag) for tag in TYPES_BY_TAG)
            numbers = None if long is None else int(long), (
                None if double is None else float(double)
            )
            yield position, pair["name"], next(iter(value), None), *numbers, *others

    pairs = [
        {"name": "rent", "value": {tag: x}}
        for tag, x in zip(TYPES_BY_TAG, ["-5", 0.25, "x", True])
    ]
    texts = generate_mutations(
        json.dumps({"keyValues": {"features": pairs}}, separators=",:"), 8_000
    )
    responses = [
        {"response_id": index, "body": text} for index, text in enumerate(texts)
    ]
    responses_df = make_df(spark, LOOKUP_RESPONSES, responses)
    actual_df = payloads.explode_pairs(
        LISTING_VIEW, payloads.decode_bodies(responses_df)
    )
    assert_same_rows(
        actual_df.drop("property_id"), parse_valid_texts(texts, parse_response)
    )
