"""Test feed message parsing and classification against Python's JSON parser.

The post below and its corrupted variants are synthetic test data.
"""

import json
from collections import Counter

import pytest

from waypost.sources.json_documents import explode_objects
from waypost.sources.schemas import build_post_schema
from waypost.sources.tables import create_literal_table
from waypost.streaming.feed import extract_posts, parse_messages

POST = json.dumps(
    {
        "text": 'é }{ " \\',
        "geo": {"coordinates": [1.5, 2]},
        "extra": [{"id": 9}, {}],
        "id": 71,
    }
)
WRONG_TYPE_VALUES = [
    "",
    "x",
    2.5,
    True,
    [],
    [[1], {"id": 9}],
    {"coordinates": [1, "a", {"id": 9}]},
]


def parse_json_objects(text):
    """Parse concatenated JSON objects, returning [] if the text contains anything else."""
    values, decoder = [], json.JSONDecoder()
    while text := text.strip():
        try:
            value, end = decoder.raw_decode(text)
        except json.JSONDecodeError:
            return []
        values.append(value)
        text = text[end:]
    return values if all(isinstance(value, dict) for value in values) else []


def create_feed_df(spark, payloads):
    return create_literal_table(
        spark, enumerate(payloads), "seq_no int, payload string"
    )


@pytest.fixture(scope="module")
def damaged():
    """Return one- and two-post payloads mutated at each position.

    Each mutation deletes, replaces or inserts a single character.
    """
    return [
        text[:position] + inserted + text[position + n_removed :]
        for text in (POST, POST + POST)
        for position in range(len(text) + 1)
        for inserted in ["", *'{}[]",\\ x']
        for n_removed in (0, 1)
    ]


def test_post_requires_single_valid_object_with_integer_id(spark, damaged):
    for message in parse_messages(
        create_feed_df(spark, damaged), build_post_schema()
    ).collect():
        objects = parse_json_objects(message.payload)
        if len(objects) != 1:
            assert message.reason == "broken", message.payload
        elif isinstance(objects[0].get("id"), int):
            assert message.post.id == objects[0]["id"], message.payload
        else:
            assert message.reason == "notice", message.payload


def test_concatenated_objects_are_recovered_only_if_all_are_valid(spark, damaged):
    payloads = [*damaged, json.dumps({"text": 'é"}{' * 100_000}) * 2]
    recovered = explode_objects(
        create_feed_df(spark, payloads), "payload", build_post_schema("lang"), "post"
    )
    counts = Counter(row.seq_no for row in recovered.select("seq_no").collect())
    assert [counts[n] for n in range(len(payloads))] == [
        len(parse_json_objects(p)) for p in payloads
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        json.dumps({field: value, "id": 5, "lang": "en"})
        for field in ("user", "geo", "place", "entities", "possibly_sensitive")
        for value in WRONG_TYPE_VALUES
    ]
    posts = extract_posts(create_feed_df(spark, payloads)).collect()
    assert [(post.id, post.lang) for post in posts] == [(5, "en")] * len(payloads)


def test_post_field_may_share_name_with_envelope_sentinel(spark):
    payloads = [
        json.dumps({"id": 4, "_envelope_seal": value}) for value in WRONG_TYPE_VALUES
    ]
    assert extract_posts(create_feed_df(spark, payloads)).count() == len(payloads)
