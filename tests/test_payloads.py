"""Strict JSON parsing, checked against Python's parser. The malformed inputs are synthetic test data."""

import json
import random

from postpulse import schemas
from postpulse.functions import payloads
from postpulse.operators.geocoding import best_hit
from postpulse.operators.ledger import extract_listed_datasets
from tests.support import NOON, evaluate, make_df, listing_body, collect_sorted

VALID_JSON_SAMPLES = [
    '{"a":1.50,"b":[-0,"x\\"1",{"c":2e3}]}',
    '[1,{"a":null},"n\\\\",true]',
    '{"a":"7"}',
    "[]",
]
JSON_FRAGMENTS = [*'{}[]",:\\ .-e01', '],"x":[1', '},{"a":1}]}', "NaN"]


def parse_reference_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def tag_number(literal):
        return ("number", literal)

    try:
        return json.loads(
            text,
            parse_int=tag_number,
            parse_float=tag_number,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def test_parses_only_valid_json_and_preserves_number_literals(spark):
    rng = random.Random(4)
    texts = list(VALID_JSON_SAMPLES)
    for text in rng.choices(VALID_JSON_SAMPLES, k=3000):
        offset = rng.randint(0, len(text))
        texts.append(
            text[:offset]
            + rng.choice(JSON_FRAGMENTS)
            + text[offset + rng.randint(0, 1) :]
        )
    expected = [parse_reference_json(text) for text in texts]

    values = evaluate(
        spark, lambda text: payloads.untag(payloads.parse_tagged(text)), texts
    )
    assert [parse_reference_json(value) for value in values] == expected
    is_object = evaluate(
        spark, lambda text: payloads.parse_string_fields(text, ["a"]).isNotNull(), texts
    )
    assert is_object == [isinstance(value, dict) for value in expected]
    is_array = evaluate(
        spark, lambda text: payloads.parse_tagged_array(text).isNotNull(), texts
    )
    assert is_array == [isinstance(value, list) for value in expected]


def test_best_hit_ignores_later_hits_and_preserves_coordinates(spark):
    hit = '{"display_name":"Ohio","lat":40.10,"lon":"-83.0"}'
    bodies = [f'[{hit},{{"a":1,"a":2}}]', f'[{hit}]],"x":[1', json.dumps([hit])]
    assert evaluate(spark, best_hit, bodies) == [("Ohio", "40.10", "-83.0"), None, None]


def test_dataset_extraction_tolerates_invalid_runs_and_skips_malformed_listings(spark):
    runs = '{"defaultDatasetId":"d1"},{"a":1,"a":2,"defaultDatasetId":"d2"}'
    runs += ',7,{"defaultDatasetId":null}'
    bodies = [f'{{"data":{{"items":[{runs}]}}}}', listing_body("d3") + '],"x":[1']
    listings = make_df(
        spark, schemas.RUN_LISTING_SCHEMA, [(1, "ada", NOON, body) for body in bodies]
    )
    assert collect_sorted(extract_listed_datasets(listings), "dataset_id") == [
        ("d1",),
        ("d2",),
    ]
