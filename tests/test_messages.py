"""Message encoding and decoding. The malformed payloads are synthetic test data."""

from pyspark.sql import functions as F

from postpulse.operators import messages
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import NOON, make_df, score_payload, collect_sorted

PAYLOAD_SCHEMA = "message_id long, payload binary"


def decode_payloads(spark, payloads):
    decoded = messages.decode_posts(make_df(spark, PAYLOAD_SCHEMA, enumerate(payloads)))
    return [
        row[1:]
        for row in collect_sorted(decoded, "message_id", "tweet", "state", "outcome")
    ]


def test_post_fields_are_extracted_by_json_key(spark):
    payloads = [
        b'{"state":"Ohio","tweet":"hi \\u00e9","x":{"y":[1]}}',
        b' {"tweet":""}\n',
        b'{"tweet":42,"state":["Ohio"]}',
        b'{"tweet":null,"state":"Ohio"}',
        b' {"tweet":1.50,"state":{"n":[1e3,"s"]}}',
        b'{"tweet":0.12345678901234567890123,"state":"1.50"}',
    ]
    assert decode_payloads(spark, payloads) == [
        ("hi é", "Ohio", "ok"),
        ("", None, "ok"),
        ("42", '["Ohio"]', "ok"),
        (None, "Ohio", "no_text"),
        ("1.50", '{"n":[1e3,"s"]}', "ok"),
        ("0.12345678901234567890123", "1.50", "ok"),
    ]


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    valid_payloads = (b"{}", b'{"Tweet": "good"}')
    payloads = [
        payload for payload in MALFORMED_PAYLOADS if payload not in valid_payloads
    ]
    payloads += [b'{"tweet":"a"},{"tweet":"b"}', b'{"tweet":"a"}]}', b'{"tweet":"a\n}']
    payloads += [b'{"tweet":"a","x":NaN}', b'{"tweet":"a","x":"\\q"}', b'"text"']
    payloads += [b'{"tweet":"a"}],"x":[1', b'{"tweet":"a"}],"closed":true} junk']
    assert decode_payloads(spark, payloads) == [(None, None, "malformed")] * len(
        payloads
    )


def test_post_encoding_round_trips(spark):
    rows = [("ada", ' "é\\\n😀 ', "Ohio", "OH"), ("bob", None, "Utah", None)]
    posts = make_df(
        spark, "subject string, tweet string, state string, state_code string", rows
    )
    encoded = messages.encode_posts(posts)
    assert collect_sorted(messages.decode_posts(encoded), *posts.columns) == rows
    assert collect_sorted(
        encoded.filter("topic = 'bob'"), "message_key", "payload"
    ) == [(None, b'{"tweet":null,"state":"Utah","state_code":null}')]


def test_score_messages_are_keyed_by_name_and_omit_text_and_nulls(spark):
    columns = (
        "message_id long, subject string, tweet string, state string, state_code string"
    )
    scored = make_df(
        spark, f"{columns}, sentiment int", [(4, "ada", "good", "Ohio", None, 1)]
    )
    scores = messages.to_score_records(scored, "message_id", stamp=F.lit(str(NOON)))
    payload = (
        b'{"state":"Ohio","sentiment":1,"timestamp":"2024-04-01 12:00:00","name":"ada"}'
    )
    assert collect_sorted(messages.encode_scores(scores)) == [
        ("sentiment", "ada", payload, 4)
    ]
    assert collect_sorted(
        messages.encode_scores(scores, key="state"), "message_key"
    ) == [("Ohio",)]


def test_score_requires_name_binary_sentiment_and_valid_timestamp(spark):
    invalid_fields = [{"sentiment": value} for value in (2, "1", 1.0, True, None)]
    invalid_fields += [{"name": value} for value in (7, {"first": "ada"}, None)]
    invalid_fields += [
        {"timestamp": value} for value in ("2024-02-30 10:00:00", "2024-04-01", 5, None)
    ]
    payloads = [
        score_payload(NOON, state=None),
        *(score_payload(NOON, **override) for override in invalid_fields),
    ]
    scores = messages.get_valid_scores(
        make_df(spark, PAYLOAD_SCHEMA, enumerate(payloads))
    )
    assert collect_sorted(scores) == [(0, "ada", None, None, 1, NOON)]


def test_totals_include_duplicate_payloads(spark):
    payloads = (
        [score_payload(NOON)] * 3 + [score_payload(NOON, sentiment=0)] * 2 + [None]
    )
    totals = messages.aggregate_scores(
        make_df(spark, PAYLOAD_SCHEMA, enumerate(payloads)), "name"
    )
    assert collect_sorted(totals) == [("ada", 5, 3)]
