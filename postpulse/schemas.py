"""Explicit schemas for the tables that the jobs read. Schema inference is not used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def record(*parents: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parents``, followed by ``fields`` in the order given."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RUN_LISTING_SCHEMA = record(listing_id=LONG, subject=TEXT, fetched_at=TIME, body=TEXT)
LEDGER_ENTRY_SCHEMA = record(ledger_id=LONG, subject=TEXT, dataset_id=TEXT, status=INT)
DATASET_FETCH_SCHEMA = record(dataset_id=TEXT, fetched_at=TIME, http_status=INT)
RAW_DOWNLOAD_SCHEMA = record(
    download_id=LONG,
    subject=TEXT,
    dataset_id=TEXT,
    page=LONG,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
GEOCODER_RESPONSE_SCHEMA = record(location_query=TEXT, http_status=INT, body=TEXT)

AUTHOR_SCHEMA = record(
    id=TEXT,
    user_name=TEXT,
    name=TEXT,
    description=TEXT,
    created_at=TEXT,
    followers=INT,
    location=TEXT,
)
SCRAPED_ITEM_SCHEMA = record(
    id=TEXT,
    subject=TEXT,
    dataset_id=TEXT,
    item_pos=LONG,
    created_at=TEXT,
    text=TEXT,
    like_count=INT,
    retweet_count=INT,
    author=AUTHOR_SCHEMA,
)
REJECTED_ITEM_SCHEMA = record(SCRAPED_ITEM_SCHEMA, reason=TEXT)

PLACE_SCHEMA = record(
    latitude=TEXT, longitude=TEXT, state_1=TEXT, state_2=TEXT, country=TEXT
)
ARCHIVED_POST_SCHEMA = record(
    record(
        archive_id=LONG,
        subject=TEXT,
        created_at=TIME,
        tweet_id=TEXT,
        tweet=TEXT,
        likes=INT,
        retweet_count=INT,
        user_id=TEXT,
        user_name=TEXT,
        user_screen_name=TEXT,
        user_description=TEXT,
        user_join_date=TIME,
        user_followers_count=INT,
        user_location=TEXT,
    ),
    PLACE_SCHEMA,
    status=INT,
)
# Loads also record each post's source item. Both lineage columns are null in an imported archive.
POST_WITH_LINEAGE_SCHEMA = record(
    ARCHIVED_POST_SCHEMA, source_dataset_id=TEXT, source_item_pos=LONG
)

HISTORY_CSV_SCHEMA = record(
    created_at=TEXT,
    tweet_id=TEXT,
    tweet=TEXT,
    likes=TEXT,
    retweet_count=TEXT,
    user_id=TEXT,
    country=TEXT,
    state=TEXT,
    state_code=TEXT,
)
HISTORY_RECORD_SCHEMA = record(record(record_id=LONG, subject=TEXT), HISTORY_CSV_SCHEMA)

POST_PAYLOAD_SCHEMA = record(tweet=TEXT, state=TEXT, state_code=TEXT)
SCORE_PAYLOAD_SCHEMA = record(
    state=TEXT, state_code=TEXT, sentiment=INT, timestamp=TEXT, name=TEXT
)
POST_MESSAGE_SCHEMA = record(
    message_id=LONG, subject=TEXT, sent_at=TIME, payload=BINARY
)
SCORE_MESSAGE_SCHEMA = record(
    message_id=LONG, message_key=TEXT, sent_at=TIME, payload=BINARY
)
REJECTED_MESSAGE_SCHEMA = record(POST_MESSAGE_SCHEMA, outcome=TEXT)

LABELED_POST_SCHEMA = record(example_id=LONG, tweet=TEXT, sentiment=INT)
LEXICON_ENTRY_SCHEMA = record(word=TEXT, kind=TEXT, base_form=TEXT)
MODEL_TERM_SCHEMA = record(term=TEXT, idf=DOUBLE)
MODEL_NODE_SCHEMA = record(
    tree=INT, node=INT, term=TEXT, threshold=DOUBLE, low=INT, high=INT, leaf=DOUBLE
)
MODEL_SCHEMA = record(
    model_name=TEXT,
    terms=ArrayType(MODEL_TERM_SCHEMA),
    nodes=ArrayType(MODEL_NODE_SCHEMA),
)
MODEL_EXPORT_SCHEMA = record(model_name=TEXT, vectoriser=TEXT, classifier=TEXT)

TABLE_SCHEMAS = {
    "run_listings": RUN_LISTING_SCHEMA,
    "dataset_ledger": LEDGER_ENTRY_SCHEMA,
    "dataset_fetches": DATASET_FETCH_SCHEMA,
    "raw_downloads": RAW_DOWNLOAD_SCHEMA,
    "scraped_posts": SCRAPED_ITEM_SCHEMA,
    "rejected_items": REJECTED_ITEM_SCHEMA,
    "post_archive": POST_WITH_LINEAGE_SCHEMA,
    "geocoder_responses": GEOCODER_RESPONSE_SCHEMA,
    "history_posts": HISTORY_RECORD_SCHEMA,
    "post_messages": POST_MESSAGE_SCHEMA,
    "rejected_messages": REJECTED_MESSAGE_SCHEMA,
    "sentiment_messages": SCORE_MESSAGE_SCHEMA,
    "labeled_posts": LABELED_POST_SCHEMA,
    "lexicon": LEXICON_ENTRY_SCHEMA,
    "sentiment_models": MODEL_SCHEMA,
    "model_exports": MODEL_EXPORT_SCHEMA,
}
# Partition columns of each partitioned table, mapped to the SQL expressions that compute them.
PARTITION_SPECS = {
    "post_archive": {"subject": "subject", "post_date": "date(created_at)"}
}
