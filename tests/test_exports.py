"""Tests for reading and publishing CSV exports. All files, valid or malformed, are synthetic."""

import csv
import gzip
import random

import pytest

from postpulse.plans.history import backfill
from postpulse.plans.ingest import read_published_posts
from postpulse.sources.exports import exports_by_subject, read_history_csv
from postpulse.sources.topics import FolderTopics
from tests.support import collect_sorted, write_file


@pytest.fixture
def read(spark, configure, as_on_large_data):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    return lambda path: read_history_csv(spark, path)


def write_csv(path, rows, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_preserves_csv_field_values(read, tmp_path, line_end):
    texts = [' a, "b"\n\nc ', "back\\", '\\"', '"', '""', "NaN", "null", " ", "#tag"]
    texts += ["é😀\x1f\t", "lone\rreturn", "both\r\nkinds", "x" * 20_000]
    rows = [("tweet", "likes", "state_code", "state")]
    rows += [(text, "1.0", "", "Ohio") for text in texts]
    export_df = read(write_csv(tmp_path / "export.csv", rows, line_end))
    assert collect_sorted(export_df) == sorted((text, "Ohio", None) for text in texts)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_preserves_records_in_files_larger_than_split_size(read, tmp_path, line_end):
    rng = random.Random(8)
    fragments = ["word", "Ohio,OH,", '"', '","', ",", "\n", "\n", "\r\n", " ", "é"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 5, 40]))) for _ in range(400)
    ]
    texts.append("a line\n" * 1500)
    for name, file_texts in (("a.csv", texts[:150]), ("b.csv", texts[150:])):
        rows = [
            ("state", "state_code", "tweet"),
            *(("Ohio", "OH", text) for text in file_texts),
        ]
        write_csv(tmp_path / name, rows, line_end)
    assert collect_sorted(read(str(tmp_path))) == sorted(
        (text, "Ohio", "OH") for text in texts
    )


def test_preserves_quote_in_unquoted_field(read, tmp_path):
    path = write_file(
        tmp_path / "a.csv", 'tweet,state,state_code\n5" tall,Ohio,OH\nhi,Utah,UT\n'
    )
    assert collect_sorted(read(path)) == [
        ('5" tall', "Ohio", "OH"),
        ("hi", "Utah", "UT"),
    ]


def test_missing_column_raises_with_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="no column state_code"):
        read_history_csv(
            spark, write_csv(tmp_path / "export.csv", [("tweet", "state")])
        )


def test_parses_each_file_with_its_own_header(read, tmp_path):
    write_csv(
        tmp_path / "a.csv", [("tweet", "state", "state_code"), ("hi", "Ohio", "OH")]
    )
    rows = [("state", "likes", "state_code", "tweet"), ("Ohio", "1", "OH", "hi")]
    write_csv(tmp_path / "b [100%].csv", rows, "\r\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"state_code,state,tweet\nOH,Ohio,hi\n")
    )
    write_file(tmp_path / "empty.csv", "")
    assert collect_sorted(read(str(tmp_path))) == [("hi", "Ohio", "OH")] * 3


def test_backfill_publishes_only_records_with_valid_state(spark, tmp_path):
    header = ("country", "tweet", "state", "state_code")
    invalid_rows = [
        ("", "no", state, "OH")
        for state in ("ohio", "Ohio ", "District of Columbia", "")
    ]
    valid_rows = [("Norway", "hi", "Ohio", "XX")] * 2
    write_csv(tmp_path / "csv/subject=ada/1.csv", [header, *invalid_rows, *valid_rows])
    write_csv(tmp_path / "csv/subject=b%2Fb/1.csv", [header, ("", "", "Utah", "UT")])
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    backfill(spark, exports_by_subject(spark, str(tmp_path / "csv")), topics)
    expected = [("ada", "hi", "Ohio", "XX")] * 2 + [("b/b", None, "Utah", "UT")]
    assert collect_sorted(read_published_posts(topics)) == expected
