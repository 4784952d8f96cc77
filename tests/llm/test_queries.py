"""Test the LLM queries and the corpus pipeline on the sample tables."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from postpulse.duckdb_sql import build_statement
from postpulse.llm import queries
from postpulse.sources.scratch import pin_as_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_sequences
from tests.llm.test_token_records import make_reference_encoder
from tests.support import query_duckdb, assert_same_rows, make_df, collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def first_text(data_dir, sql):
    return query_duckdb(data_dir, sql)["text"][0].as_py()


@pytest.mark.parametrize("query", [queries.repeated_substrings, queries.url_verdicts])
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir).toArrow()
    expected = query_duckdb(sample_dir, build_statement(query.__name__))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_records_and_packing_preserve_all_token_ids(spark, sample_dir):
    encode = make_reference_encoder()
    texts = collect_sorted(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in texts}
    starts = np.cumsum([0, *map(len, tokens_by_doc.values())]).tolist()
    expected_records = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert (
        collect_sorted(queries.stored_token_records(spark, sample_dir))
        == expected_records
    )

    packed_rows = queries.packing_plan(spark, sample_dir).collect()
    expected_pieces = [
        (doc_id, start, checksum(tokens[start : start + 4096]))
        for doc_id, tokens in tokens_by_doc.items()
        for start in range(0, len(tokens), 4096)
    ]
    assert (
        sorted((row.doc_id, row.start, row.ids_crc32) for row in packed_rows)
        == expected_pieces
    )
    assert len(validate_sequences(packed_rows, 4096)) <= starts[-1] // 4096 + 2


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    toxic_text = first_text(
        sample_dir,
        "FROM documents JOIN labels USING (doc_id) WHERE toxic = 1 AND lang = 'en' ORDER BY doc_id",
    )
    benchmark_text = first_text(sample_dir, "FROM benchmark ORDER BY item_id")
    clean_text, passage, prefix = (
        random_text(n, size, "qxzjkv") for n, size in ((1, 3_000), (2, 60), (3, 200))
    )
    texts = [
        clean_text,
        toxic_text,
        f"{clean_text} zz",
        passage,
        f"{prefix} {passage}",
        f"qq {benchmark_text} zz",
        None,
    ]
    rows = [(n, text, None, None, text and len(text)) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0]]))
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = pin_as_table(stage(spark, docs, sample_dir))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == [
        [0, 0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 6],
    ]
    assert collect_sorted(docs.filter("doc_id = 4"), "text", "n_chars") == [
        (prefix, len(prefix))
    ]
    assert_conflicting_columns_preserved(docs.collect())

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).filter(
        "doc_id >= 4"
    )
    expected = [(4, checksum(make_reference_encoder()(prefix))), (6, checksum([1]))]
    assert collect_sorted(packed_df, "doc_id", "ids_crc32") == expected


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = queries.read_table(spark, sample_dir, name)
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
