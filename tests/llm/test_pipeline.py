"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import random

import pytest

import corpus_pipeline
from tarn.llm import byte_bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# A made-up placeholder for an offensive word.
TOXIC_WORD = "grumblewort"

RNG = random.Random(1)
CLEAN_TEXTS = {i: generate_text(RNG, 150) for i in range(90)}
ITEM = generate_text(RNG, 30)
OWN_PART = generate_text(RNG, 150)
TEXTS = CLEAN_TEXTS | {
    i: f"{generate_text(RNG, 40)} {TOXIC_WORD} {generate_text(RNG, 40)}"
    for i in range(100, 150)
}
TEXTS |= {
    200: CLEAN_TEXTS[1].replace(" ", "  "),
    201: f"{OWN_PART}#{CLEAN_TEXTS[2][:300]}",
    202: CLEAN_TEXTS[3][:200],
    203: f"{generate_text(RNG, 80)} {ITEM}",
    204: None,
}


def create_documents_df(spark, rows):
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in TEXTS if doc_id < 200]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    decoder = byte_bpe.Decoder(
        byte_bpe.load_ranks(queries.tokenizer_file(queries.RANKS_FILE))
    )
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: decoder.decode(row.token_ids).decode() for row in rows}
    assert len(rows) == len(texts) and texts == CLEAN_TEXTS | {
        201: f"{OWN_PART}#",
        204: "",
    }


def test_recomputes_n_chars_after_removing_repeated_passages(spark, folder):
    docs_df = create_documents_df(
        spark, [(doc_id, TEXTS[doc_id]) for doc_id in (2, 201)]
    )
    rows = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder).collect()
    assert sorted(row.n_chars for row in rows) == sorted(
        [len(CLEAN_TEXTS[2]), len(OWN_PART) + 1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_TEXTS[0]),
        (50, CLEAN_TEXTS[50]),
        (50, CLEAN_TEXTS[50]),
    ]
    nulls_df = spark.createDataFrame([(None,) * 5], DOCUMENT_SCHEMA)
    docs_df = with_clashing_columns(create_documents_df(spark, rows).union(nulls_df))
    result_df = stage(spark, docs_df, folder)
    # SimHash drops four near duplicates: three additional texts with no words and one repeated row.
    assert result_df.count() == len(rows) + 1 - 4 * (name == "simhash_near_dedup")
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).count() == 0
