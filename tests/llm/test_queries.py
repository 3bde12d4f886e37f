"""Tests that each corpus query returns one row per input row, even on empty or edge-case tables."""

import pytest

from tarn.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns

TEXTS = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one"), (3, "other")]

TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(*row, None) for row in TEXTS],
    ),
    "pages": (
        "page_id long, html string, url string",
        [(*row, "//host") for row in TEXTS],
    ),
    "benchmark": ("item_id long, text string", TEXTS),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(None, 1, 1), (3, None, None), (5, 1, 1)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [(None, None, None), (1, [1.0], 1)] * 2,
    ),
}

MAIN_TABLES = {
    queries.embedding_near_duplicates: "embeddings",
    queries.bpe_round_trip: "documents",
    queries.stored_tokens: "documents",
    queries.toxicity_scores: "documents",
    queries.quality_resample: "documents",
    queries.document_shards: "documents",
    queries.page_texts: "pages",
    queries.repeated_substrings: "documents",
    queries.simhash_near_duplicates: "documents",
    queries.benchmark_contamination: "documents",
}


@pytest.fixture(scope="module", params=[0, 1], ids=["empty", "odd"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        df = with_clashing_columns(spark.createDataFrame(rows * request.param, schema))
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", MAIN_TABLES, ids=lambda query: query.__name__)
def test_returns_one_row_per_input_row(spark, folder, query):
    input_rows = queries.read_table(spark, folder, MAIN_TABLES[query]).collect()
    result = query(spark, folder).collect()
    assert sorted(str(row[0]) for row in result) == sorted(
        str(row[0]) for row in input_rows
    )
