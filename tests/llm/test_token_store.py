"""Tests for token store round trips and parity with the tokenizers library."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tarn.llm import queries
from tarn.llm.text_encoder import TextEncoder
from tarn.llm.token_store import TokenStore, pack_block, unpack_block
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import spark as session
from tests.support.exports import get_sample_export

WORD_TOKENIZER_PATH = queries.tokenizer_file(queries.WORD_TOKENIZER_FILE)
BYTE_TOKENIZER_PATH = queries.tokenizer_file("byte_bpe_50k.json")
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path)
    for path in (WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH)
}
WORD_ENCODER = TextEncoder(Path(WORD_TOKENIZER_PATH).read_text(), by_word=True)


def reference_token_ids(text, path=WORD_TOKENIZER_PATH):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 2**32 - 1), min_size=1))
def test_pack_unpack_round_trip(plane_bits, ids):
    planes = pack_block(np.array(ids), plane_bits)
    assert len(planes) == 32 // plane_bits
    assert unpack_block(planes, plane_bits, len(ids)).tolist() == ids


def test_unused_high_planes_compress_to_negligible_size():
    planes = pack_block(np.random.default_rng(0).integers(0, 50_000, 1 << 16), 8)
    assert sum(map(len, planes[2:])) < 100


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text("aAsT'., \n1Σé́ ") | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert unpack_token_ids(WORD_ENCODER(text.encode())) == reference_token_ids(text)


def test_latin1_character_pairs_match_reference_tokenizer():
    latin1_chars = list(map(chr, range(0x21, 0x100)))
    text = " ".join(
        f"{first}{second}, x{first}{second}"
        for first in latin1_chars
        for second in latin1_chars
    )
    assert unpack_token_ids(WORD_ENCODER(text.encode())) == reference_token_ids(text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(Path(BYTE_TOKENIZER_PATH).read_text(), by_word=True)


@pytest.mark.parametrize(
    "path, plane_bits", [(WORD_TOKENIZER_PATH, 1), (BYTE_TOKENIZER_PATH, 8)]
)
def test_edge_case_rows_are_stored_in_order_and_support_range_reads(
    spark, tmp_path, path, plane_bits
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(60)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rng.sample(rows, len(rows))))
    store = TokenStore(spark, str(tmp_path / "the store"))
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            docs,
            path,
            1,
            path == WORD_TOKENIZER_PATH,
            plane_bits,
            block_ids=250,
            chunk_ids=600,
        )

    expected = [[*reference_token_ids(text, path), 1] for _, text in rows]
    start_offsets = accumulate(map(len, expected), initial=0)
    stored_rows = store.documents().orderBy("start").collect()
    assert [row[:2] for row in stored_rows] == [
        (row[0], start) for row, start in zip(rows, start_offsets)
    ]
    assert [unpack_token_ids(row.token_ids) for row in stored_rows] == expected
    assert store.index().select("file").distinct().count() > 1

    stream = [token for ids in expected for token in ids]
    for start, stop in [(3, 3), (7, 2000), (len(stream) - 5000, len(stream) + 9)]:
        parts = sorted(store.read_range(start, stop).collect())
        assert (
            unpack_token_ids(b"".join(part.token_ids for part in parts))
            == stream[start:stop]
        )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), WORD_TOKENIZER_PATH, 1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, [(1, "late")]), WORD_TOKENIZER_PATH, 1)
    assert store.documents().count() == 0


def test_chunk_checksum_mismatch_raises(spark, tmp_path):
    TokenStore(spark, f"{tmp_path}/sound").write(
        documents(spark, [(1, "some words")]), WORD_TOKENIZER_PATH, 1
    )
    chunks = spark.read.parquet(f"{tmp_path}/sound/chunks")
    chunks.withColumn("crc32", chunks.crc32 + 1).write.parquet(
        f"{tmp_path}/damaged/chunks"
    )
    spark.read.parquet(f"{tmp_path}/sound/index").write.parquet(
        f"{tmp_path}/damaged/index"
    )
    with pytest.raises(PythonException, match="is damaged"):
        TokenStore(spark, f"{tmp_path}/damaged").documents().collect()


def test_query_matches_reference_tokenizer_on_sample_data(spark):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_table(spark, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.stored_tokens(spark, get_sample_export("sf0.01")).collect())
        == expected
    )
