"""Queries that run each corpus operator on a folder of tables. Each takes (spark, folder).

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each stored as
`<name>.parquet`. Tokenizer files are loaded from the path in the TOKENIZER_DIR environment variable.
"""

import os
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from tarn.filesystem import Location
from tarn.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    importance,
    page_templates,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from tarn.llm.corpus import text_or_empty
from tarn.llm.token_store import TokenStore
from tarn.operators.joins import broadcast_if_small
from tarn.workspace import Workspace

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_BYTES = 16 << 20

_SMALL_TASK_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file across all cores."""
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    location = Location(spark, f"{folder}/{name}.parquet")
    if location.glob("*") or location.size() > n_cores * _SMALL_TASK_BYTES:
        return df
    return df.repartition(n_cores)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return true for the one third of doc_ids whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_repartitioned(spark, folder, "documents").select("doc_id", "text")


def _output_folder(spark: SparkSession, label: str) -> str:
    workspace = Workspace(spark, label)
    workspace.discard_on_exit()
    return workspace.location.uri


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label matches at a 0.93 cosine threshold, and its duplicate group."""
    return embedding_dedup.find_near_duplicates(read_table(spark, folder, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(tokenizer_file(RANKS_FILE, tokenizer_dir))
    return byte_bpe.round_trip(_read_texts(spark, folder), ranks).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    store = TokenStore(spark, _output_folder(spark, "tokens"))
    tokenizer_path = tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    store.write(_read_texts(spark, folder), tokenizer_path, END_ID, by_word=True)
    return store.documents().select(
        "doc_id",
        "start",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_repartitioned(spark, folder, "documents")
    return toxicity.classify(docs, read_training_labels(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        col("rejected").alias("over_language_threshold"),
    )


def quality_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it.

    The target corpus is the documents labelled high quality. The sampling fraction is the
    proportion of labelled documents that are high quality, or 1 if there are no labels.
    """
    docs = _read_texts(spark, folder)
    labels = read_training_labels(spark, folder)
    target_ids = broadcast_if_small(labels.where("quality = 1").select("doc_id"))
    weights = importance.importance_weights(
        docs, docs.join(target_ids, "doc_id", "left_semi")
    )
    fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    sample = importance.gumbel_top_k(weights, ceil(fraction * docs.count()))
    return sample.select(
        "doc_id", "n_ngrams", "log_weight", "sample_key", "rank", "selected"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 16 MiB of text and read back the shard assignments."""
    output_folder = _output_folder(spark, "shards")
    sharding.write_shards(
        read_table(spark, folder, "documents"), output_folder, SHARD_BYTES
    )
    docs, directory = sharding.read_shards(spark, output_folder)
    shards = directory.select(
        "shard", "depth", "prefix", col("n_bytes").alias("shard_bytes")
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    assignments = docs.select("doc_id", n_bytes, "shard").join(
        broadcast_if_small(shards), "shard"
    )
    return assignments.select("doc_id", "n_bytes", *shards.columns)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page using the template inferred for its host."""
    pages = read_repartitioned(spark, folder, "pages")
    texts = page_templates.extract_text(pages, page_templates.infer_templates(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on duplicate spans of 100+ bytes and a digest of the remainder."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return substring_dedup.find_duplicate_spans(_read_texts(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    return simhash.near_duplicates(_read_texts(spark, folder)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, in any order, and list the items."""
    docs = _read_texts(spark, folder)
    matches = decontamination.find_matches(docs, read_table(spark, folder, "benchmark"))
    flagged = decontamination.flag_contaminated(docs, matches)
    return flagged.select("doc_id", "contaminated", "coverage", "item_ids")
