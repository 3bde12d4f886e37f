"""Five-stage pipeline from raw documents to training tokens, materializing each stage's output.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last return the columns of `docs`. Null ids, null texts and duplicate rows are handled as each
operator documents, other columns pass through, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    length,
    lit,
    raise_error,
    when,
)

from tarn.llm import byte_bpe, decontamination, simhash, substring_dedup, toxicity
from tarn.llm.corpus import unique_column_name
from tarn.llm.queries import (
    RANKS_FILE,
    read_repartitioned,
    read_table,
    tokenizer_file,
    read_training_labels,
)
from tarn.llm.tasks import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return toxicity.drop_toxic(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more and recompute `n_chars` for modified documents.

    Documents emptied by deduplication are dropped. Those that had no text to begin with are kept.
    """
    original_length_col = unique_column_name(docs, "_length")
    deduped_df = substring_dedup.remove_duplicate_spans(
        docs.withColumn(original_length_col, length("text"))
    )
    is_unchanged = length("text").eqNullSafe(col(original_length_col))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.where(is_unchanged | (col("text") != ""))
        .withColumn("n_chars", n_chars)
        .drop(original_length_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    matches = decontamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, matches)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) using byte-level BPE. Fails on a round-trip mismatch."""
    ranks = byte_bpe.load_ranks(tokenizer_file(RANKS_FILE))
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    mismatch_error = raise_error(
        format_string("document %s does not decode to its text", "doc_id")
    )
    return byte_bpe.round_trip(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        when(is_lossless, col("token_ids"))
        .otherwise(mismatch_error)
        .alias("token_ids"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result as Parquet to the shared directory.

    Each output is released once the next is written. The last is kept until the application exits.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    for _, stage in STAGES:
        current_stack = ExitStack()
        docs = materialize(stage(spark, docs, sf_dir), until=current_stack)
        previous_stack.close()
        previous_stack = current_stack
    return docs
