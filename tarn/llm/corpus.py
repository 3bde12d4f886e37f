"""Document keys and join helpers shared by the operators.

A document is a row with `doc_id` and `text`. Ids may be null or duplicated, so results are joined
back on a composite key of id and text hash. Rows with the same key get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

DOC_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (doc_id, text_hash, text) and `extra_cols`. Null text becomes an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Like `select_keyed_text`, with the text as UTF-8 bytes."""
    return select_keyed_text(docs).withColumn("text", col("text").cast("binary"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to `results`, which must contain the `DOC_KEY` columns.

    Non-key columns in `results` replace columns of the same name in `docs`.
    """
    key_col = unique_column_name(docs, "_key")
    value_cols = [name for name in results.columns if name not in DOC_KEY]
    keyed_results = results.select(struct(*DOC_KEY).alias(key_col), *value_cols)
    same_id = col("doc_id").cast("long").eqNullSafe(col(key_col)["doc_id"])
    same_text = F.hash(text_or_empty()) == col(key_col)["text_hash"]
    return (
        docs.drop(*value_cols)
        .join(keyed_results, same_id & same_text, how)
        .drop(key_col)
    )
