"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support.exports import get_sample_export

SYLLABLES = "ba ke lo mi nu ra so ti vu wé zß ñu".split()

# Names that collide with the operators' internal columns, plus one that looks like a nested field.
CLASHING_COLUMNS = """text_hash id bucket tile score kept runs anchor fingerprint count rank _key _runs
    _slot _found _length coverage n_bytes draw start depth prefix shard_bytes meta.url""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Ünïcode İstanbul ΟΔΟΣ 漢字かな 🙂🙂 é ́x",
    "no break and\x1fcontrol\x00chars\x85here",
    "it's they'll 1234 5.6 ... !!!   \n\n  end ",
    "<|endoftext|> in<|startoftext|>side",
    "a" * 3000,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def read_sample_table(
    spark: SparkSession, name: str, scale: str = "sf0.01"
) -> DataFrame:
    return spark.read.parquet(f"{get_sample_export(scale)}/{name}.parquet")


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
