"""Parse and flatten JSON documents, with or without a declared schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, from_json, isnull, lit, when

from tarn.functions.payload import (
    preserve_number_literals,
    is_json_object,
    json_type,
    payload_schema,
)
from tarn.operators.shaping import with_column_evaluated_once
from tarn.workspace import checkpoint

_SUSPECT_JSON_COLUMN = "_doubtful_text"


def parse_json(
    df: DataFrame, json_col: str, paths: Sequence[str], into: str
) -> DataFrame:
    """Parse the fields at `paths` into the struct `into`; null unless `json_col` is a JSON object.

    Spark's parser returns partial results for both type mismatches and some syntax errors, and
    flags both as corrupt records. Only the flagged rows are parsed again to distinguish the two
    cases.
    """
    schema = payload_schema(paths).add(_SUSPECT_JSON_COLUMN, "string")
    options = {
        "columnNameOfCorruptRecord": _SUSPECT_JSON_COLUMN,
        "allowNonNumericNumbers": "false",
    }
    parsed = with_column_evaluated_once(df, into, from_json(json_col, schema, options))
    is_valid = isnull(f"{into}.{_SUSPECT_JSON_COLUMN}") | is_json_object(json_col)
    validated = parsed.withColumn(
        into, when(is_valid, col(into).dropFields(_SUSPECT_JSON_COLUMN))
    )
    return with_column_evaluated_once(
        validated, into, preserve_number_literals(col(into), json_col, paths)
    )


def explode_json_members(objects: DataFrame, variant_col: str) -> DataFrame:
    """Explode a variant column of objects into one row per field, with `field_path` and `json_type`.

    Nested objects are flattened one level per job. Arrays are not traversed.
    """
    passthrough_cols = [name for name in objects.columns if name != variant_col]
    objects = objects.select(
        *passthrough_cols, lit("").alias("prefix"), col(variant_col).alias("object")
    )
    levels = []
    while True:
        entries = explode(col("object").cast("map<string, variant>"))
        fields = checkpoint(
            objects.select(*passthrough_cols, "prefix", entries).select(
                *passthrough_cols,
                concat("prefix", "key").alias("field_path"),
                json_type(col("value")).alias("json_type"),
                "value",
            )
        )
        levels.append(fields.drop("value"))
        objects = fields.where(col("json_type") == "object").select(
            *passthrough_cols,
            concat("field_path", lit(".")).alias("prefix"),
            col("value").alias("object"),
        )
        if objects.isEmpty():
            return reduce(DataFrame.union, levels)
