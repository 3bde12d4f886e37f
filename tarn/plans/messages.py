"""Parse raw message payloads into the columns defined by their feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarn.functions.payload import parse_timestamp
from tarn.model import Feed
from tarn.operators.documents import parse_json
from tarn.operators.shaping import flatten
from tarn.users import USER_FEED


def with_document(raw: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Parse the feed's fields from the JSON payload into a `document` struct, null if malformed."""
    return parse_json(
        raw, "payload", [field.path for field in feed.fields], into="document"
    )


def with_fields(df: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Flatten the `document` struct, replacing it with the feed's typed columns."""
    flattened_df = flatten(
        df, "document", {field.name: field.path for field in feed.fields}
    )
    timestamp_columns = [field.name for field in feed.fields if field.is_timestamp]
    return flattened_df.withColumns(
        {name: parse_timestamp(col(name)) for name in timestamp_columns}
    )


def parse_messages(raw: DataFrame, feed: Feed = USER_FEED) -> DataFrame:
    """Add the feed's columns to every raw row. They are all null if the payload is malformed."""
    return with_fields(with_document(raw, feed), feed)
