"""Parse the JSON payloads of landed API responses into raw table rows.

Items are parsed individually so that one malformed item doesn't break parsing of the others.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import with_columns_evaluated_once
from chatterloom.sources.schemas import IMAGE, VIDEO, Source

_PAYLOAD_SCHEMA = """struct<
    video: struct<id: struct<videoId: string>, snippet: struct<title: string>>,
    items: array<string>,
    error: string
>"""
_COMMENT_SCHEMA = """struct<snippet: struct<topLevelComment: struct<snippet: struct<
    textDisplay: string, authorDisplayName: string, publishedAt: string, likeCount: bigint
>>>>"""
# The id is declared as a string so that ids sent as JSON numbers don't lose precision.
_IMAGE_POST_SCHEMA = """struct<
    id: string, caption: string, ownerUsername: string, timestamp: string,
    likesCount: bigint, commentsCount: bigint, url: string
>"""

# Mappings from raw table columns to JSON item fields.
_COMMENT_FIELDS = {
    "comment_text": "textDisplay",
    "author": "authorDisplayName",
    "published_date": "publishedAt",
    "like_count": "likeCount",
}
_IMAGE_FIELDS = {
    "post_id": "id",
    "caption": "caption",
    "author": "ownerUsername",
    "published_date": "timestamp",
    "like_count": "likesCount",
    "comment_count": "commentsCount",
    "post_url": "url",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def fetch_day() -> Column:
    """Return the run date of a response, derived from `fetched_at`."""
    return F.col("fetched_at").cast("date")


def filter_by_fetch_day(responses: DataFrame, day: date) -> DataFrame:
    """Filter responses to one day, using a range predicate so the scan can skip other files."""
    start, end = (
        F.lit(bound.isoformat()).cast("timestamp_ntz")
        for bound in (day, day + timedelta(1))
    )
    return responses.filter(
        (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
    )


def parse_responses(responses: DataFrame, source: Source) -> DataFrame:
    """Parse the responses for the source's platform, deduplicated by `response_id`.

    `items` holds the usable records. `failure` gives the reason if some or all are missing.
    """
    source_responses = responses.filter(
        F.col("platform") == source.platform
    ).dropDuplicates(["response_id"])
    # Spark ignores trailing content, so append a flag that is only parsed after a valid document.
    # The single-element array check rejects payloads that inject extra members before the flag.
    wrapped_payload = F.concat(F.lit('{"body":'), "payload", F.lit(',"is_valid":true}'))
    document = F.when(
        F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1,
        F.from_json(
            wrapped_payload, f"body {_PAYLOAD_SCHEMA}, is_valid boolean", _STRICT_JSON
        ),
    )
    documents = with_columns_evaluated_once(source_responses, document=document).select(
        "*", "document.*"
    )
    failure_reason = (
        F.when(F.isnull("payload"), "no_payload")
        .when(F.isnull("is_valid"), "invalid_json")
        .when(F.isnotnull("body.items"), F.col("defect"))
        .when(F.isnotnull("body.error"), "api_error")
        .otherwise("no_items")
    )
    return _PARSERS[source](documents).select(
        "response_id",
        "platform",
        "keyword",
        fetch_day().alias("collected_at"),
        F.when(F.col("is_valid"), F.col("items")).alias("items"),
        failure_reason.alias("failure"),
    )


def explode_records(parsed: DataFrame, source: Source) -> DataFrame:
    """Explode parsed responses into records with the source's schema and arrival order columns."""
    items = parsed.select("*", F.posexplode("items").alias("item_no", "item")).select(
        "*", "item.*"
    )
    return items.select(
        *source.columns, F.col("response_id").alias("arrival_id"), "item_no"
    )


def failures(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that failed fully or partially."""
    return parsed.filter(F.isnotnull("failure")).drop("items")


def _with_comments(opened: DataFrame) -> DataFrame:
    """Parse a page of comments, requiring a video ID and stopping at the first incomplete item."""
    video_id = F.col("body.video.id.videoId")
    video_columns = [
        video_id.alias("video_id"),
        F.col("body.video.snippet.title").alias("video_title"),
    ]

    def build_record(comment: Column) -> Column:
        is_complete = F.least(
            *(F.isnotnull(comment[name]) for name in _COMMENT_FIELDS.values())
        )
        return F.when(
            is_complete,
            F.struct(*video_columns, *_alias_fields(comment, _COMMENT_FIELDS)),
        )

    comments = _parse_items(_COMMENT_SCHEMA)["snippet"]["topLevelComment"]["snippet"]
    first_null_pos = F.array_position(
        F.transform("records", lambda record: F.isnull(record)), True
    ).cast("int")
    valid_records = F.when(
        first_null_pos > 0, F.slice("records", 1, first_null_pos - 1)
    ).otherwise(F.col("records"))
    return with_columns_evaluated_once(
        opened, records=F.transform(comments, build_record)
    ).withColumns(
        {
            "items": F.when(F.isnotnull(video_id), valid_records),
            "defect": F.when(F.isnull(video_id), "no_video_id").when(
                first_null_pos > 0, "incomplete_item"
            ),
        }
    )


def _with_image_posts(opened: DataFrame) -> DataFrame:
    """Parse image posts, keeping every item and leaving missing fields null."""
    items = F.transform(
        _parse_items(_IMAGE_POST_SCHEMA),
        lambda post: F.struct(*_alias_fields(post, _IMAGE_FIELDS)),
    )
    return opened.withColumns({"items": items, "defect": F.lit(None)})


def _parse_items(schema: str) -> Column:
    return F.transform("body.items", lambda item: F.from_json(item, schema))


def _alias_fields(item: Column, fields: dict[str, str]) -> list[Column]:
    return [item[field].alias(column) for column, field in fields.items()]


_PARSERS = {VIDEO: _with_comments, IMAGE: _with_image_posts}
