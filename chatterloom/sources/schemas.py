"""Input table schemas and per-source metadata."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

Columns = Mapping[str, str]

MODELLING_POOL = "modelling"
EDA_POOL = "eda"


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class ColumnRole(StrEnum):
    """A column's semantic role, which determines how it is profiled and cleaned."""

    NUMERIC = "numeric"
    TEXT = "text"
    CATEGORY = "category"
    ID = "id"
    AUTHOR = "author"
    DATE = "date"
    OTHER = "other"


@dataclass(frozen=True, eq=False)
class Source:
    """The schema, natural key and column roles of one platform's raw table."""

    platform: str
    table: str
    columns: Columns
    roles: Mapping[str, ColumnRole]
    natural_key: tuple[str, ...]
    identifier: str
    content: str
    author: str
    likes: str
    other_engagement: tuple[str, ...]
    pool: str


VIDEO = Source(
    platform="video",
    table="video_comments",
    columns={
        "keyword": "string",
        "video_id": "string",
        "video_title": "string",
        "comment_text": "string",
        "author": "string",
        "published_date": "string",
        "like_count": "bigint",
        "collected_at": "date",
    },
    roles={
        "video_id": ColumnRole.ID,
        "video_title": ColumnRole.TEXT,
        "comment_text": ColumnRole.TEXT,
        "published_date": ColumnRole.DATE,
    },
    natural_key=("video_id", "author", "comment_text"),
    identifier="video_id",
    content="comment_text",
    author="author",
    likes="like_count",
    other_engagement=(),
    pool=MODELLING_POOL,
)

IMAGE = Source(
    platform="image",
    table="image_posts",
    columns={
        "keyword": "string",
        "post_id": "string",
        "caption": "string",
        "author": "string",
        "published_date": "string",
        "like_count": "bigint",
        "comment_count": "bigint",
        "post_url": "string",
        "collected_at": "date",
    },
    roles={
        "post_id": ColumnRole.ID,
        "caption": ColumnRole.TEXT,
        "post_url": ColumnRole.TEXT,
        "published_date": ColumnRole.DATE,
    },
    natural_key=("post_id",),
    identifier="post_id",
    content="caption",
    author="author",
    likes="like_count",
    other_engagement=("comment_count",),
    pool=MODELLING_POOL,
)

# Nearly all short posts mention the same keyword, so they are used for EDA but not for modelling.
SHORT = Source(
    platform="short",
    table="short_posts",
    columns={
        "tweet_id": "string",
        "weekday_name": "string",
        "post_hour": "bigint",
        "post_day": "bigint",
        "lang": "string",
        "is_reshare": "boolean",
        "reach": "bigint",
        "retweet_count": "bigint",
        "likes": "bigint",
        "klout": "bigint",
        "sentiment": "double",
        "post_text": "string",
        "location_id": "bigint",
        "user_id": "string",
    },
    roles={
        "tweet_id": ColumnRole.ID,
        "user_id": ColumnRole.ID,
        "post_text": ColumnRole.TEXT,
    },
    natural_key=("tweet_id",),
    identifier="tweet_id",
    content="post_text",
    author="user_id",
    likes="likes",
    other_engagement=("retweet_count",),
    pool=EDA_POOL,
)

SOURCES = (VIDEO, IMAGE, SHORT)
COLLECTED_SOURCES = (VIDEO, IMAGE)

TABLES: Mapping[str, Columns] = {
    **{source.table: {"row_id": "bigint", **source.columns} for source in SOURCES},
    "posts": {
        "row_id": "bigint",
        "platform": "string",
        "keyword": "string",
        "content": "string",
        "author": "string",
        "published_date": "date",
        "engagement_score": "bigint",
    },
    "api_responses": {
        "response_id": "bigint",
        "platform": "string",
        "keyword": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "csv_exports": {
        "file_id": "bigint",
        "file_path": "string",
        "charset": "string",
        "file_bytes": "binary",
    },
    "sentiment_gold": {
        "row_id": "bigint",
        "platform": "string",
        "keyword": "string",
        "content": "string",
        "gold_label": "string",
    },
    "reactions": {"row_id": "bigint", "content": "string"},
    "tracked_keywords": {"keyword": "string", "priority": "bigint"},
    "sentiment_lexicon": {
        "term": "string",
        "valence": "double",
        "polarity": "double",
        "subjectivity": "double",
        "boost": "double",
        "negates": "boolean",
    },
    "sentiment_expressions": {"term": "string", "kind": "string", "valence": "double"},
    "stop_words": {"word": "string", "list_name": "string"},
    "language_cues": {"word": "string", "lang": "string", "weight": "bigint"},
}

UNIQUE_KEYS: Mapping[str, tuple[str, ...]] = {
    **{source.table: ("row_id",) for source in SOURCES},
    "posts": ("row_id",),
    "reactions": ("row_id",),
    "csv_exports": ("file_id",),
}
