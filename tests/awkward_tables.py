"""Small synthetic input tables filled with edge-case values.

They satisfy only the constraints that the jobs rely on: unique IDs and a few non-null columns.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterloom.sources.schemas import SOURCES, TABLES, to_ddl

NAN = float("nan")
TEXT_FRAGMENTS = [
    *(
        "the",
        "THE",
        "a",
        "und",
        "good",
        "GOOD",
        "bad",
        "very",
        "not",
        "isn't",
        "naïve",
        "ΟΔΟΣ",
    ),
    *("nim", "Task", "robots", "c++", "x_y", "42", "²", "です"),
    *("\N{ROCKET}", "\N{DESERET SMALL LETTER EW}", "\n", "\r\n", "\t", "\x85"),
    *("\N{NO-BREAK SPACE}", "\N{BYTE ORDER MARK}", "\N{COMBINING ACUTE ACCENT}"),
    *(
        "<",
        ">",
        "<b>",
        "@",
        "#",
        "!",
        "?",
        '"',
        "\\",
        ",",
        "$1",
        "http://",
        "www.",
        "HTTP://",
    ),
    *("&", "&amp", "&amp;", "&#64;", "&#x20;", "&nbsp;", "&#35;", "&zzq;", "&#150;"),
]
KEYWORDS = [
    "NIM",
    "nim",
    "Task Robots",
    "C++",
    "",
    ' a,"b"\n',
    "\N{ROCKET}",
    "\N{FULLWIDTH TILDE}",
]
PLATFORMS = ["video", "video", "image", "Video", "", "short", "a/b=c"]
DAYS = [
    "2025-04-01T09:30:00Z",
    " 2024-02-29 ",
    "2025-02-30",
    "soon",
    "",
    "1999-12-31",
    None,
]
COUNTS = [None, -1, 0, 0, 0, 1, 2, 3, 50, 2**40]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def write(self, output_dir: Path) -> None:
        tables = {source.table: self._fetches(source.columns) for source in SOURCES}
        tables["posts"] = self._with_ids([self._post() for _ in range(300)])
        tables["api_responses"] = self.draw.choices(
            [self._response(n) for n in range(30)], k=40
        )
        labels = ["negative", "neutral", "positive", "Positive", " neutral", "", None]
        tables["sentiment_gold"] = [
            {**post, "gold_label": self.draw.choice(labels)}
            for post in self.draw.choices(tables["posts"], k=100)
        ]
        for name, rows in {**tables, **self._word_lists()}.items():
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
            )

    def _text(self, max_fragments: int = 14) -> str | None:
        fragments = self.draw.choices(
            TEXT_FRAGMENTS + [" the "] * 4, k=self.draw.randint(0, max_fragments)
        )
        text = "".join(
            fragment + self.draw.choice(["", " ", " "]) for fragment in fragments
        )
        return None if self.draw.random() < 0.05 else text

    def _day(self, lookback_days: int) -> date | None:
        day = date(2025, 1, 3) - timedelta(self.draw.randrange(lookback_days))
        return None if self.draw.random() < 0.1 else day

    def _with_ids(self, rows: list[dict]) -> list[dict]:
        """Duplicate the first row to fill a third of the output, and assign sparse, signed IDs."""
        rows = rows + rows[:1] * (len(rows) // 2)
        ids = self.draw.sample(range(-(2**60), 2**60), len(rows))
        return [{**row, "row_id": row_id} for row, row_id in zip(rows, ids)]

    def _post(self) -> dict:
        return {
            "platform": self.draw.choice(PLATFORMS),
            "keyword": self.draw.choice([*KEYWORDS, None]),
            "content": self._text(),
            "author": self._text(1),
            "published_date": self._day(120),
            "engagement_score": self.draw.choice(COUNTS),
        }

    def _cell(self, column: str, data_type: str) -> object:
        choices = {
            "keyword": KEYWORDS,
            "published_date": DAYS,
            "lang": ["en", "en", "en", " en", "de", "EN", "und", None],
            "bigint": COUNTS,
            "double": [None, NAN, -0.0, 0.0, -1.5, 2.0],
            "boolean": [None, True, False],
        }
        if candidates := choices.get(column) or choices.get(data_type):
            return self.draw.choice(candidates)
        if data_type == "date":
            return self._day(20)
        return self._text(1 if column.endswith(("id", "author")) else 14)

    def _fetches(self, columns: dict[str, str]) -> list[dict]:
        rows = [
            {name: self._cell(name, dtype) for name, dtype in columns.items()}
            for _ in range(100)
        ]
        return self._with_ids(rows)

    def _response(self, response_id: int) -> dict:
        def sample_fields(**fields: object) -> dict:
            return {
                name: value
                for name, value in fields.items()
                if self.draw.random() < 0.95
            }

        def make_count() -> object:
            return self.draw.choice([*COUNTS, 1.5, "7"])

        def make_comment() -> dict:
            text = self._text(1)
            author = self._text(0)
            day = self.draw.choice(DAYS)
            snippet = sample_fields(
                textDisplay=text,
                authorDisplayName=author,
                publishedAt=day,
                likeCount=make_count(),
            )
            return {"snippet": {"topLevelComment": {"snippet": snippet}}}

        def make_image_post() -> dict:
            post_id = self.draw.choice([42, 2**63 + 1, self._text(1)])
            return sample_fields(
                id=post_id,
                caption=self._text(),
                likesCount=make_count(),
                commentsCount=make_count(),
            )

        platform, make_item = self.draw.choice(
            [("video", make_comment), ("image", make_image_post)]
        )
        video = {"id": {"videoId": self._text(0)}}
        payload = json.dumps(
            sample_fields(
                video=video, items=[make_item() for _ in range(response_id % 6)]
            )
        )
        return {
            "response_id": response_id,
            "platform": platform,
            "keyword": self.draw.choice(KEYWORDS),
            "fetched_at": datetime(
                2025, 1, self.draw.choice([4, 6]), self.draw.choice([0, 23])
            ),
            "payload": self.draw.choice([payload] * 8 + [payload[:-2], None]),
        }

    def _word_lists(self) -> dict[str, list[dict]]:
        table_rows = {
            "tracked_keywords": [
                ("NIM", 2),
                ("nim", 2),
                ("Task Robots", 1),
                ("C++", 3),
            ],
            "sentiment_lexicon": [
                ("good", 2.0, 0.5, None, None, False),
                ("bad", -2.0, -0.75, 0.5, 0.25, True),
                ("naïve", 0.0, 0.0, 0.25, None, False),
                ("42", 0.25, None, 1.0, None, False),
                ("very", None, None, None, 0.293, False),
                ("not", None, None, None, None, True),
                ("isn't", None, None, None, None, True),
            ],
            "stop_words": [("the", "english"), ("the", "chatter"), ("nim", "keyword")],
            "language_cues": [
                ("the", "en", 4),
                ("a", "en", 1),
                ("a", "es", 1),
                ("und", "de", 4),
            ],
        }
        return {
            name: [dict(zip(TABLES[name], row)) for row in rows]
            for name, rows in table_rows.items()
        }
