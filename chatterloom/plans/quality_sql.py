"""DuckDB SQL for column role inference and exact data profiles."""

from chatterloom.plans.cleaning_sql import (
    CLEAN_IMAGE_POSTS,
    CLEAN_SHORT_POSTS,
    CLEAN_VIDEO_COMMENTS,
)

_RAW_QUERIES = {
    name: f"FROM {name}" for name in ("video_comments", "image_posts", "short_posts")
}
_CLEAN_QUERIES = dict(
    zip(_RAW_QUERIES, (CLEAN_VIDEO_COMMENTS, CLEAN_IMAGE_POSTS, CLEAN_SHORT_POSTS))
)


def _cells(query: str) -> str:
    """Build SQL that unpivots cells to (column name, type, text value) rows. NaN becomes null."""
    return f"""
    SELECT column_name, cell.kind, CASE WHEN cell.kind <> 'DOUBLE' OR cell.text <> 'nan'
        THEN cell.text END AS value
    FROM (
        UNPIVOT (SELECT {{'kind': typeof(COLUMNS(*)), 'text': CAST(COLUMNS(*) AS VARCHAR)}} AS "\\0"
                 FROM ({query}))
        ON COLUMNS(*) INTO NAME column_name VALUE cell)"""


def _build_roles_cte(query: str) -> str:
    return f"""
    WITH data AS (SELECT * EXCLUDE (row_id) FROM ({query})), cells AS ({_cells("FROM data")}),
    roles AS (
        SELECT column_name, count(DISTINCT value) AS distinct_values, CASE
            WHEN kind IN ('BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN kind = 'BOOLEAN' THEN 'category'
            WHEN kind = 'DATE' THEN 'date'
            WHEN regexp_matches(column_name, 'id$|(^|_)id_') THEN 'id'
            WHEN regexp_matches(column_name, 'author|user|creator') THEN 'author'
            WHEN regexp_matches(column_name, 'date|time|published|created') THEN 'date'
            WHEN count(DISTINCT value) < least(100, 0.3 * count(*)) THEN 'category'
            ELSE 'text' END AS role
        FROM cells GROUP BY column_name, kind)"""


_METRICS = {
    "category": {"distinct": "count(DISTINCT value)"},
    "numeric": {
        "count": "count(number)",
        "mean": "avg(number)",
        "std": "stddev_samp(number)",
        "min": "min(number)",
        **{
            f"p{percentile}": f"quantile_cont(number, 0.{percentile})"
            for percentile in (25, 50, 75)
        },
        "max": "max(number)",
    },
    "text": {f"{agg}_length": f"{agg}(length(value))" for agg in ("avg", "min", "max")},
}


def _profile(source: str, query: str) -> str:
    role_metrics_sql = "".join(
        f" UNION ALL SELECT column_name, '{metric}', '', {agg_expr} FROM typed"
        f" WHERE role = '{role}' GROUP BY column_name"
        for role, metrics in _METRICS.items()
        for metric, agg_expr in metrics.items()
    )
    return f"""(
    {_build_roles_cte(query)},
    typed AS (
        SELECT *, TRY_CAST(value AS DOUBLE) AS number FROM cells JOIN roles USING (column_name))
    SELECT '{source}' AS source, * FROM (
        SELECT '*' AS column_name, 'records' AS metric, '' AS item,
            CAST(count(*) AS DOUBLE) AS metric_value FROM data
        UNION ALL SELECT '*', 'columns', '', count(*) FROM roles
        UNION ALL SELECT '*', 'duplicate_rows', '',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM data)) FROM data
        UNION ALL SELECT column_name, 'missing', '', count(*) FROM cells WHERE value IS NULL
            GROUP BY column_name
        UNION ALL (
            SELECT column_name, 'top', value, count(*) FROM typed
            WHERE role = 'category' AND value IS NOT NULL GROUP BY column_name, value
            QUALIFY row_number()
                OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) <= 20)
        {role_metrics_sql}))"""


def _profile_tables(source_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(_profile(*item) for item in source_queries.items())


COLUMN_ROLES = " UNION ALL ".join(f"""({_build_roles_cte(query)}
    SELECT '{source}' AS source, column_name, role,
        CASE WHEN role IN ('category', 'text') THEN distinct_values END AS distinct_values
    FROM roles)""" for source, query in _RAW_QUERIES.items())

PROFILE_SOURCES = _profile_tables(_RAW_QUERIES)

PROFILE_RAW_VS_CLEAN = f"""
SELECT source, column_name, metric, item,
    coalesce(raw.metric_value, CASE WHEN metric = 'missing' THEN 0 END) AS raw_value,
    coalesce(clean.metric_value, CASE WHEN metric = 'missing' THEN 0 END) AS clean_value
FROM ({PROFILE_SOURCES}) raw
FULL JOIN ({_profile_tables(_CLEAN_QUERIES)}) clean USING (source, column_name, metric, item)"""

PROFILE_NUMERIC = f"""
SELECT column_name, count(number) AS value_count, count(*) - count(number) AS missing,
    avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM (SELECT *, TRY_CAST(value AS DOUBLE) AS number FROM ({_cells("FROM lineitem")}))
WHERE kind IN ('INTEGER', 'BIGINT', 'DOUBLE') GROUP BY column_name"""
