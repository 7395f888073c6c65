"""DuckDB SQL equivalents of the post queries, using their default settings."""

from tallyhouse.periods import MONTH_NAMES
from tallyhouse.plans.ingest_sql import FILE_LINES, integer_sql


def _latest_posts_sql(condition: str = "true") -> str:
    return f"FROM posts WHERE {condition} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"


def official_posts_sql(condition: str = "true") -> str:
    """Return SQL for the official posts, using each post's latest fetch that matches ``condition``."""
    return f"""
        SELECT *, strftime(date_created, '%Y-%m') AS period,
               ceil((day(date_created) + isodow(date_trunc('month', date_created)) - 1) / 7)::INT AS week_of_month,
               if(label IN ('Product', 'Culture'), label, 'Others') AS label_group
        FROM ({_latest_posts_sql(condition)}) WHERE email = 'comms@' || org || '.example.com' AND date_created IS NOT NULL
    """


OFFICIAL_POSTS = official_posts_sql()
_CURRENT_MONTH_POSTS = (
    f"{OFFICIAL_POSTS} AND date_created BETWEEN '2022-07-01' AND '2022-07-15'"
)

LABEL_RANKING = f"""
    SELECT org, label, count(*) AS post_count,
           rank() OVER (PARTITION BY org ORDER BY count(*) DESC)::INT AS label_rank
    FROM ({_latest_posts_sql()}) WHERE label IS NOT NULL GROUP BY org, label
"""

WEEKLY_ENGAGEMENT = f"""
    SELECT org, period, week_of_month, count(*) AS post_count, coalesce(sum(views), 0)::BIGINT AS views,
           coalesce(sum(comments), 0)::BIGINT AS comments, coalesce(sum(likes), 0)::BIGINT AS likes
    FROM ({OFFICIAL_POSTS}) GROUP BY ALL
"""

_MONTH_COUNTS = ", ".join(
    f"count(*) FILTER (monthname(date_created) = '{name}' AND p.label_group = g.label_group) AS {name.lower()}"
    for name in MONTH_NAMES
)

LABEL_MONTH_MATRIX = f"""
    SELECT org, year(date_created)::INT AS post_year, g.label_group, {_MONTH_COUNTS}
    FROM ({OFFICIAL_POSTS}) p, unnest(['Product', 'Culture', 'Others']) g(label_group) GROUP BY 1, 2, 3
"""

MONTH_LISTING = f"""
    SELECT org, row_number() OVER (PARTITION BY org ORDER BY post_id) AS row_no, post_id,
           'https://' || org || '.example.com/timeline/' || post_id AS post_url, '' AS brand, group_name, label,
           creator, email AS creator_email, week_of_month, date_created, monthname(date_created) AS month_name,
           time_created, post_type, content, hashtags, post_state, views, comments, likes
    FROM ({_CURRENT_MONTH_POSTS})
"""

MERGED_SUMMARY_CELLS = f"""
    WITH lines AS (
        SELECT org, line_no, string_split(line, ',') AS fields, string_split(first_line, ',') AS header
        FROM ({FILE_LINES})
        WHERE line_no > 1 AND file_id IN (SELECT max(file_id) FROM landed_files
                                          WHERE feed = 'summary' AND org IS NOT NULL GROUP BY org)),
    widened AS (
        SELECT * REPLACE (if('Actual No Post in July' IN header, header,
                             list_append(header, 'Actual No Post in July')) AS header)
        FROM lines WHERE len(fields) = len(lines.header)),
    cells AS (SELECT *, generate_subscripts(header, 1) AS place FROM widened)
    SELECT org, line_no, (place - 1)::INT AS column_no, fields[1] AS label, header[place] AS column_name,
           if(header[place] = 'Actual No Post in July',
              (SELECT count(*) FROM ({_CURRENT_MONTH_POSTS}) p WHERE p.org = cells.org AND p.label_group = fields[1]),
              {integer_sql("fields[place]")}) AS cell_value
    FROM cells WHERE place > 1
"""

STORE_AFTER_MONTH_CLOSE = f"""
    SELECT period, post_id, org, fetched_at, label, views
    FROM (FROM ({official_posts_sql("fetched_at < '2022-06-06'")}) WHERE period != '2022-06'
          UNION ALL
          FROM ({OFFICIAL_POSTS}) WHERE period = '2022-06')
"""

POST_EXPORT = f"""
    SELECT post_id, nullif(org, '') AS org, nullif(group_name, '') AS group_name, date_created,
           nullif(content, '') AS content, nullif(hashtags, '') AS hashtags, views
    FROM ({_latest_posts_sql()})
"""
