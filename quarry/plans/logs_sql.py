"""DuckDB SQL stating what the video and traffic jobs return."""

VALID_VIDEOS_CTE = """
p AS (SELECT path, line, string_split(line, chr(9)) AS p FROM video_logs),
checked AS (
  SELECT path, line, p,
    CASE WHEN len(p) <> 7 THEN 'field_count'
         WHEN NOT (regexp_full_match(p[3], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+')
                   AND regexp_full_match(p[5], '[0-9]+') AND regexp_full_match(p[6], '[0-9]+')
                   AND regexp_full_match(p[7], '[0-9]+'))
           OR try_cast(p[3] AS BIGINT) IS NULL OR try_cast(p[4] AS BIGINT) IS NULL
           OR try_cast(p[5] AS BIGINT) IS NULL OR try_cast(p[6] AS BIGINT) IS NULL
           OR try_cast(p[7] AS BIGINT) IS NULL THEN 'bad_number' END AS reason
  FROM p
),
videos AS (
  SELECT p[1] AS title, p[2] AS site, CAST(p[3] AS BIGINT) AS plays, CAST(p[4] AS BIGINT) AS favourites,
         CAST(p[5] AS BIGINT) AS comments, CAST(p[6] AS BIGINT) AS dislikes, CAST(p[7] AS BIGINT) AS likes
  FROM checked WHERE reason IS NULL
)
"""

VIDEO_ENGAGEMENT_BY_SITE_SQL = "WITH " + VALID_VIDEOS_CTE + """
SELECT title, site,
       CASE site WHEN '1' THEN 'youku' WHEN '2' THEN 'souhu' WHEN '3' THEN 'tudou'
                 WHEN '4' THEN 'aiqiyi' ELSE 'xunlei' END AS site_label,
       sum(plays)::BIGINT AS plays, sum(favourites)::BIGINT AS favourites, sum(comments)::BIGINT AS comments,
       sum(dislikes)::BIGINT AS dislikes, sum(likes)::BIGINT AS likes
FROM videos GROUP BY title, site
"""

VIDEO_LOG_REJECTS_SQL = "WITH " + VALID_VIDEOS_CTE + "SELECT path, line, reason FROM checked WHERE reason IS NOT NULL"

TITLE_PLAY_TOTALS_SQL = "WITH " + VALID_VIDEOS_CTE + "SELECT title, sum(plays)::BIGINT AS plays FROM videos GROUP BY title"

TOTAL_PLAYS_SQL = "WITH " + VALID_VIDEOS_CTE + "SELECT sum(plays)::BIGINT AS plays FROM videos"

PLAY_SHARE_SQL = "WITH " + VALID_VIDEOS_CTE + """
, sums AS (SELECT title, site, sum(plays)::BIGINT AS plays FROM videos GROUP BY title, site)
SELECT title, site, plays,
       CASE WHEN (SELECT sum(plays) FROM sums) = 0 THEN 0.0
            ELSE plays / (SELECT sum(plays) FROM sums)::DOUBLE END AS share
FROM sums
"""

TRAFFIC_CTE = r"""
p AS (SELECT path, line, string_split(line, chr(9)) AS p FROM phone_flows),
t AS (
  SELECT path, line, p[2] AS phone,
    CASE WHEN regexp_full_match(trim(p[len(p) - 1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(p[len(p) - 1]) AS DOUBLE) END AS down,
    CASE WHEN regexp_full_match(trim(p[len(p)]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(p[len(p)]) AS DOUBLE) END AS up
  FROM p WHERE len(p) >= 4
)
"""

PHONE_TRAFFIC_TOTALS_SQL = "WITH " + TRAFFIC_CTE + """
SELECT phone, sum(down) AS down, sum(up) AS up FROM t
WHERE down IS NOT NULL AND up IS NOT NULL GROUP BY phone
"""

PAIR_MAX_BYTES_SQL = "WITH " + TRAFFIC_CTE + """
SELECT path, line, down, up, greatest(coalesce(down, 0.0), coalesce(up, 0.0)) AS max_bytes FROM t
"""

PAIR_MIN_BYTES_SQL = "WITH " + TRAFFIC_CTE + """
SELECT path, line, down, up, least(coalesce(down, 0.0), coalesce(up, 0.0)) AS min_bytes FROM t
"""
