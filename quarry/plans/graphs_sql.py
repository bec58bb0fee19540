"""DuckDB SQL stating what the graph jobs return."""

LINK_EDGES_SQL = """
WITH p AS (SELECT string_split(line, chr(9)) AS p FROM page_links),
t AS (SELECT p[1] AS src, list_filter(p[2:], lambda x: x <> '') AS ts FROM p)
SELECT src, unnest(CASE WHEN len(ts) = 0 THEN [NULL]::VARCHAR[] ELSE ts END) AS dst FROM t
"""

FRIEND_EDGES_CTE = """
p AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS p FROM friend_lists),
raw AS (SELECT p[1] AS person, unnest(p[2:]) AS friend FROM p WHERE len(p) >= 2),
edges AS (SELECT DISTINCT person, friend FROM raw WHERE person <> friend),
linked AS (SELECT DISTINCT greatest(person, friend) AS a, least(person, friend) AS b FROM edges),
mutual AS (
  SELECT x.friend AS a, y.friend AS b, count(*) AS mutual
  FROM edges x JOIN edges y ON x.person = y.person AND x.friend > y.friend
  WHERE NOT EXISTS (SELECT 1 FROM linked l WHERE l.a = x.friend AND l.b = y.friend)
  GROUP BY x.friend, y.friend
)
"""

MUTUAL_FRIENDS_SQL = "WITH " + FRIEND_EDGES_CTE + "SELECT a, b, mutual FROM mutual"

RECOMMEND_FRIENDS_SQL = "WITH " + FRIEND_EDGES_CTE + """
, both_ways AS (
  SELECT a AS person, b AS candidate, mutual FROM mutual
  UNION ALL SELECT b AS person, a AS candidate, mutual FROM mutual
)
SELECT person, candidate, mutual,
       CAST(row_number() OVER (PARTITION BY person ORDER BY mutual DESC, candidate) AS INTEGER) AS rnk
FROM both_ways
"""
