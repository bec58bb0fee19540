"""DuckDB SQL stating what the action and recommender jobs return."""

ACTIONS_CTE = """
p AS (SELECT string_split(line, chr(9)) AS p FROM user_actions),
acts AS (SELECT p[1] AS item, p[2] AS user_id, p[3] AS action FROM p WHERE len(p) = 3),
weighted AS (
  SELECT item, user_id, CASE action WHEN 'click' THEN 1 WHEN 'cart' THEN 2 WHEN 'buy' THEN 3 END AS weight
  FROM acts WHERE action IN ('click', 'cart', 'buy')
),
scores AS (SELECT user_id, item, sum(weight)::BIGINT AS score FROM weighted GROUP BY user_id, item),
cooc AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS cnt
  FROM scores a JOIN scores b ON a.user_id = b.user_id GROUP BY a.item, b.item
),
partials AS (
  SELECT s.user_id, c.item_b AS item, s.item AS via_item, (c.cnt * s.score)::BIGINT AS partial
  FROM scores s JOIN cooc c ON c.item_a = s.item
),
recs AS (SELECT user_id, item, sum(partial)::BIGINT AS score FROM partials GROUP BY user_id, item),
top AS (
  SELECT user_id, item, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item) AS rnk
  FROM recs WHERE score > 0
)
"""

DISTINCT_ACTIONS_SQL = "WITH " + ACTIONS_CTE + "SELECT DISTINCT item, user_id, action FROM acts"

USER_ITEM_LISTS_SQL = "WITH " + ACTIONS_CTE + "SELECT user_id, list(item ORDER BY item) AS items FROM weighted GROUP BY user_id"

ACTIVE_IN_BOTH_SQL = "WITH " + ACTIONS_CTE + """
, access AS (
  SELECT string_split(decode(msg_value), ',') AS f FROM topic_messages
  WHERE topic = 'access' AND msg_value IS NOT NULL
)
SELECT DISTINCT user_id FROM weighted
WHERE user_id IN (SELECT f[2] FROM access WHERE len(f) >= 2)
"""

USER_ITEM_SCORES_SQL = "WITH " + ACTIONS_CTE + "SELECT user_id, item, score FROM scores"

ITEM_COOCCURRENCE_SQL = "WITH " + ACTIONS_CTE + "SELECT item_a, item_b, cnt FROM cooc"

PARTIAL_SCORES_SQL = "WITH " + ACTIONS_CTE + "SELECT user_id, item, via_item, partial FROM partials"

RECOMMENDATION_SCORES_SQL = "WITH " + ACTIONS_CTE + "SELECT user_id, item, score FROM recs WHERE score > 0"

TOP_RECOMMENDATIONS_SQL = "WITH " + ACTIONS_CTE + """
SELECT user_id, item, score, CAST(rnk AS INTEGER) AS rnk FROM top WHERE rnk <= 10
"""
