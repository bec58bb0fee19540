"""DuckDB SQL stating what the streaming jobs over valid text return."""

from quarry.plans.documents_sql import SPACE_WORDS

STREAM_BATCH_WORD_COUNT_SQL = f"""
WITH w AS (
  SELECT time_bucket(INTERVAL 5 SECOND, modified_at) AS batch_start, unnest({SPACE_WORDS}) AS word
  FROM text_files WHERE starts_with(path, '/corpus/')
)
SELECT batch_start, word, count(*) AS cnt FROM w GROUP BY batch_start, word
"""

STREAM_FILE_WORD_COUNT_SQL = f"""
WITH files AS (
  SELECT path, dense_rank() OVER (ORDER BY modified_at, path) - 1 AS batch_id
  FROM (SELECT DISTINCT path, modified_at FROM text_files WHERE starts_with(path, '/corpus/'))
), w AS (
  SELECT f.batch_id, unnest({SPACE_WORDS}) AS word
  FROM text_files t JOIN files f ON t.path = f.path
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, word, count(*) AS cnt FROM w GROUP BY batch_id, word
"""

STREAM_RUNNING_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({SPACE_WORDS}) AS word FROM text_files WHERE starts_with(path, '/corpus/'))
SELECT word, count(*) AS cnt FROM w GROUP BY word
"""
