"""DuckDB SQL stating what the wide-column profile jobs return."""

CURRENT_CELLS_CTE = """
current_cells AS (
  SELECT row_key, family, qualifier, version, cell_value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, cell_value DESC) AS rn
    FROM profile_cells) WHERE rn = 1
)
"""

PUT_CELLS_SQL = """
WITH new_cells AS (
  SELECT row_key, f.family, f.qualifier, version, coalesce(f.v, '') AS cell_value FROM (
    SELECT row_key, version, unnest([
      {'family': 'info', 'qualifier': 'name', 'v': name},
      {'family': 'info', 'qualifier': 'age', 'v': CAST(age AS VARCHAR)},
      {'family': 'info', 'qualifier': 'gender', 'v': gender},
      {'family': 'info', 'qualifier': 'phone', 'v': phone},
      {'family': 'address', 'qualifier': 'city', 'v': city},
      {'family': 'address', 'qualifier': 'street', 'v': street},
      {'family': 'address', 'qualifier': 'zip', 'v': zip}]) AS f
    FROM profile_updates)
), tagged AS (
  SELECT row_key, family, qualifier, version, cell_value, 0 AS is_new FROM profile_cells
  UNION ALL SELECT row_key, family, qualifier, version, cell_value, 1 FROM new_cells
)
SELECT row_key, family, qualifier, version, cell_value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, is_new DESC, cell_value DESC) AS rn
  FROM tagged) WHERE rn = 1
"""

GET_ROWS_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT * FROM current_cells WHERE row_key IN (SELECT row_key FROM profile_updates)
"""

SCAN_COLUMN_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT row_key, version, cell_value FROM current_cells WHERE family = 'address' AND qualifier = 'city'
"""

DELETE_CELLS_SQL = """
WITH top AS (
  SELECT row_key, max(version) AS v FROM profile_cells
  WHERE family = 'info' AND qualifier = 'age' GROUP BY row_key
)
SELECT c.row_key, c.family, c.qualifier, c.version, c.cell_value FROM profile_cells c
WHERE NOT (c.family = 'info' AND c.qualifier = 'age'
           AND c.version = (SELECT v FROM top WHERE top.row_key = c.row_key))
"""

CURRENT_PROFILES_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT row_key,
  max(CASE WHEN family = 'info' AND qualifier = 'name' THEN cell_value END) AS name,
  max(CASE WHEN family = 'info' AND qualifier = 'age' THEN cell_value END) AS age,
  max(CASE WHEN family = 'info' AND qualifier = 'gender' THEN cell_value END) AS gender,
  max(CASE WHEN family = 'info' AND qualifier = 'phone' THEN cell_value END) AS phone,
  max(CASE WHEN family = 'address' AND qualifier = 'city' THEN cell_value END) AS city,
  max(CASE WHEN family = 'address' AND qualifier = 'street' THEN cell_value END) AS street,
  max(CASE WHEN family = 'address' AND qualifier = 'zip' THEN cell_value END) AS zip
FROM current_cells GROUP BY row_key
"""

WORD_COUNT_TO_CELLS_SQL = """
WITH words AS (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')) AS word
  FROM text_files WHERE starts_with(path, '/corpus/')
)
SELECT word AS row_key, 'content' AS family, 'count' AS qualifier, CAST(count(*) AS VARCHAR) AS cell_value
FROM words GROUP BY word
"""
