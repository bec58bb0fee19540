"""DuckDB SQL stating what the text-file jobs return."""

# Words of a line cut at single spaces: trailing empty pieces dropped, leading
# and inner kept; an empty line is one empty word, a line of spaces none.
SPACE_WORDS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""

CORPUS_COUNTS_CTE = f"""
words AS (SELECT unnest({SPACE_WORDS}) AS word FROM text_files WHERE starts_with(path, '/corpus/')),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
"""

READ_LINES_SQL = """
SELECT path, line_no, line FROM text_files
WHERE starts_with(path, '/corpus/') OR starts_with(path, '/tags/')
"""

READ_TAGGED_SQL = """
SELECT split_part(path, '/', 2) AS tag, path, line_no, line FROM text_files
WHERE starts_with(path, '/grades/') OR starts_with(path, '/stars/')
"""

READ_JSON_STUDENTS_SQL = """
WITH docs AS (
  SELECT path, string_agg(line, chr(10) ORDER BY line_no) || chr(10) AS content
  FROM text_files WHERE starts_with(path, '/json/students/') GROUP BY path
), arr AS (
  SELECT path, unnest(from_json(content, '[{"name":"VARCHAR","source":"BIGINT"}]')) AS e FROM docs
)
SELECT path, e.name AS name, e.source AS source FROM arr
"""

HIGH_SCORER_AGES_SQL = """
WITH docs AS (
  SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM text_files WHERE starts_with(path, '/json/students/') GROUP BY path
), arr AS (
  SELECT unnest(from_json(content, '[{"name":"VARCHAR","source":"BIGINT"}]')) AS e FROM docs
), good AS (SELECT DISTINCT e.name AS name FROM arr WHERE e.source >= 80),
ages AS (
  SELECT from_json(line, '{"name":"VARCHAR","age":"BIGINT"}') AS o
  FROM text_files WHERE starts_with(path, '/json/ages/')
)
SELECT o.name AS name, o.age AS age FROM ages WHERE o.name IN (SELECT name FROM good)
"""

PACKED_FILES_SQL = """
SELECT path AS name, encode(string_agg(line, chr(10) ORDER BY line_no) || chr(10)) AS content
FROM text_files GROUP BY path
"""

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '^(.*/)', 1) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes, count(*) AS n_lines,
       max(modified_at) AS modified_at
FROM text_files GROUP BY path
"""

WORD_COUNT_SQL = "WITH " + CORPUS_COUNTS_CTE + "SELECT word, cnt FROM counts"

HEAVY_HITTER_WORDS_SQL = "WITH " + CORPUS_COUNTS_CTE + """
SELECT word, cnt FROM counts WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM counts)
"""

RANKED_WORD_COUNT_SQL = """
WITH toks AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ','), ',') END) AS word
  FROM text_files WHERE starts_with(path, '/tags/')
), counts AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word)
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM counts
"""

GRADE_SUMMARY_SQL = r"""
WITH p AS (
  SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS p
  FROM text_files WHERE starts_with(path, '/grades/')
), v AS (
  SELECT p[1] AS id, p[2] AS name,
         CAST(p[3] AS DOUBLE) + CAST(p[4] AS DOUBLE) + CAST(p[5] AS DOUBLE)
           + CAST(p[6] AS DOUBLE) + CAST(p[7] AS DOUBLE) AS total
  FROM p
  WHERE len(p) = 7
    AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(p[5], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[6], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(p[7], '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT id, name, max(total) AS total, max(total) / 5 AS average FROM v GROUP BY id, name
"""

POPULARITY_BY_GENDER_SQL = """
WITH p AS (
  SELECT list_filter(regexp_split_to_array(line, '[ \t]+'), lambda x: x <> '') AS p
  FROM text_files WHERE starts_with(path, '/stars/')
), v AS (
  SELECT p[1] AS name, p[2] AS gender, try_cast(p[3] AS BIGINT) AS score
  FROM p WHERE len(p) = 3 AND regexp_full_match(p[3], '-?[0-9]+')
)
SELECT gender, arg_max(name, (score, name)) AS top_name, sum(score)::BIGINT AS total
FROM v WHERE score IS NOT NULL GROUP BY gender
"""

EMAIL_PROVIDER_COUNTS_SQL = r"""
SELECT regexp_extract(line, '^[^@]*@([^.]*)\.', 1) AS provider, line AS address, count(*) AS cnt
FROM text_files
WHERE starts_with(path, '/mail/') AND regexp_matches(line, '^[^@]*@[^.]*\.')
  AND regexp_extract(line, '^[^@]*@([^.]*)\.', 1) <> ''
GROUP BY line
"""

SECONDARY_SORT_PAIRS_SQL = """
WITH p AS (SELECT string_split(line, ' ') AS p FROM text_files WHERE starts_with(path, '/pairs/')),
v AS (
  SELECT try_cast(p[1] AS BIGINT) AS num1, try_cast(p[2] AS BIGINT) AS num2 FROM p
  WHERE len(p) = 2 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
)
SELECT num1, num2, row_number() OVER (ORDER BY num1, num2) AS pos
FROM v WHERE num1 IS NOT NULL AND num2 IS NOT NULL
"""

GROUP_TOP_TWO_SQL = """
WITH p AS (SELECT string_split(line, ' ') AS p FROM text_files WHERE starts_with(path, '/scores/')),
v AS (
  SELECT p[1] AS grp, try_cast(p[2] AS BIGINT) AS score FROM p
  WHERE len(p) = 2 AND regexp_full_match(p[2], '-?[0-9]+')
), r AS (
  SELECT grp, score, row_number() OVER (PARTITION BY grp ORDER BY score DESC) AS rnk
  FROM v WHERE score IS NOT NULL
)
SELECT grp, score, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 2
"""

TOP_THREE_NUMBERS_SQL = """
WITH v AS (
  SELECT try_cast(line AS BIGINT) AS num FROM text_files
  WHERE starts_with(path, '/numbers/') AND regexp_full_match(line, '-?[0-9]+')
), r AS (SELECT num, row_number() OVER (ORDER BY num DESC) AS rnk FROM v WHERE num IS NOT NULL)
SELECT num, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 3
"""

TAKE_FIRST_NUMBERS_SQL = """
WITH r AS (
  SELECT path, line_no, line, row_number() OVER (ORDER BY path, line_no) AS pos
  FROM text_files WHERE starts_with(path, '/numbers/')
)
SELECT path, line_no, line, CAST(pos AS INTEGER) AS pos FROM r WHERE pos <= 3
"""

HIGH_SCORERS_SQL = """
WITH docs AS (
  SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM text_files WHERE starts_with(path, '/json/students/') GROUP BY path
), arr AS (SELECT unnest(from_json(content, '[{"name":"VARCHAR","source":"BIGINT"}]')) AS e FROM docs)
SELECT e.name AS name, e.source AS source FROM arr WHERE e.source >= 80
"""
