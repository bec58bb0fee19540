"""DuckDB SQL stating what the weather jobs return.

Each constant is a full query over the input tables registered as views under
their own names; the tests compare the Spark jobs with them.
"""

# Valid readings: the line, stripped of surrounding white space, matches its
# feed's layout and the date (and time) exists; copies of a reading_id collapse.
VALID_READINGS_CTE = r"""
parsed AS (
  SELECT reading_id, station_id, feed, received_at,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS s
  FROM weather_log
),
typed AS (
  SELECT reading_id, station_id, feed, received_at,
    CASE
      WHEN feed = 'tsv' AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\t-?[0-9]+c')
        THEN try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S')
      WHEN feed = 'fixed' AND regexp_full_match(s, '[0-9]{8}-?[0-9]+')
        THEN try_strptime(substr(s, 1, 8), '%Y%m%d')
    END AS obs_time,
    CASE
      WHEN feed = 'tsv' AND regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\t-?[0-9]+c')
        THEN try_cast(regexp_extract(s, '\t(-?[0-9]+)c$', 1) AS BIGINT)
      WHEN feed = 'fixed' AND regexp_full_match(s, '[0-9]{8}-?[0-9]+')
        THEN try_cast(substr(s, 9) AS BIGINT)
    END AS reading
  FROM parsed
),
valid AS (
  SELECT * FROM typed WHERE obs_time IS NOT NULL AND reading IS NOT NULL
),
invalid AS (
  SELECT DISTINCT w.reading_id, w.station_id, w.feed, w.line, w.received_at
  FROM weather_log w JOIN typed t ON w.reading_id = t.reading_id
  WHERE t.obs_time IS NULL OR t.reading IS NULL
),
readings AS (
  SELECT DISTINCT reading_id, station_id, feed, obs_time, reading, received_at FROM valid
)
"""

CLEAN_WEATHER_READINGS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT reading_id, station_id, feed, CAST(obs_time AS TIMESTAMP) AS obs_time,
       CAST(obs_time AS DATE) AS obs_date, reading, received_at
FROM readings
"""

YEARLY_MAX_READING_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT CAST(year(obs_time) AS INTEGER) AS yr, max(reading) AS max_reading FROM valid GROUP BY 1
"""

STATION_READING_COUNTS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT station_id, count(*) AS cnt FROM readings GROUP BY station_id
"""

MONTHLY_TOP_READINGS_SQL = "WITH " + VALID_READINGS_CTE + """
, ranked AS (
  SELECT CAST(year(obs_time) AS INTEGER) AS yr, CAST(month(obs_time) AS INTEGER) AS mon,
         CAST(day(obs_time) AS INTEGER) AS dom, reading,
         row_number() OVER (PARTITION BY year(obs_time), month(obs_time)
                            ORDER BY reading DESC, obs_time, reading_id) AS rnk
  FROM readings WHERE feed = 'tsv'
)
SELECT yr, mon, dom, reading, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 2
"""

SORTED_READINGS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT reading_id, reading, row_number() OVER (ORDER BY reading DESC, reading_id) AS pos FROM readings
"""

READINGS_BY_YEAR_FOLDERS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT reading_id, station_id, CAST(year(obs_time) AS INTEGER) AS yr, reading FROM readings
"""

CURRENT_STATION_CTE = """
current_station AS (
  SELECT station_id, name, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id
                                 ORDER BY updated_at DESC, name DESC NULLS LAST) AS rn
    FROM stations WHERE station_id IS NOT NULL) WHERE rn = 1
)
"""

CURRENT_STATIONS_SQL = "WITH " + CURRENT_STATION_CTE + "SELECT station_id, name, updated_at FROM current_station"

STATION_YEARLY_MAX_SQL = "WITH " + VALID_READINGS_CTE + "," + CURRENT_STATION_CTE + """
SELECT v.station_id, CAST(year(v.obs_time) AS INTEGER) AS yr, c.name, max(v.reading) AS max_reading
FROM valid v LEFT JOIN current_station c ON v.station_id = c.station_id
WHERE v.station_id IS NOT NULL
GROUP BY v.station_id, year(v.obs_time), c.name
"""

STATION_MONTH_GRID_SQL = """
SELECT s.station_id, CAST(m.mon AS INTEGER) AS mon
FROM (SELECT DISTINCT station_id FROM stations) s, (SELECT range AS mon FROM range(1, 13)) m
"""

STATION_LOOKUP_JOIN_SQL = "WITH " + CURRENT_STATION_CTE + """
SELECT w.reading_id, w.station_id, w.line, c.name
FROM weather_log w JOIN current_station c ON w.station_id = c.station_id
"""

STATION_READING_JOIN_SQL = """
SELECT w.reading_id, w.station_id, w.line, s.name, s.updated_at
FROM weather_log w JOIN stations s ON w.station_id = s.station_id
"""

STATION_COGROUP_SQL = """
WITH ids AS (
  SELECT station_id FROM stations WHERE station_id IS NOT NULL
  UNION SELECT station_id FROM weather_log WHERE station_id IS NOT NULL
)
SELECT ids.station_id,
       coalesce((SELECT list(name ORDER BY name) FROM stations s WHERE s.station_id = ids.station_id AND name IS NOT NULL), []) AS names,
       coalesce((SELECT list(reading_id ORDER BY reading_id) FROM weather_log w WHERE w.station_id = ids.station_id), []) AS reading_ids
FROM ids
"""

WEATHER_LOG_ROWS_SQL = "SELECT reading_id, station_id, feed, line, received_at FROM weather_log"

WEATHER_QUARANTINE_LINES_SQL = "WITH " + VALID_READINGS_CTE + "SELECT * FROM invalid"

WEATHER_BY_STATION_PARTITIONS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT reading_id, station_id, CAST(obs_time AS TIMESTAMP) AS obs_time, reading FROM readings
"""

STATION_MONTHLY_ANOMALIES_SQL = "WITH " + VALID_READINGS_CTE + """
, months AS (
  SELECT station_id, CAST(year(obs_time) AS INTEGER) AS yr, CAST(month(obs_time) AS INTEGER) AS mon, sum(reading) AS total, count(*) AS n
  FROM readings WHERE station_id IS NOT NULL GROUP BY ALL
), means AS (
  SELECT station_id, yr, mon, CAST(total AS DOUBLE) / n AS mean_reading,
         CAST(sum(total) OVER w AS DOUBLE) / sum(n) OVER w AS normal_reading
  FROM months WINDOW w AS (PARTITION BY station_id, mon)
)
SELECT *, mean_reading - normal_reading AS anomaly FROM means
"""

LATE_READING_REPORT_SQL = "WITH " + VALID_READINGS_CTE + """
, delays AS (
  SELECT station_id, epoch_us(received_at) - epoch_us(obs_time + CASE feed WHEN 'fixed' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END) AS us FROM readings
), late AS (
  SELECT station_id, us // 1000000 AS delay FROM delays WHERE us > 86400000000
)
SELECT station_id, count(*) AS late_readings, quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.9) AS p90_delay, max(delay) AS max_delay
FROM late GROUP BY station_id
"""
