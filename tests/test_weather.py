import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import weather
from quarry.session import job_output
from quarry.sources.records import weather_fields
from tests.conftest import rows, sort_rows, write_tables

WEATHER_SCHEMA = "reading_id bigint, station_id string, feed string, line string, received_at timestamp_ntz"
T0 = dt.datetime(2020, 1, 1)


def test_line_validation(spark):
    # made-up feed lines; most are deliberately malformed
    lines = [
        ("tsv", "1987-03-02 14:05:11\t-3c", (dt.datetime(1987, 3, 2, 14, 5, 11), -3)),
        ("tsv", "  1987-03-02 14:05:11\t12c  ", (dt.datetime(1987, 3, 2, 14, 5, 11), 12)),
        ("tsv", "1987-02-30 14:05:11\t1c", None),      # impossible date
        ("tsv", "1987-13-02 14:05:11\t1c", None),      # month 13
        ("tsv", "1987-03-02 14:05:11\t1C", None),      # upper-case c
        ("tsv", "1987-03-02 14:05:11\t1", None),       # missing c
        ("tsv", "1987-03-02 14:05:11 1c", None),       # space instead of tab
        ("tsv", "1987-03-02 14:05:11\t+1c", None),     # plus sign
        ("tsv", "1987-03-02 14:05:11\tNAc", None),
        ("tsv", "1987-03-02 14:05:11\t1c\textra", None),
        ("tsv", "", None),
        ("fixed", "2019012839", (dt.datetime(2019, 1, 28), 39)),
        ("fixed", "20200101-5", (dt.datetime(2020, 1, 1), -5)),
        ("fixed", "20190230 5", None),
        ("fixed", "2019023012", None),                 # Feb 30
        ("fixed", "1987-03-02 14:05:11\t1c", None),    # wrong feed
    ]
    df = spark.createDataFrame([(i, f, l) for i, (f, l, _) in enumerate(lines)], "i int, feed string, line string")
    got = {r.i: (r.obs_time, r.reading) if r.valid else None
           for r in weather_fields(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(lines)}


def _tables(spark, tmp_path, weather_rows, station_rows):
    return write_tables(spark, str(tmp_path), weather_log=(weather_rows, WEATHER_SCHEMA),
                        stations=(station_rows, "station_id string, name string, updated_at timestamp_ntz"))


def test_yearly_max_is_true_maximum(spark, tmp_path):
    d = _tables(spark, tmp_path, [
        (1, "s", "fixed", "2019012839", T0), (2, "s", "fixed", "2019060112", T0),
        (3, "s", "fixed", "20200101-5", T0), (4, "s", "fixed", "20200102-7", T0),
    ], [("s", "x", T0)])
    assert rows(weather.yearly_max_reading(spark, d)) == [(2019, 39), (2020, -5)]


def test_monthly_top_two_same_day_and_copies(spark, tmp_path):
    d = _tables(spark, tmp_path, [
        (1, "s", "tsv", "1949-10-01 10:00:00\t34c", T0),
        (2, "s", "tsv", "1949-10-01 11:00:00\t38c", T0),
        (2, "s", "tsv", "1949-10-01 11:00:00\t38c", T0),   # repeated delivery
        (3, "s", "tsv", "1949-10-02 11:00:00\t33c", T0),
        (4, "s", "tsv", "1949-11-02 11:00:00\t1c", T0),
        (5, "s", "fixed", "1949110299", T0),               # other feed
    ], [("s", "x", T0)])
    got = rows(weather.monthly_top_readings(spark, d))
    assert got == sorted([(1949, 10, 1, 38, 1), (1949, 10, 1, 34, 2), (1949, 11, 2, 1, 1)])


def test_counts_sorting_and_year_folders(spark, tmp_path):
    d = _tables(spark, tmp_path, [
        (1, "a", "fixed", "2019012839", T0), (1, "a", "fixed", "2019012839", T0),
        (2, None, "fixed", "2019012840", T0), (3, "a", "tsv", "bad", T0),
        (4, "b", "fixed", "2018012839", T0),
    ], [("a", "x", T0)])
    assert rows(weather.station_reading_counts(spark, d)) == sort_rows([("a", 1), (None, 1), ("b", 1)])
    assert rows(weather.sorted_readings(spark, d), "pos", "reading_id", "reading") == [
        (1, 2, 40), (2, 1, 39), (3, 4, 39)]
    assert rows(weather.readings_by_year_folders(spark, d)) == sort_rows([
        (1, "a", 2019, 39), (2, None, 2019, 40), (4, "b", 2018, 39)])
    out = job_output(spark, "readings_by_year_folders", d)
    assert sorted(p.name for p in __import__("pathlib").Path(out).iterdir() if p.name.startswith("yr=")) == [
        "yr=2018", "yr=2019"]


def test_current_stations_upsert_keeps_newer(spark, tmp_path, fresh_output):
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)
    table = fresh_output + "/current"
    first = spark.createDataFrame([("a", "A2", t2), ("b", "B1", t1)], "station_id string, name string, updated_at timestamp_ntz")
    weather.upsert_current(spark, first, table)
    second = spark.createDataFrame([("a", "A1", t1), ("b", "B2", t2), ("c", "C", t1)],
                                   "station_id string, name string, updated_at timestamp_ntz")
    got = rows(weather.upsert_current(spark, second, table), "station_id", "name")
    assert got == [("a", "A2"), ("b", "B2"), ("c", "C")]


def _made_up_join_sides(spark):
    dim = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "C")], "k string, name string")
    fact = spark.createDataFrame([("1", "x"), ("1", "y"), ("3", "z"), (None, "n")], "k string, v string")
    return fact, dim


def test_layout_operators_keep_rows(spark, small_dir):
    base = rows(weather.coalesce_partitions(spark, small_dir))
    df = weather.coalesce_partitions(spark, small_dir, 2)
    assert df.rdd.getNumPartitions() <= 2 and rows(df) == base
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    rb = weather.rebalance_partitions(spark, small_dir, 7)
    sizes = rb.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 7 and rows(rb) == base
    avg = sum(r["count"] for r in sizes) / 7
    assert max(r["count"] for r in sizes) <= 2 * avg
    labelled = weather.with_partition_id(spark, small_dir)
    assert labelled.where("partition_id < 0").count() == 0


def test_station_month_grid_is_complete(spark, small_dir):
    grid = weather.station_month_grid(spark, small_dir)
    ids = spark.read.parquet(small_dir + "/stations.parquet").select("station_id").distinct().count()
    assert grid.count() == 12 * ids
    assert grid.select("mon").distinct().count() == 12


def test_approx_median_is_lower_median_for_small_stations(spark, tmp_path):
    vals = [5, 1, 4, 2, 3, 6]
    d = _tables(spark, tmp_path, [(i, "s", "fixed", f"20190101{v}", T0) for i, v in enumerate(vals)]
                + [(99, "s", "fixed", "201901011", T0)] * 2, [("s", "x", T0)])
    got = rows(weather.approx_station_median_reading(spark, d))
    n = len(vals) + 1
    ordered = sorted(vals + [1])
    assert got == [("s", n, ordered[(n + 1) // 2 - 1])]


def test_clean_readings_and_quarantine_replace_output(spark, tmp_path):
    d = _tables(spark, tmp_path, [
        (1, "a", "fixed", "2019012839", T0), (1, "a", "fixed", "2019012839", T0),
        (2, None, "tsv", "2019-01-28 10:00:00\t-2c", T0), (3, "a", "tsv", "bad", T0), (3, "a", "tsv", "bad", T0),
    ], [("a", "x", T0)])
    for _ in range(2):       # a rerun replaces its output
        got = rows(weather.clean_weather_readings(spark, d), "reading_id", "station_id", "obs_date", "reading")
    assert got == [(1, "a", dt.date(2019, 1, 28), 39), (2, None, dt.date(2019, 1, 28), -2)]
    folder = job_output(spark, "clean_weather_readings", d)
    assert rows(weather.quarantine_table(spark, folder), "reading_id", "line") == [(3, "bad")]


def test_observation_times_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("tsv", "2019-03-10 02:30:00\t1c"), ("fixed", "201903101")], "feed string, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [str(r[0]) for r in weather_fields(df).select(F.col("obs_time").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2019-03-10 02:30:00", "2019-03-10 00:00:00"]


def test_late_reading_report(spark, tmp_path):
    def at(day, second=0):
        return dt.datetime(2020, 1, day, 0, 0, second, 900_000)
    d = _tables(spark, tmp_path, [
        (1, "s", "tsv", "2020-01-01 00:00:00\t1c", at(2)), (1, "s", "tsv", "2020-01-01 00:00:00\t1c", at(2)),
        (2, "s", "tsv", "2020-01-01 00:00:00\t1c", at(3, 5)), (3, "s", "fixed", "202001011", at(3, 7)),
        (4, "s", "fixed", "202001011", at(2)), (5, "s", "tsv", "bad", at(9)), (6, None, "tsv", "2020-01-01 00:00:00\t1c", at(9)),
        (7, "t", "tsv", "2020-01-01 00:00:00\t1c", dt.datetime(2020, 1, 2))], [])
    day = 86_400
    assert rows(weather.late_reading_report(spark, d)) == [(None, 1, 8 * day, 8 * day, 8 * day), ("s", 3, day + 7, 2 * day + 5, 2 * day + 5)]


def test_station_name_history(spark, tmp_path):
    t = [dt.datetime(2020, 1, i + 1) for i in range(6)]
    d = _tables(spark, tmp_path, [], [("s", "a", t[0]), ("s", "a", t[1]), ("s", "b", t[2]), ("s", "a ", t[2]), ("s", None, t[3]),
                                      ("s", "b", t[4]), ("s", None, t[4]), ("u", None, t[5]), ("u", None, t[5])])
    assert rows(weather.station_name_history(spark, d)) == sort_rows([
        ("s", "a", t[0], t[2]), ("s", "b", t[2], t[3]), ("s", None, t[3], t[4]), ("s", "b", t[4], None), ("u", None, t[5], None)])


def test_bucketed_readings_stay_in_place_when_joined(spark, tmp_path, fresh_output):
    day = dt.datetime(2020, 1, 1)
    lines = [(i, f"s{i % 7}" if i % 5 else "hot", "fixed", f"20200102{i}", day) for i in range(200)] + [(3, "s3", "fixed", "202001023", day)]
    lines += [(300, None, "fixed", "202001025", day), (301, "s1", "fixed", "bad", day)]
    d = _tables(spark, tmp_path, lines, [])
    expected = sort_rows([(i, f"s{i % 7}" if i % 5 else "hot", dt.datetime(2020, 1, 2), i) for i in range(200)] + [(300, None, dt.datetime(2020, 1, 2), 5)])
    for _ in range(2):  # the second run replaces the table
        table = weather.weather_by_station_partitions(spark, d, buckets=5)
        assert rows(table) == expected
    bucket = F.pmod(F.hash("station_id"), F.lit(5))
    in_name = F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c", 1).cast("int")
    assert table.select(bucket.alias("b"), in_name.alias("f")).where("b <> f").count() == 0
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = spark.createDataFrame([("hot", "H"), ("s1", "S")], "station_id string, name string")
        joined = table.join(names, "station_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan  # only the names move
        assert joined.count() == sum(r[1] in ("hot", "s1") for r in expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_current_stations_are_those_of_the_history(spark, tmp_path, fresh_output):
    at = dt.datetime(2020, 1, 1)
    weather.current_stations(spark, _tables(spark, tmp_path, [], [("a", "A", at), ("b", "B", at)]))
    assert rows(weather.current_stations(spark, _tables(spark, tmp_path, [], [("a", "A2", at + dt.timedelta(1))]))) == [("a", "A2", at + dt.timedelta(1))]


def test_monthly_anomalies_weigh_every_reading_alike(spark, tmp_path):
    at = dt.datetime(2021, 1, 1)
    lines = [("s", "202001011"), ("s", "202001313"), ("s", "2021010111"), ("s", "202002019"), ("t", "202001015"), (None, "202001015"), ("s", "bad")]
    log = [(i, s, "fixed", line, at) for i, (s, line) in enumerate(lines)]
    assert rows(weather.station_monthly_anomalies(spark, _tables(spark, tmp_path, log + log[:1], []))) == [
        ("s", 2020, 1, 2.0, 5.0, -3.0), ("s", 2020, 2, 9.0, 9.0, 0.0), ("s", 2021, 1, 11.0, 5.0, 6.0), ("t", 2020, 1, 5.0, 5.0, 0.0)]


def test_warming_trend_matches_least_squares(spark, tmp_path):
    rng = np.random.default_rng(1)
    log = []
    for station in ("a", "b", "few", "one"):
        for _ in range({"few": 4, "one": 1}.get(station, 300)):
            t = dt.datetime(1950, 1, 1) + dt.timedelta(seconds=int(rng.integers(70 * 31_000_000)))
            log.append((len(log), station, "tsv", f"{t:%Y-%m-%d %H:%M:%S}\t{int(t.month * 3 + (t.year - 1980) / 7 + rng.normal(0, 4))}c", t))
    found = {r[0]: r[1:] for r in rows(weather.station_warming_trend(spark, _tables(spark, tmp_path, log + log[:9], [])))}
    assert found["one"] == (1, None, None) and len(found) == 4 and found["few"][2] is None
    for station in ("a", "b"):
        mine = [(r[4], int(r[3].split("\t")[1][:-1])) for r in log if r[1] == station]
        x = np.array([[t.month == m for m in range(1, 13)] + [(t - dt.datetime(1985, 1, 1)) / dt.timedelta(days=3652.5)] for t, _ in mine], dtype=float)
        y = np.array([v for _, v in mine], dtype=float)
        beta, rest, *_ = np.linalg.lstsq(x, y)
        error = np.sqrt(rest[0] / (len(y) - 13) * np.linalg.inv(x.T @ x)[-1, -1])
        assert np.allclose(found[station], (300, beta[-1], error), atol=1e-9)
