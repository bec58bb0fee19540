from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.plans import profiles
from tests.conftest import rows, write_tables

CELLS = "row_key string, family string, qualifier string, version bigint, cell_value string"


def test_put_delete_get_fixture(spark):
    empty = spark.createDataFrame([], CELLS)
    row = spark.createDataFrame([("master", "n", 20, "m", "bj", "cy")],
                                "row_key string, name string, age long, gender string, city string, street string")
    new = C.rows_to_cells(row.withColumn("version", F.lit(1)), "row_key",
                          {"name": ("info", "name"), "age": ("info", "age"), "gender": ("info", "gender"),
                           "city": ("address", "city"), "street": ("address", "street")}, "version")
    new = new.unionByName(spark.createDataFrame([("master", "info", "phone", 1, "")], CELLS))
    table = C.put_cells(empty, new)
    assert table.count() == 6
    targets = spark.createDataFrame([("master", "info", "age")], "row_key string, family string, qualifier string")
    after = C.delete_newest(table, targets)
    assert after.count() == 5
    got = C.get_rows(after, spark.createDataFrame([("master",), ("nobody",)], "row_key string"))
    assert sorted(r.qualifier for r in got.collect()) == ["city", "gender", "name", "phone", "street"]


def test_versions_ties_and_older_version_shows_through(spark):
    cells = spark.createDataFrame([
        ("r", "info", "age", 1, "10"), ("r", "info", "age", 2, "20"), ("r", "info", "age", 2, "20"),
        ("r", "info", "name", 5, "a"), ("r", "info", "name", 5, "b"), ("s", "info", "age", 3, "")], CELLS)
    assert rows(C.current_cells(cells), "row_key", "qualifier", "cell_value") == [
        ("r", "age", "20"), ("r", "name", "b"), ("s", "age", "")]
    targets = cells.select("row_key").distinct().select("row_key", F.lit("info").alias("family"),
                                                        F.lit("age").alias("qualifier"))
    kept = C.delete_newest(cells, targets)
    assert rows(kept, "row_key", "qualifier", "version") == [("r", "age", 1), ("r", "name", 5), ("r", "name", 5)]
    new = spark.createDataFrame([("r", "info", "age", 2, "0"), ("r", "info", "name", 4, "z")], CELLS)
    merged = C.put_cells(cells, new)
    assert rows(merged, "row_key", "qualifier", "version", "cell_value") == [
        ("r", "age", 2, "0"), ("r", "name", 5, "b"), ("s", "age", 3, "")]
    two = C.put_cells(cells.where("qualifier = 'age' and row_key = 'r'"), spark.createDataFrame([], CELLS), 2)
    assert rows(two, "version", "cell_value") == [(1, "10"), (2, "20")]


def test_profile_jobs_on_odd_tables(spark, odd_dir):
    import pyarrow.parquet as pq

    cells = pq.read_table(odd_dir + "/profile_cells.parquet").to_pylist()
    best = {}
    for c in cells:
        k = (c["row_key"], c["family"], c["qualifier"])
        v = (c["version"], c["cell_value"])
        best[k] = max(best.get(k, v), v)
    city = sorted((k[0], v[0], v[1]) for k, v in best.items() if k[1:] == ("address", "city"))
    assert rows(profiles.scan_column(spark, odd_dir)) == city
    keys = {r["row_key"] for r in pq.read_table(odd_dir + "/profile_updates.parquet").to_pylist()}
    want = sorted((k[0], k[1], k[2], v[0], v[1]) for k, v in best.items() if k[0] in keys)
    assert rows(profiles.get_rows(spark, odd_dir)) == want
    wide = {r.row_key: r for r in profiles.current_profiles(spark, odd_dir).collect()}
    assert set(wide) == {c["row_key"] for c in cells}
    for (rk, fam, q), (_, val) in best.items():
        col = {"name": "name", "age": "age", "gender": "gender", "phone": "phone", "city": "city",
               "street": "street", "zip": "zip"}.get(q)
        if col and profiles.PROFILE_LAYOUT[col] == (fam, q):
            assert wide[rk][col] == val


def test_word_count_cells(spark, tmp_path):
    import datetime as dt
    d = write_tables(spark, str(tmp_path), text_files=(
        [("/corpus/a", 1, "a  b\ta", dt.datetime(2024, 1, 1)), ("/corpus/a", 2, "", dt.datetime(2024, 1, 1)),
         ("/tags/b", 1, "a", dt.datetime(2024, 1, 1))],
        "path string, line_no bigint, line string, modified_at timestamp_ntz"))
    assert rows(profiles.word_count_to_cells(spark, d)) == [("a", "content", "count", "2"),
                                                           ("b", "content", "count", "1")]


def test_deleting_from_a_column_equals_deleting_its_cells(spark):
    rows_in = [("r", "info", "age", 1, "x"), ("r", "info", "age", 2, "y"), ("r", "info", "age", 2, "z"), ("q", "info", "age", 5, "y"),
               ("r", "info", "name", 9, "n")]
    cells = spark.createDataFrame(rows_in, "row_key string, family string, qualifier string, version long, cell_value string")
    assert rows(C.delete_newest_of_column(cells, "info", "age")) == [("r", "info", "age", 1, "x"), ("r", "info", "name", 9, "n")]


def test_change_feed_leads_from_the_old_to_the_merged_table(spark, odd_dir, fresh_output):
    values = lambda df: {r[:3]: r[4] for r in rows(df.select(*C.CELL_COLUMNS))}
    before = values(C.current_cells(profiles._cells(spark, odd_dir)))
    after = values(profiles.put_cells(spark, odd_dir))
    feed = rows(profiles.profile_change_feed(spark, odd_dir))
    assert {r[:3]: r[4] for r in feed} == {k: v for k, v in after.items() if before.get(k) != v} and feed
    assert all(before.get(r[:3]) == r[3] for r in feed)
