import datetime as dt
import os
import random

import pytest
from quarry.streaming.filters import blacklist_filter
from quarry.streaming.ingest import start_weather_ingest
from tests.conftest import rows, write_tables


def _land(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(l + "\n" for l in lines))
    os.utime(path, (mtime, mtime))


def test_blacklist_filter_fixture(spark):
    lines = spark.createDataFrame([("1,zs",), ("2,ww",), ("3,ls",), ("solo",)], "line string")
    bl = spark.createDataFrame([("zs",), ("ls",)], "user string")
    assert rows(blacklist_filter(lines, bl)) == [("2,ww",), ("solo",)]


def test_weather_ingest_dedupes_across_batches_and_restarts(spark, tmp_path):
    schema = "reading_id bigint, station_id string, feed string, line string, received_at timestamp_ntz"
    t = dt.datetime(1960, 1, 1)
    src = tmp_path / "src"
    src.mkdir()
    b1 = [(1, "s", "fixed", "1960010110", t), (2, "s", "fixed", "bad", t)]
    b2 = [(1, "s", "fixed", "1960010110", t), (3, "s", "tsv", "1960-01-01 00:00:00\t-4c", t)]
    write_tables(spark, str(src), part1=(b1, schema))
    raw = spark.readStream.schema(schema).parquet(str(src))
    out = tmp_path / "out"

    def run():
        q = start_weather_ingest(spark.readStream.schema(schema).parquet(str(src)), str(out / "r"), str(out / "q"),
                                 str(out / "ck"))
        q.awaitTermination()

    run()
    write_tables(spark, str(src), part2=(b2, schema))
    run()
    readings = spark.read.parquet(str(out / "r")).select("reading_id", "reading")
    assert rows(readings) == [(1, 10), (3, -4)]
    assert rows(spark.read.parquet(str(out / "q")).select("reading_id")) == [(2,)]
    assert raw.isStreaming


def plain_visits(messages):
    """Visits by sorting each user's times."""
    found = []
    for user in {u for u, _ in messages}:
        for t in sorted(t for u, t in messages if u == user):
            if found and found[-1][0] == user and t - found[-1][2] <= dt.timedelta(minutes=30):
                found[-1][2:] = [t, found[-1][3] + 1]
            else:
                found.append([user, t, t, 1])
    return sorted(map(tuple, found))
