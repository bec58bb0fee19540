"""Weather jobs over ``weather_log`` (raw readings from two feeds) and ``stations``.

Validation is shared: a line is valid when, with surrounding white space
removed, it matches its feed's layout and its date exists (see
``quarry.sources.records.weather_fields``). Rows repeating a ``reading_id`` are
copies of one reading; jobs whose answer depends on multiplicity collapse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import latest_per_key
from quarry.operators.percentiles import exact_percentiles
from quarry.operators.ranking import top_n_per_group, with_global_position
from quarry.session import checkpointed, job_output
from quarry.sources.records import weather_fields, weather_readings
from quarry.sources.sinks import write_routed
from quarry.sources.tables import load


def distinct_readings(weather_log: DataFrame) -> DataFrame:
    """Valid readings, one row per ``reading_id`` (copies are identical rows)."""
    cols = ["reading_id", "station_id", "feed", "obs_time", "obs_date", "reading", "received_at"]
    return weather_readings(weather_log).select(*cols).dropDuplicates(["reading_id"])


def current_station_rows(stations: DataFrame) -> DataFrame:
    """One current row per station id: latest ``updated_at``, ties to the greatest
    name, a null name losing to any text."""
    return latest_per_key(stations.select("station_id", "updated_at", "name"),
                          "station_id", ["updated_at", "name"]).select("station_id", "name", "updated_at")


# ----------------------------------------------------------------- clean table

def clean_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both feeds into a typed readings table and quarantine bad lines.

    One pass: rows are parsed, copies of a reading_id collapsed once, and a
    single write routes valid rows to ``kind=readings`` and invalid lines (with
    their reading_id) to ``kind=quarantine`` under the job's output folder,
    replacing earlier output. Returns the readings table as written.
    """
    out = job_output(spark, "clean_weather_readings", data_dir)
    parsed = weather_fields(load(spark, data_dir, "weather_log"))
    one = (parsed.select("reading_id", "station_id", "feed", "line", "received_at", "obs_time", "reading", "valid")
           .dropDuplicates(["reading_id"]))
    routed = one.select(
        "reading_id", "station_id", "feed",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "obs_time", F.to_date("obs_time").alias("obs_date"), "reading", "received_at",
        F.when(F.col("valid"), F.lit("readings")).otherwise(F.lit("quarantine")).alias("kind"))
    routed.write.mode("overwrite").partitionBy("kind").parquet(out)
    return clean_readings_table(spark, out)


def clean_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The readings written by ``clean_weather_readings`` into ``folder``."""
    schema = ("reading_id bigint, station_id string, feed string, obs_time timestamp_ntz, obs_date date, "
              "reading bigint, received_at timestamp_ntz")
    return spark.read.schema(schema).parquet(f"{folder}/kind=readings")


def quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid lines written by ``clean_weather_readings`` into ``folder``."""
    schema = "reading_id bigint, station_id string, feed string, line string, received_at timestamp_ntz"
    return spark.read.schema(schema).parquet(f"{folder}/kind=quarantine")


def weather_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather lines that fail validation, one row per reading_id, with the
    feed they came from: the quarantine table of ``clean_weather_readings``."""
    parsed = weather_fields(load(spark, data_dir, "weather_log"))
    return (parsed.where(~F.col("valid"))
            .select("reading_id", "station_id", "feed", "line", "received_at")
            .dropDuplicates(["reading_id"]))


# ------------------------------------------------------------------ aggregates

def yearly_max_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reading of each year over both feeds (the true maximum, which can be
    negative). Copies cannot change a maximum, so no de-duplication is needed."""
    r = weather_readings(load(spark, data_dir, "weather_log"))
    return (r.groupBy(F.year("obs_time").alias("yr"))
            .agg(F.max("reading").alias("max_reading")))


def station_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct valid readings per station (null station ids form a group).

    Grouping first by (station_id, reading_id) collapses copies with a partial
    aggregate on a uniformly spread key; the second aggregate is partial too, so
    the hot station is summed map-side.
    """
    r = weather_readings(load(spark, data_dir, "weather_log"))
    return (r.select("station_id", "reading_id").distinct()
            .groupBy("station_id").agg(F.count(F.lit(1)).alias("cnt")))


def approx_station_median_reading(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median reading per station with its exact reading count.

    ``percentile_approx`` merges mergeable quantile summaries, so the hot station
    is summarised in partial aggregates; rank error is at most n / accuracy, and
    for small stations the answer is the exact lower median.
    """
    r = weather_readings(load(spark, data_dir, "weather_log")).where(F.col("station_id").isNotNull())
    one = r.groupBy("station_id", "reading_id").agg(F.max("reading").alias("reading"))
    return one.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("reading", 0.5, accuracy).alias("median_reading"),
    )


def monthly_top_readings(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest readings of each (year, month) of the timestamped feed.

    Order: reading descending, then time, then reading_id. A dense rank over the
    full order gives every copy of one reading the same number, so copies are
    collapsed after the group limit instead of with a shuffle of the whole feed.
    The small result is clustered by year, keeping each year in one partition.
    """
    r = weather_readings(load(spark, data_dir, "weather_log").where(F.col("feed") == "tsv"))
    r = r.select(F.year("obs_time").alias("yr"), F.month("obs_time").alias("mon"),
                 F.dayofmonth("obs_time").alias("dom"), "reading", "obs_time", "reading_id")
    top = top_n_per_group(r, ["yr", "mon"],
                          [F.desc("reading"), F.asc("obs_time"), F.asc("reading_id")], n, dense=True)
    return (top.dropDuplicates(["yr", "mon", "rnk"])
            .select("yr", "mon", "dom", "reading", F.col("rnk").cast("int").alias("rnk"))
            .repartition("yr"))


def sorted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct valid readings in one total order (warmest first, then id),
    with gap-free positions; written so that file order keeps position order."""
    r = weather_readings(load(spark, data_dir, "weather_log")).select("reading_id", "reading")
    r = r.groupBy("reading_id").agg(F.max("reading").alias("reading"))
    ranked = with_global_position(r, [F.desc("reading"), F.asc("reading_id")])
    out = job_output(spark, "sorted_readings", data_dir)
    ranked.select("reading_id", "reading", "pos").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def readings_by_year_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct valid readings into one folder per observation year."""
    r = distinct_readings(load(spark, data_dir, "weather_log"))
    out = job_output(spark, "readings_by_year_folders", data_dir)
    write_routed(r.select("reading_id", "station_id", F.year("obs_time").alias("yr"), "reading"), out, "yr",
                 mode="overwrite")
    return (spark.read.schema("reading_id bigint, station_id string, reading bigint, yr int")
            .parquet(out).select("reading_id", "station_id", "yr", "reading"))


def weather_by_station_partitions(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the distinct valid readings as a table bucketed by station id.

    A later join or aggregate on the station reads the buckets where they are. The
    rows are dealt by station before the write, and the ``rebalance`` hint lets
    adaptive execution spread a very busy station over several files of its bucket. A
    rerun replaces the table, which is ``readings_by_station_`` and the job's folder name.
    """
    out = job_output(spark, "weather_by_station_partitions", data_dir)
    name = "readings_by_station_" + out.rsplit("/", 1)[-1]
    r = distinct_readings(load(spark, data_dir, "weather_log")).select("reading_id", "station_id", "obs_time", "reading")
    (r.hint("rebalance", "station_id").write.mode("overwrite").option("path", out)
     .bucketBy(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "station_id").saveAsTable(name))
    return spark.table(name)


# -------------------------------------------------------------------- stations

def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the station history into one current row per id and upsert it into
    the stored current-stations table (a newer row replaces the stored one).
    Returns the rows of the ids in the history; others stay in the stored table."""
    fresh = current_station_rows(load(spark, data_dir, "stations"))
    stored = upsert_current(spark, fresh, job_output(spark, "current_stations", data_dir))
    return stored.join(fresh.select("station_id"), "station_id", "left_semi")


def upsert_current(spark: SparkSession, fresh: DataFrame, table: str) -> DataFrame:
    """Merge ``fresh`` into the snapshot table at ``table``.

    Each upsert writes a new snapshot folder (``snapshot=<n>``) from the latest
    snapshot plus the new rows, so a failed run never damages the stored table.
    """
    import re

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table)
    fs = p.getFileSystem(conf)
    latest = -1
    if fs.exists(p):
        for st in fs.listStatus(p):
            m = re.fullmatch(r"snapshot=(\d+)", st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                latest = max(latest, int(m.group(1)))
    merged = fresh
    if latest >= 0:
        stored = spark.read.schema(fresh.schema).parquet(f"{table}/snapshot={latest}")
        merged = current_station_rows(stored.unionByName(fresh))
    target = f"{table}/snapshot={latest + 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def station_yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reading per (station, year), labelled with the current station name.

    Readings are aggregated first (partial aggregation absorbs the hot station);
    only then is the small per-station result joined with the current names.
    """
    r = weather_readings(load(spark, data_dir, "weather_log")).where(F.col("station_id").isNotNull())
    agg = r.groupBy("station_id", F.year("obs_time").alias("yr")).agg(F.max("reading").alias("max_reading"))
    names = current_station_rows(load(spark, data_dir, "stations")).select("station_id", "name")
    return agg.join(names, "station_id", "left").select("station_id", "yr", "name", "max_reading")


def station_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known station paired with months 1..12 (a complete report grid),
    generated per station with ``explode(sequence(1, 12))``."""
    ids = load(spark, data_dir, "stations").select("station_id").distinct()
    return ids.select("station_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mon"))


# ----------------------------------------------------------------------- joins

def _weather_rows(spark, data_dir):
    return load(spark, data_dir, "weather_log").select("reading_id", "station_id", "line")


def station_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each weather row's current station name through a broadcast of the
    current-station table; rows of unknown or null stations are dropped."""
    from quarry.operators.joins import broadcast_lookup_join

    dim = current_station_rows(load(spark, data_dir, "stations")).select("station_id", "name")
    return broadcast_lookup_join(_weather_rows(spark, data_dir), dim, "station_id") \
        .select("reading_id", "station_id", "line", "name")


def strict_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``station_lookup_join`` but a row of an unknown station fails the job
    with an error naming that station id."""
    from quarry.operators.joins import strict_lookup_join

    dim = current_station_rows(load(spark, data_dir, "stations")).select("station_id", "name")
    return strict_lookup_join(_weather_rows(spark, data_dir), dim, "station_id", "error") \
        .select("reading_id", "station_id", "line", "name")


def _station_side(spark, data_dir):
    return load(spark, data_dir, "stations").select("station_id", "name", "updated_at")


def station_reading_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-to-many join of weather rows with every station row of the same id."""
    from quarry.operators.joins import many_to_many_join

    return many_to_many_join(_weather_rows(spark, data_dir), _station_side(spark, data_dir), "station_id") \
        .select("reading_id", "station_id", "line", "name", "updated_at")


def semi_reduced_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The many-to-many join after a left-semi reduction of weather rows to known ids."""
    from quarry.operators.joins import semi_reduced_join

    return semi_reduced_join(_weather_rows(spark, data_dir), _station_side(spark, data_dir), "station_id") \
        .select("reading_id", "station_id", "line", "name", "updated_at")


def bloom_station_join(spark: SparkSession, data_dir: str, bits: int = 10_000, hashes: int = 6) -> DataFrame:
    """The many-to-many join with a Bloom-filter prefilter of station ids, of ``bits`` bits or more."""
    from quarry.operators.joins import bloom_join

    return bloom_join(_weather_rows(spark, data_dir), _station_side(spark, data_dir), "station_id", bits, hashes) \
        .select("reading_id", "station_id", "line", "name", "updated_at")


def station_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station id of either table: sorted station names (nulls left out)
    and sorted reading ids, empty arrays for a missing side."""
    from quarry.operators.joins import cogroup

    st = load(spark, data_dir, "stations").select("station_id", "name")
    wl = load(spark, data_dir, "weather_log").select("station_id", "reading_id")
    return cogroup(st, wl, "station_id", "name", "reading_id", "names", "reading_ids")


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station has been warming, in degrees for each 3652.5 days, with the seasons taken out.

    A least-squares fit of one level for each calendar month and a common slope. Each month's
    spread around its own mean adds up to the slope, so one grouped pass is enough; Spark's variance
    and covariance are taken around running means, which keeps them exact for dates far from
    zero. ``trend`` is null if no month has readings at two times, and its standard error
    ``trend_error`` also if there are too few readings to tell.
    """
    r = distinct_readings(load(spark, data_dir, "weather_log")).where("station_id is not null")
    seconds = F.hour("obs_time") * 3600 + F.minute("obs_time") * 60 + F.second("obs_time")
    t = (F.unix_date("obs_date") + seconds / 86_400) / 3652.5
    months = r.select("station_id", F.month("obs_time").alias("mon"), t.alias("t"), F.col("reading").cast("double").alias("y")).groupBy("station_id", "mon").agg(
        F.count(F.lit(1)).alias("n"), (F.min("t") < F.max("t")).alias("moves"), F.var_pop("t").alias("tt"), F.var_pop("y").alias("yy"), F.covar_pop("t", "y").alias("ty"))
    spread = lambda c: F.sum(F.col("n") * F.col(c)).alias(c)
    sums = months.groupBy("station_id").agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("levels"), F.bool_or("moves").alias("moves"),
                                            spread("tt"), spread("yy"), spread("ty"))
    free = F.col("n_readings") - F.col("levels") - 1
    unexplained = F.greatest(F.lit(0.0), F.col("yy") - F.col("ty") * F.col("ty") / F.col("tt"))
    return sums.select("station_id", "n_readings", F.when(F.col("moves"), F.col("ty") / F.col("tt")).alias("trend"),
                       F.when(F.col("moves") & (free > 0), F.sqrt(unexplained / free / F.col("tt"))).alias("trend_error"))


# ------------------------------------------------------------ partition layout

def coalesce_partitions(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The weather log in at most ``n`` partitions, merged without a shuffle."""
    return load(spark, data_dir, "weather_log").coalesce(n)


def rebalance_partitions(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The weather log round-robin redistributed into exactly ``n`` even partitions
    (independent of the hot station)."""
    return load(spark, data_dir, "weather_log").repartition(n)


def with_partition_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row labelled with the zero-based id of the partition holding it."""
    return load(spark, data_dir, "weather_log").withColumn("partition_id", F.spark_partition_id())


# ---------------------------------------------------------- delays and histories

def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the readings that arrived over a day after they were taken.

    A fixed-feed line gives only a date, so its delay runs from the end of that
    day. Delays are whole seconds; median and 90th percentile are delays that occur.
    The few late readings are materialised, as their percentiles are found in two steps.
    """
    taken = F.when(F.col("feed") == "fixed", F.col("obs_time") + F.expr("INTERVAL '1' DAY")).otherwise(F.col("obs_time"))
    delayed = (distinct_readings(load(spark, data_dir, "weather_log"))
               .select("station_id", (F.col("received_at") - taken).alias("delay")).where("delay > INTERVAL '24' HOUR"))
    seconds = F.expr("extract(DAY FROM delay) * 86400L + extract(HOUR FROM delay) * 3600 "
                     "+ extract(MINUTE FROM delay) * 60 + CAST(floor(extract(SECOND FROM delay)) AS BIGINT)")
    late = checkpointed(delayed.select("station_id", seconds.alias("delay")))
    return exact_percentiles(late, "station_id", "delay", {"median_delay": 50, "p90_delay": 90}).select(
        "station_id", F.col("count").alias("late_readings"), "median_delay", "p90_delay", F.col("max").alias("max_delay"))


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was at each station than that month of the year usually is there.

    The log is added up once, by station and month. The normal of a calendar month comes from
    the sums of its years, so every reading weighs the same.
    """
    r = distinct_readings(load(spark, data_dir, "weather_log")).where("station_id is not null")
    months = r.groupBy("station_id", F.year("obs_time").alias("yr"), F.month("obs_time").alias("mon")).agg(
        F.sum("reading").alias("total"), F.count(F.lit(1)).alias("n"))
    usual = Window.partitionBy("station_id", "mon")
    means = months.select("station_id", "yr", "mon", (F.col("total") / F.col("n")).alias("mean_reading"),
                          (F.sum("total").over(usual) / F.sum("n").over(usual)).alias("normal_reading"))
    return means.withColumn("anomaly", F.col("mean_reading") - F.col("normal_reading"))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, each name with the time from which and until which it was current.

    Of several names at one time the greatest counts, null losing to any text;
    repeating the current name starts no new interval.
    """
    by_time = Window.partitionBy("station_id").orderBy("updated_at")
    named = load(spark, data_dir, "stations").groupBy("station_id", "updated_at").agg(F.max("name").alias("name"))
    changed = (named.withColumn("first", F.row_number().over(by_time) == 1).withColumn("before", F.lag("name").over(by_time))
               .where(F.col("first") | ~F.col("name").eqNullSafe(F.col("before"))))
    return changed.select("station_id", "name", F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(by_time).alias("valid_to"))
