"""Readers that turn raw text lines into typed records.

Each function takes a DataFrame holding a ``line`` column (as delivered in the
log tables) and returns typed columns. Parsing is done with built-in
expressions only, so it stays inside whole-stage code generation and filters on
the result can be evaluated in the scan stage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (
    DECIMAL_RE,
    DIGITS_RE,
    INTEGER_RE,
    parse_long,
    split_all,
    split_runs,
)

# ---------------------------------------------------------------- weather feeds

# Timestamped feed: date and time, one tab, an integer reading followed by "c".
TSV_LINE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\t-?[0-9]+c\z"
# Fixed-width feed: eight digits yyyyMMdd directly followed by the reading.
FIXED_LINE_RE = r"^[0-9]{8}-?[0-9]+\z"
# White space stripped from both ends of a line: space, tab, LF, CR, FF, VT.
LINE_WHITESPACE = " \t\n\r\f\u000b"


def weather_fields(df: DataFrame) -> DataFrame:
    """Add ``obs_time`` (timestamp), ``reading`` (bigint) and ``valid`` to weather rows.

    A line is valid when, stripped of surrounding white space, it matches its
    feed's layout and the date (and time) exists on the calendar. Fixed-width
    lines get midnight of their date. Invalid lines get null fields.

    Once a line matches its layout the fields sit at fixed positions, so they
    are cut with ``substring`` rather than further regular expressions; a
    filter on ``valid`` is pushed below the projection and repeats this work,
    which keeps that repetition cheap.
    """
    s = F.trim(F.col("line"), F.lit(LINE_WHITESPACE))
    tsv = (F.col("feed") == "tsv") & s.rlike(TSV_LINE_RE)
    fixed = (F.col("feed") == "fixed") & s.rlike(FIXED_LINE_RE)
    # Cast straight to a time without zone: no session time zone can shift it.
    ts = (
        F.when(tsv, F.substring(s, 1, 19))
        .when(fixed, F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)))
    ).try_cast("timestamp_ntz")
    value = (
        F.when(tsv, F.substring(s, F.lit(21), F.length(s) - 21).try_cast("bigint"))
        .when(fixed, F.substring(s, 9, 1 << 30).try_cast("bigint"))
    )
    return (
        df.withColumn("obs_time", ts)
        .withColumn("reading", value)
        .withColumn("valid", F.col("obs_time").isNotNull() & F.col("reading").isNotNull())
    )


def weather_readings(weather_log: DataFrame) -> DataFrame:
    """Valid weather rows with typed fields; repeated deliveries are *not* removed.

    Columns: reading_id, station_id, feed, obs_time, obs_date, reading, received_at.
    """
    return (
        weather_fields(weather_log)
        .where("valid")
        .select(
            "reading_id", "station_id", "feed", "obs_time",
            F.to_date("obs_time").alias("obs_date"), "reading", "received_at",
        )
    )


# ----------------------------------------------------------------- video stats

VIDEO_METRICS = ("plays", "favourites", "comments", "dislikes", "likes")


def video_fields(df: DataFrame) -> DataFrame:
    """Parse ``title\\tsite\\tplays\\tfavourites\\tcomments\\tdislikes\\tlikes`` lines.

    Adds title, site, the five counts as bigint, and ``reason``: null for a valid
    line, ``field_count`` when the line does not have exactly seven pieces,
    otherwise ``bad_number`` when a count is not plain digits within 64 bits.
    """
    p = split_all("line", "\t")
    out = df.withColumn("_p", p)
    cols = {"title": F.col("_p")[0], "site": F.col("_p")[1]}
    for i, m in enumerate(VIDEO_METRICS):
        cols[m] = parse_long(F.col("_p")[i + 2], DIGITS_RE)
    out = out.withColumns(cols)
    numbers_ok = F.lit(True)
    for m in VIDEO_METRICS:
        numbers_ok = numbers_ok & F.col(m).isNotNull()
    reason = (
        F.when(F.size("_p") != 7, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return out.withColumn("reason", reason).drop("_p")


def valid_videos(video_logs: DataFrame) -> DataFrame:
    """Valid video lines: title, site and the five counts."""
    return video_fields(video_logs).where(F.col("reason").isNull()).select("title", "site", *VIDEO_METRICS)


# --------------------------------------------------------------- phone traffic

# A byte count: optional sign, digits with an optional fraction.
BYTES_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def traffic_fields(df: DataFrame) -> DataFrame:
    """Parse variable-width tab-separated traffic lines with at least four pieces.

    phone is piece 2; down is the second-to-last and up the last piece, each a
    decimal number after trimming spaces, else null. Lines with fewer than four
    pieces are dropped.
    """
    p = split_all("line", "\t")
    out = df.withColumn("_p", p).where(F.size("_p") >= 4)
    down = F.trim(F.element_at("_p", -2))
    up = F.trim(F.element_at("_p", -1))
    return out.withColumns({
        "phone": F.col("_p")[1],
        "down": F.when(down.rlike(BYTES_RE), down.try_cast("double")),
        "up": F.when(up.rlike(BYTES_RE), up.try_cast("double")),
    }).drop("_p")


# --------------------------------------------------------------- user actions

# Default action weights of the recommender: click 1, cart 2, buy 3.
DEFAULT_WEIGHTS = {"click": 1, "cart": 2, "buy": 3}


def action_fields(df: DataFrame) -> DataFrame:
    """Lines with exactly three tab-separated pieces as (item, user_id, action)."""
    p = split_all("line", "\t")
    return (
        df.withColumn("_p", p).where(F.size("_p") == 3)
        .select(F.col("_p")[0].alias("item"), F.col("_p")[1].alias("user_id"), F.col("_p")[2].alias("action"))
    )


def weighted_actions(df: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Action records whose action has a weight, with that weight as ``weight``.

    Actions compare exactly (case and spaces significant); others are dropped.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
    return (
        action_fields(df)
        .where(F.col("action").isin(list(weights)))
        .withColumn("weight", F.try_element_at(lookup, F.col("action")))
    )


# --------------------------------------------------------- adjacency and lists

def adjacency_edges(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One row per link from ``src<sep>dst<sep>dst...`` lines.

    Empty targets are ignored; a line without targets gives one row with a null
    ``dst`` so that the page is kept.
    """
    p = split_all("line", sep)
    return (
        df.withColumn("_p", p)
        .select(F.col("_p")[0].alias("src"),
                F.explode_outer(F.filter(F.slice("_p", 2, F.size("_p")), lambda x: x != "")).alias("dst"))
    )


def friends_and_people(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Friendships (a, b) of space-separated friend lists, and every ``node`` named on any line.

    People who list only themselves, or nobody, are among the nodes.
    """
    names = df.select(split_runs("line", "[ ]").alias("_p"))
    pairs = names.where(F.size("_p") >= 2).select(F.col("_p")[0].alias("a"), F.explode(F.slice("_p", 2, F.size("_p"))).alias("b"))
    return pairs, names.select(F.explode("_p").alias("node")).distinct()


def friend_edges(df: DataFrame) -> DataFrame:
    """Distinct (person, friend) pairs from space-separated friend lists.

    Lines are split on runs of spaces; the first piece owns the list. A person
    listing themself is ignored; a name listed twice counts once.
    """
    p = split_runs("line", "[ ]")
    return (
        df.withColumn("_p", p).where(F.size("_p") >= 2)
        .select(F.col("_p")[0].alias("person"), F.explode(F.slice("_p", 2, F.size("_p"))).alias("friend"))
        .where(F.col("person") != F.col("friend"))
        .distinct()
    )


# ---------------------------------------------------------------- small records




# ------------------------------------------------------------ delimited records

def delimited_records(df: DataFrame, fields: list[tuple[str, str, str | None]], sep: str,
                      collapse: bool = False, on_bad: str = "drop", col: str = "line") -> DataFrame:
    """Typed positional records from delimited lines (no quoting).

    ``fields`` lists (name, Spark type, pattern or None). A line is good when it
    has exactly ``len(fields)`` pieces, every piece matches its pattern and
    casts to its type. With ``collapse`` a run of separator characters counts as
    one and empty pieces are removed; otherwise every separator cuts.
    ``on_bad``: ``"drop"`` skips bad lines, ``"error"`` fails the job naming the
    line, ``"null"`` keeps them with a false ``_ok`` flag and null fields.
    """
    chars = "[" + "".join(re.escape(c) for c in sep) + "]"
    pieces = split_runs(col, chars) if collapse else split_all(col, sep)
    out = df.withColumn("_p", pieces)
    ok = F.size("_p") == len(fields)
    typed = {}
    for i, (name, dtype, pattern) in enumerate(fields):
        raw = F.col("_p")[i]
        value = raw if dtype == "string" else raw.try_cast(dtype)
        if pattern is not None:
            value = F.when(raw.rlike(pattern), value)
        typed[name] = F.when(F.size("_p") == len(fields), value)
        if pattern is not None or dtype != "string":
            ok = ok & value.isNotNull()
    out = out.withColumns(typed).withColumn("_ok", ok)
    names = [f[0] for f in fields]
    if on_bad == "drop":
        return out.where("_ok").select(*names)
    if on_bad == "error":
        return out.where(F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed record: "), F.col(col))))).select(*names)
    if on_bad == "null":
        return out.select(*names, "_ok")
    raise ValueError(f"on_bad must be drop, error or null, not {on_bad!r}")


__all__ = [
    "DECIMAL_RE", "INTEGER_RE", "weather_fields", "weather_readings", "video_fields",
    "valid_videos", "traffic_fields", "action_fields", "weighted_actions",
    "adjacency_edges", "friend_edges", "friends_and_people", "delimited_records", "VIDEO_METRICS",
]
