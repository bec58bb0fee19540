import math
from tests.conftest import rows, write_tables


def _videos(spark, tmp_path, lines):
    return write_tables(spark, str(tmp_path), video_logs=([("/shows/a", l) for l in lines], "path string, line string"))


# made-up statistics lines; the later ones are deliberately malformed
VIDEO_LINES = [
    "T\t1\t10\t1\t2\t3\t4", "T\t1\t5000000000\t0\t0\t0\t0", "T\t6\t1\t1\t1\t1\t1", "T\t0\t2\t0\t0\t0\t0",
    "t \t3\t4\t0\t0\t0\t0",
    "T\t1\t1,000\t0\t0\t0\t0", "T\t1\t-\t0\t0\t0\t0", "T\t1\t1\t0\t0\t0", "T\t1\t1\t0\t0\t0\t0\t0",
    "T\t 1\t1\t0\t0\t0\t0", "T\t1\t+1\t0\t0\t0\t0", "",
]


def _flows(spark, tmp_path, lines):
    return write_tables(spark, str(tmp_path), phone_flows=([("/flows/a", l) for l in lines], "path string, line string"))


def test_take_sample_small_input_returns_all(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x")], "path string, line string")
    from quarry.operators.sampling import take_sample
    assert rows(take_sample(df, 3, 1)) == [("a", "x"), ("a", "x")]


def test_numbers_ending_in_carriage_return_are_invalid(spark):
    from quarry.functions.text import DECIMAL_RE, DIGITS_RE, INTEGER_RE, parse_long
    from quarry.sources.records import BYTES_RE
    df = spark.createDataFrame([("7",), ("7\r",), ("7\n",)], "s string")
    for pattern in (INTEGER_RE, DECIMAL_RE, DIGITS_RE, BYTES_RE):
        assert [r[0] for r in df.select(parse_long("s", pattern)).collect()] == [7, None, None]
