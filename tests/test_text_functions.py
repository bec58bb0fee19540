from pyspark.sql import functions as F

from quarry.functions.text import split_keep_leading, utf8_text, whitespace_words, space_words


def _split(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.t for r in df.select("i", fn(F.col("s")).alias("t")).orderBy("i").collect()]


def test_split_keeps_leading_and_inner_drops_trailing(spark):
    got = _split(spark, [" a  b  ", "", "  ", "a b", "x"], lambda c: split_keep_leading(c, " "))
    assert got == [["", "a", "", "b"], [""], [], ["a", "b"], ["x"]]


def test_split_on_comma_keeps_spaces(spark):
    got = _split(spark, [" x,x,,", ",,", "a,,b"], lambda c: split_keep_leading(c, ","))
    assert got == [[" x", "x"], [], ["a", "", "b"]]


def test_whitespace_words_drop_empties(spark):
    got = _split(spark, ["\ta  b\r\nc\f", "   ", ""], whitespace_words)
    assert got == [["a", "b", "c"], [], []]


def test_space_words_keep_tabs(spark):
    assert _split(spark, ["a\tb  c "], space_words) == [["a\tb", "c"]]


def test_utf8_decoding_replaces_invalid_bytes(spark):
    # made-up payloads with invalid UTF-8 sequences
    raw = [b"ab\xff\xfecd", b"\xe5\xb1\xb1 ok", None]
    df = spark.createDataFrame([(i, bytearray(v) if v is not None else None) for i, v in enumerate(raw)],
                               "i int, b binary")
    got = [r.s for r in df.select("i", utf8_text("b").alias("s")).orderBy("i").collect()]
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]
