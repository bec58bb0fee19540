"""Quality measures against plain Python, and the verdicts of the rule table."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import quality
from tests.conftest import write_tables

DOCS = "doc_id long, text string, extra string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def measured(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    m = quality.with_measures(df).select("doc_id", "measures.*").orderBy("doc_id").collect()
    return [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in m]


def test_odd_texts(spark):
    texts = ["", " \t\n", "one", "a b c d e f g h " * 3, "x\n\x0bx\nx\n\n", "naïve \U0001f600 # *|", "a " * 7, "a " * 9,
             "same words here " * 4000, " not white space"]
    assert measured(spark, texts) == [expected(t) for t in texts]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n#é", max_size=120), min_size=20, max_size=40))
def test_measures_match_plain_python(spark, texts):
    assert measured(spark, texts) == [expected(t) for t in texts]


def test_rules_compile_to_one_projection(spark):
    m = F.struct(F.lit(3.0).alias("a"), F.lit(0.0).alias("b"))
    rules = [quality.Rule("low", "a", low=4), quality.Rule("high", "a", high=4), quality.Rule("zero", "b", 0, 0)]
    assert spark.range(1).select(quality.broken_rules(m, rules)).first()[0] == ["low"]
    assert spark.range(1).select(quality.broken_rules(m, [])).first()[0] == []


def test_report(spark, tmp_path):
    good = "the cat sat on the mat and it was happy with all of the food that was in a bowl near one red door"
    rows = [(1, good, None), (2, None, None), (3, "#### " * 30, "y"), (4, "THE!! CAT!! " * 3 + good.upper().replace(" ", "!! "), None)]
    out = {r.doc_id: r for r in quality.quality_report(spark, write_tables(spark, str(tmp_path), documents=(rows, DOCS))).collect()}
    assert [out[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert out[2].base_failed and out[3].base_failed and not out[4].base_failed
    assert "shouting" in out[4].broken_rules


def test_empty_table(spark, tmp_path):
    assert quality.quality_report(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
