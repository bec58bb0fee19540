import random

from quarry.operators.percentiles import exact_percentiles
from tests.conftest import rows, sort_rows


def test_matches_sorting_each_group(spark):
    rng = random.Random(1)
    groups = {"hot": [rng.choice([rng.randrange(3), rng.randrange(10 ** 6), rng.randrange(10 ** 12)]) for _ in range(3000)],
              "same": [7] * 500, None: [0, 5], "one": [2 ** 52], "seventy": list(range(70)), "ten": list(range(10))}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "station string, delay long")
    nth = lambda values, percent: sorted(values)[-(-len(values) * percent // 100) - 1]
    expected = [(g, len(v), max(v), nth(v, 50), nth(v, 90), nth(v, 1)) for g, v in groups.items()]
    assert rows(exact_percentiles(df, "station", "delay", {"median": 50, "p90": 90, "low": 1})) == sort_rows(expected)
    assert exact_percentiles(df.limit(0), "station", "delay", {"median": 50}).count() == 0
