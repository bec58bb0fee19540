"""The physical plans have the shapes the jobs rely on at scale."""

import pytest

from quarry.plans import documents, graphs, profiles, weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_checked_dimension(spark, small_dir):
    assert "BroadcastHashJoin" in _final_plan(weather.station_lookup_join(spark, small_dir))


def test_group_limit_runs_before_shuffle(spark, small_dir):
    plan = _plan(documents.group_top_two(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_global_top_n_is_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(documents.top_three_numbers(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(profiles.scan_column(spark, small_dir))
    assert "PushedFilters: [IsNotNull(family), IsNotNull(qualifier), EqualTo(family,address)" in plan
    lines = _plan(documents.read_lines(spark, small_dir))
    assert "StringStartsWith(path,/corpus/)" in lines
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in lines
    yearly = _plan(weather.yearly_max_reading(spark, small_dir))
    assert "ReadSchema: struct<feed:string,line:string>" in yearly


def test_bloom_filter_is_a_scan_side_subquery(spark, small_dir):
    plan = _plan(weather.bloom_station_join(spark, small_dir))
    assert "Subquery" in plan and "bit_get" in plan


@pytest.mark.parametrize("job", [weather.clean_weather_readings, weather.monthly_top_readings,
                                 documents.word_count, documents.ranked_word_count,
                                 graphs.mutual_friends, profiles.current_profiles])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
