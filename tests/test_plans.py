"""Plan checks: the batch rule jobs stay in the JVM and never funnel rows into a single partition."""

import re

import pytest
from pyspark.sql import functions as F

from txwatch import jobs
from txwatch.functions.decode import decode_records
from txwatch.operators.ordered import busy_ranges, with_search_steps

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
RULE_JOBS = ["window_counts", "high_frequency_alerts", "travel_legs", "impossible_travel_alerts",
             "sequence_matches", "spend_sequence_alerts", "all_alerts", "user_disorder_counts",
             "backfill_time_range", "incremental_detection", "out_and_back_positions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RULE_JOBS)
def test_rule_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in plan, node
    assert "SinglePartition" not in plan


def test_an_ordinary_payload_is_parsed_once(spark, sf001):
    """Further parses stand behind a condition: a second '}', or a numeric account id."""
    records = spark.read.parquet(f"{sf001}/tx_messages.parquet")
    plan = _plan(decode_records(records).where("status = 'accepted'"))
    always = re.sub(r"OR \(isnotnull\([^\n]*?AS _brace|THEN from_json\(", "", plan)
    assert len(re.findall(r"parseJson|try_parse_json|from_json", always)) == 1


def test_the_distance_of_a_leg_is_computed_once(spark, sf001):
    """The speed filter reads finished legs instead of repeating the distance formula."""
    assert _plan(jobs.impossible_travel_alerts(spark, sf001)).count("ATAN2") == 1


def test_gaps_of_the_live_job_do_not_decode_the_topic_again(spark, sf001, monkeypatch):
    def refuse(*_):
        raise AssertionError("the topic is decoded a second time")

    monkeypatch.setattr(jobs, "_ingest_folder", refuse)
    assert "outcome" in jobs.live_alert_gaps(spark, sf001).columns


def test_the_search_for_a_range_takes_the_steps_that_its_cut_points_need(spark):
    rows = spark.range(64).select(F.lit("u").alias("user_id"), F.col("id").alias("seq"))
    ranges = busy_ranges(rows, ["user_id"], "seq", 16)
    table = with_search_steps(ranges.table).first()
    assert table["_steps"] == [s for s in (4, 2, 1) if s <= len(table["_cuts"])]
