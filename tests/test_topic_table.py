"""The raw record table gives records of all partitions one arrival order, on hand-made records."""

import datetime as dt

from pyspark.sql import functions as F

from txwatch.sinks.topic_table import TopicTable, each_once

RECORDS = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key binary, value binary"


def _records(spark, rows):
    start = dt.datetime(2026, 11, 2)
    return spark.createDataFrame([(p, o, start + dt.timedelta(seconds=s), None, v) for p, o, s, v in rows], RECORDS)


def _order(table):
    return [(r.kafka_partition, r.kafka_offset) for r in table.read().orderBy("seq").collect()]


def test_order_follows_time_and_offsets(spark, scratch):
    last = (1 << 63) - 1
    rows = [(0, 16_383, 1, b"a"), (0, 16_384, 2, b"b"), (0, 16_385, 1, b"late clock"), (64, 16_384, 1, None),
            (64, 16_385, 3, b"b"), (1_000, last - 1, 2, b"c"), (1_000, last, 2, b"c")]
    table = TopicTable(spark, f"{scratch}/topic", rows_per_split=2)
    table.append_new(_records(spark, rows[::-1] + rows[:2]))
    assert _order(table) == [(0, 16_383), (64, 16_384), (0, 16_384), (0, 16_385), (1_000, last - 1), (1_000, last), (64, 16_385)]
    before = sorted(map(tuple, table.read().collect()), key=repr)

    # The same records again, and later ones: numbers stay, new ones follow.
    table.append_new(_records(spark, rows))
    assert sorted(map(tuple, table.read().collect()), key=repr) == before
    table.append_new(_records(spark, [*rows, (64, 16_386, 0, b"x"), (5, 0, 1, b"y")]))
    assert _order(table)[-2:] == [(5, 0), (64, 16_386)]
    table.append_new(_records(spark, []))
    assert table.read().agg(F.count("*"), F.count_distinct("seq")).first() == (9, 9)


def test_records_are_dealt_out_before_copies_are_dropped(spark):
    records = _records(spark, [(0, 1, 1, b"a"), (0, 1, 1, b"a"), (1, 1, 1, b"a")])
    once = each_once(records, ["kafka_partition", "kafka_offset"])
    assert once.count() == 2
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
