"""Published tables are replaced whole, and exports speak the database's dialect."""

from __future__ import annotations

import uuid

from fleetlens.session import work_dir
from fleetlens.sources.records import decode_events
from fleetlens.sources.writers import replace_table


def test_partitioned_table_shows_only_the_current_version(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    second = spark.createDataFrame([(3, "a"), (4, "c")], "x int, day string")
    name, root = f"published_{uuid.uuid4().hex[:8]}", work_dir(spark, "published")
    for df in (first, second, first):
        replace_table(spark, df, name, root, partition_by=["day"])
        assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, df.collect()))
    replace_table(spark, first.limit(0), name, root, partition_by=["day"])
    assert spark.table(name).collect() == []
    versions = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_v_")]
    assert len(versions) == 1


def test_payloads_that_are_no_plain_json_object(spark):
    values = [
        ('{"event_id": "a", "timestamp": "2024-01-10T10:00:00+02:00"}', "a", "2024-01-10 08:00:00"),
        ('{"event_id": "a"} and more', None, None),
        ('{"event_id": "a"} {"event_id": "b"}', None, None),
        ('{"event_id": "a"}, {"event_id": "b"}', None, None),
        ('{"event_id": "a"}}', None, None),
        ('{"event_id": "a"} x}', None, None),
        ('[{"event_id": "a"}]', None, None),
        ('{"event_id": "a", "success": "true", "duration_seconds": {"x": 1}}', "a", None),
        ("", None, None),
        ("{'event_id': 'a'}", None, None),
        ('{"event_id": "a", "timestamp": 1704880800}', "a", None),
        ('{"event_id": "a", "timestamp": "T12:30"}', "a", None),
        ('{"event_id": "a", "timestamp": "2024-02-31T12:30:00Z"}', "a", None),
        (None, None, None),
    ]
    rows = spark.createDataFrame([(i, v[0]) for i, v in enumerate(values)], "i int, v string")
    decoded = decode_events(rows.withColumnRenamed("v", "value"), keep=["i"])
    found = decoded.selectExpr("i", "event_id", "string(timestamp) t")
    assert decoded._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
    assert [(r.event_id, r.t) for r in found.orderBy("i").collect()] == [v[1:] for v in values]
