"""A load checks only the stored days that it touches."""

from pyspark.sql import functions as F

from helpers import sf_dir
from sensorlake.sources import store as ST
from sensorlake.sources.tables import read_table


def test_only_touched_days_are_read(spark, tmp_path):
    data = sf_dir("sf0.001")
    stored = read_table(spark, data, "stored_readings")
    ST.append_to_store(stored, str(tmp_path / "store"))
    store = ST.read_store(spark, str(tmp_path / "store"))
    first = store.agg(F.min("date")).first()[0]
    load = stored.filter(F.to_date("ts") == F.lit(first)).withColumn("arrival_id", F.monotonically_increasing_id())
    for s in (store, stored):
        assert ST.idempotent_append(load, s).isEmpty()
        assert ST.on_days_of(s, load.limit(0)).isEmpty()
        assert ST.on_days_of(s, load).count() == load.count()
    plan = ST.on_days_of(store, load)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan or "unix_date(date" in plan.split("PartitionFilters:")[1].split("]")[0]
