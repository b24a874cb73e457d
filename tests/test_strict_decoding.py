"""Texts in place of numbers, trailing text and type suffixes are not decoded.  All payloads are made up."""

from sensorlake.sources.csv_lines import csv_readings
from sensorlake.sources.messages import decode_events, decode_readings
from sensorlake.streaming.common import table_stream


def test_payloads(spark):
    texts = ['{"ts":1.5,"device":"a","temp":"NaN"}', '{"ts":1.5,"device":"a"} trailing', '{"ts":1.5,"device":"b","temp":2.5}']
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "msg_id long, received_at_ms long, payload string")
    assert [(r.device, r.temp) for r in decode_readings(rows).orderBy("msg_id").collect()] == [("a", None), ("b", 2.5)]
    texts = ['{"device":7,"meta":{"device":"x"}}', '{"device":"7"}', '{"device":["a"]}', '{"device":"-a"}', '{"device":true}']
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "msg_id long, received_at_ms long, payload string")
    assert [r.device for r in decode_readings(rows).orderBy("msg_id").collect()] == [None, "7", None, "-a", None]
    texts = ['{"device":"a","event_type":"X","co":"NaN"}', '{"device":"a","event_type":"X"} {}']
    rows = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "msg_id long, received_at_ms long, payload string")
    assert [(r.device, r.co) for r in decode_events(rows).collect()] == [("a", None)]


def test_csv_numbers(spark):
    lines = spark.createDataFrame([("1,d,1.0d,2f,true,3,true,nan,4.5",)], "line string")
    row = csv_readings(lines).first()
    assert (row.co, row.humidity, row.lpg, row.temp) == (None, None, 3.0, 4.5) and row.smoke != row.smoke


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    out = str(tmp_path / "out")
    table_stream(spark, str(tmp_path), "t", 1).writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(out, "parquet").awaitTermination()
    assert spark.read.parquet(out).count() == 30
