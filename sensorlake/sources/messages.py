"""JSON telemetry and event messages: decoding and encoding.

Decoding uses ``from_json`` with a fixed schema, which yields per-field
partial results: a field of the wrong JSON type is null while the others keep
their values.  ``json_object_keys`` is null for anything that is not a JSON
object (broken text, arrays, scalars, ``null``), which is how non-objects are
told apart from objects whose fields are all missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import seconds_to_timestamp, to_epoch_ms, ts_seconds
from ..schemas import TELEMETRY_JSON

# Field names and types read from an event payload.
EVENT_JSON = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("avg_co", T.DoubleType()),
    T.StructField("avg_lpg", T.DoubleType()),
    T.StructField("avg_smoke", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
    T.StructField("window_start", T.DoubleType()),
    T.StructField("window_end", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
])

DECODED_EVENT_COLUMNS = [
    "msg_id", "received_at_ms", "device", "event_type", "avg_temp", "max_temp", "min_temp",
    "avg_humidity", "avg_co", "avg_lpg", "avg_smoke", "sample_count", "window_start", "window_end",
    "co", "temp", "ts",
]


# "NaN" and the like are texts, not numbers.
STRICT = {"allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """Whether the payload is one JSON object with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.json_object_keys(payload).isNotNull() & F.coalesce(alone, F.lit(False))


def _string_field(payload: Column, parsed: Column, name: str) -> Column:
    """A text field only when the JSON value is a string.  ``from_json`` renders
    other values as text too, so the type of what reads like one is looked up."""
    value = parsed[name]
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(payload), f"$.{name}", "variant"))
    return F.when(~value.rlike(r"^(-?[0-9]|true$|false$|[\[{])"), value).when(kind == "STRING", value)


def decode_readings(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed readings from JSON telemetry payloads, one per payload that is a
    JSON object.  ``ts`` (epoch seconds) becomes a timestamp rounded to the
    microsecond; a missing or mistyped field is null in that column only."""
    payload = F.col(payload_col)
    first = [c for c in ("msg_id",) if c in messages.columns]
    last = [c for c in ("received_at_ms",) if c in messages.columns]
    parsed = messages.filter(is_json_object(payload)).withColumn("_j", F.from_json(payload, TELEMETRY_JSON, STRICT))
    return parsed.select(
        *first,
        seconds_to_timestamp(F.col("_j.ts")).alias("ts"),
        _string_field(payload, F.col("_j"), "device").alias("device"),
        *[F.col(f"_j.{c}").alias(c) for c in
          ("co", "humidity", "light", "lpg", "motion", "smoke", "temp", "seq", "sent_at_ms")],
        *last,
    )


def has_key() -> Column:
    """Whether a decoded reading has the time and device by which it is stored."""
    return F.col("ts").isNotNull() & F.col("device").isNotNull() & (F.col("device") != F.lit(""))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages without a storable reading, and why: ``not_an_object`` or
    ``no_key`` (no time or no device)."""
    payload = F.col("payload")
    parsed = F.from_json(payload, TELEMETRY_JSON, STRICT)
    keys = messages.select("msg_id", "payload", is_json_object(payload).alias("_object"), parsed.alias("_j")).select(
        "msg_id", "payload", "_object", seconds_to_timestamp(F.col("_j.ts")).alias("ts"),
        _string_field(payload, F.col("_j"), "device").alias("device"))
    reason = F.when(~F.col("_object"), F.lit("not_an_object")).when(~has_key(), F.lit("no_key"))
    return keys.select("msg_id", "payload", reason.alias("reason")).filter(F.col("reason").isNotNull())


def undecodable_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Messages whose payload is not a JSON object: the quarantine output."""
    return messages.filter(~is_json_object(F.col(payload_col)))


def holds_event(payload: Column) -> Column:
    """Whether a payload is a JSON object with a ``device`` and an ``event_type`` key."""
    keys = F.json_object_keys(payload)
    named = F.array_contains(keys, F.lit("device")) & F.array_contains(keys, F.lit("event_type"))
    return F.coalesce(is_json_object(payload) & named, F.lit(False))


def decode_events(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Rule-engine events from JSON payloads.

    Kept: JSON objects holding both a ``device`` and an ``event_type`` key (a
    JSON null value passes and gives null).  Window bounds below 1e12 are
    taken as seconds; all bounds become whole epoch milliseconds."""
    payload = F.col(payload_col)
    j = F.from_json(payload, EVENT_JSON, STRICT)
    kept = messages.filter(holds_event(payload)).select("msg_id", "received_at_ms", payload.alias("_payload"), j.alias("_j"))
    return kept.select(
        "msg_id", "received_at_ms",
        _string_field(F.col("_payload"), F.col("_j"), "device").alias("device"),
        _string_field(F.col("_payload"), F.col("_j"), "event_type").alias("event_type"),
        *[F.col(f"_j.{c}").alias(c) for c in
          ("avg_temp", "max_temp", "min_temp", "avg_humidity", "avg_co", "avg_lpg", "avg_smoke", "sample_count")],
        to_epoch_ms(F.col("_j.window_start")).alias("window_start"),
        to_epoch_ms(F.col("_j.window_end")).alias("window_end"),
        *[F.col(f"_j.{c}").alias(c) for c in ("co", "temp", "ts")],
    )


def reading_payload(readings: DataFrame) -> Column:
    """One JSON telemetry object per reading; ``ts`` as epoch seconds with the
    microsecond fraction.  Null fields are omitted."""
    return F.to_json(F.struct(
        ts_seconds("ts").alias("ts"),
        *[F.col(c) for c in ("device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp", "seq",
                             "sent_at_ms")],
    ))


def encode_messages(readings: DataFrame) -> DataFrame:
    """``arrival_id`` and the reading's JSON payload."""
    return readings.select("arrival_id", reading_payload(readings).alias("payload"))


ROLLUP_PAYLOAD_FIELDS = [
    "device", "avg_temp", "max_temp", "min_temp", "avg_humidity", "avg_co", "avg_lpg", "avg_smoke",
    "sample_count", "window_start", "window_end", "event_type",
]
DETECTION_PAYLOAD_FIELDS = ["device", "co", "temp", "ts", "event_type"]


def event_payload(events: DataFrame) -> Column:
    """The JSON message of a rule event: rollup-shaped events carry the rollup
    fields, ``HIGH_CO`` events the reading fields.  Nulls are written as JSON
    null."""
    opts = {"ignoreNullFields": "false"}
    rollup = F.to_json(F.struct(*[F.col(c) for c in ROLLUP_PAYLOAD_FIELDS]), opts)
    detection = F.to_json(F.struct(*[F.col(c) for c in DETECTION_PAYLOAD_FIELDS]), opts)
    return F.when(F.col("event_type") == F.lit("HIGH_CO"), detection).otherwise(rollup)
