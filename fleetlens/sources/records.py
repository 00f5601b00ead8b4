"""Wire format: broker records <-> typed events.

Decoding is lenient by design. A payload that is not a JSON object gives an
all-NULL event; a field of the wrong JSON type becomes NULL while the other
fields survive; unknown fields are ignored. Nothing is filtered here, so the
cold path can land every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetlens.functions import topic_for
from fleetlens.schema import EVENT_COLUMNS, EVENT_SCHEMA

# ISO-8601 with microseconds and a numeric offset, e.g. 2026-03-02T10:00:05.123456+00:00.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


# A full date and time as text; anything else in the field is no event time.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_TEXT_TIME_SCHEMA = StructType(
    [StructField(f.name, StringType() if f.name == "timestamp" else f.dataType) for f in EVENT_SCHEMA.fields]
)


def parse_payloads(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Parse each record's UTF-8 JSON value once; :func:`event_field` reads the result.

    The value is parsed as the only entry of an array, so text after the object makes it unusable
    instead of being skipped. ``keep`` names the record columns to carry along.
    """
    entry = F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))
    parsed = F.from_json(entry, ArrayType(_TEXT_TIME_SCHEMA), {"allowSingleQuotes": "false"})
    return records.select(*keep, parsed.alias("_payload"))


def event_field(name: str) -> Column:
    """A field of a parsed payload; NULL unless the payload is exactly one JSON object."""
    field = F.when(F.size("_payload") == 1, F.col("_payload")[0][name])
    if name == "timestamp":
        field = F.when(field.rlike(ISO_TIMESTAMP), field.try_cast("timestamp"))
    return field.alias(name)


def decode_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each record into the 16 event columns; one row per record.

    ``keep`` names record columns to carry along (e.g. topic, partition,
    offset); they come first. Works on batch and streaming frames alike.
    """
    keep = keep or []
    return parse_payloads(records, *keep).select(*keep, *[event_field(c) for c in EVENT_COLUMNS])


def encode_and_route(events: DataFrame) -> DataFrame:
    """Serialise events for the broker: (topic, key, value).

    The topic is 'fleet.events.' + lower-case platform and the key the
    platform's UTF-8 bytes (both NULL when the platform is NULL). The value
    holds the 16 fields with NULL fields omitted and the timestamp in UTC with
    six fractional digits, so decoding it gives back the row exactly.
    """
    payload = F.to_json(
        F.struct(*[F.col(c) for c in EVENT_COLUMNS]),
        {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "ignoreNullFields": "true"},
    )
    return events.select(
        topic_for("platform").alias("topic"),
        F.col("platform").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def publish_to_broker(
    records: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None
) -> None:
    """Write (topic, key, value) rows to Kafka; each row goes to its own topic.

    Executors produce their partitions directly. Needs the Kafka connector.
    """
    writer = records.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
