"""Raw message sources. Each produces one row per delivery, in ``MESSAGE_SCHEMA``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from shopwire.session import configure

MESSAGE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, value BINARY"

# A timestamp source that is stable across message redeliveries and job reruns.
BROKER_CLOCK = "publish_time"

# By default, Spark's file sources silently skip files over a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class MessageFields:
    """SQL expressions that map a source's records to the three message columns."""

    message_id: str = "message_id"
    publish_time: str = "publish_time"
    value: str = "value"

    def to_messages(self, records_df: DataFrame) -> DataFrame:
        """Convert records to messages. Null payloads become empty and are rejected downstream."""
        return records_df.select(
            expr(self.message_id).cast("bigint").alias("message_id"),
            expr(self.publish_time).cast("timestamp").alias("publish_time"),
            coalesce(expr(self.value).cast("binary"), lit(b"")).alias("value"),
        )


TEXT_FIELDS = MessageFields(
    "xxhash64(_metadata.file_path, value)", "_metadata.file_modification_time"
)
# The message ID packs the partition into the high bits and the offset into the low 48 bits.
KAFKA_FIELDS = MessageFields("shiftleft(bigint(partition), 48) + offset", "timestamp")

_DEFAULT_FIELDS_BY_FORMAT = {"text": TEXT_FIELDS, "kafka": KAFKA_FIELDS}


def read_message_stream(
    spark: SparkSession,
    source: str | None,
    source_format: str = "parquet",
    *,
    schema: str | None = None,
    fields: MessageFields | None = None,
    **options: str,
) -> DataFrame:
    """Read an unbounded message stream from any installed Spark streaming source.

    Three formats require only ``source``:

    - ``parquet``: a directory or glob of files in ``MESSAGE_SCHEMA``;
    - ``text``: a directory or glob of files with one payload per line. The publish time is the
      file's modification time, and identical lines in a file count as redeliveries of one message;
    - ``kafka``: a topic. Requires Spark's Kafka connector on the classpath.

    For other formats, such as a managed subscription's connector, ``fields`` maps records to
    messages. Pass the record ``schema`` and a ``source`` path if the format requires them.

    ``options`` are passed to Spark's reader. Limit micro-batch size with ``maxBytesPerTrigger``
    or ``maxOffsetsPerTrigger``. Files are read regardless of age unless ``maxFileAge`` is set.
    """
    reader = configure(spark).readStream.format(source_format)
    if source is not None and source_format == "kafka":
        reader = reader.options(subscribe=source)
    elif source is not None:
        reader = reader.options(path=source)
    if source_format == "parquet":
        schema = schema or MESSAGE_SCHEMA
    if schema is not None:
        reader = reader.schema(schema)
    records_df = (
        reader.options(maxFileAge=_UNLIMITED_FILE_AGE).options(**options).load()
    )
    return (
        fields or _DEFAULT_FIELDS_BY_FORMAT.get(source_format, MessageFields())
    ).to_messages(records_df)
