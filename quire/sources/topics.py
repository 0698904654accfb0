"""Topic sinks: articles and interactions as JSON messages.

With ``sink_format='kafka'`` the messages go to a Kafka topic with
all-replica acknowledgement (``kafka.acks=all``) and idempotent retries;
any file format writes the same (key, value) rows to a folder, which is how
the jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, sink_format: str, target: str, kafka_servers: str | None = None) -> None:
    """Write (key, value) messages to a Kafka topic or a folder sink."""
    if sink_format == "kafka":
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers or "")
         .option("kafka.acks", "all")
         .option("kafka.enable.idempotence", "true")
         .option("topic", target)
         .save())
    else:
        messages.write.mode("append").format(sink_format).save(target)
