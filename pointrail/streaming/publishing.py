"""Publish captured samples and stored gestures as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, unix_millis, xxhash64

from pointrail.operators.decoding import encode_gestures, encode_samples
from pointrail.operators.points import is_complete
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached
from pointrail.sources.inputs import SAMPLES_SCHEMA
from pointrail.sources.topics import Topic
from pointrail.streaming.job import StreamJob, with_copy_no


class PositionPublisher(StreamJob):
    """Publishes samples to the position topic in upload order, quarantining incomplete ones."""

    def __init__(self, spark: SparkSession, output: str, topic: Topic):
        super().__init__(spark, output)
        self.topic = topic
        self.incomplete = self.table("incomplete", SAMPLES_SCHEMA)

    def publish(self, samples: DataFrame, checkpoint: str | None = None) -> None:
        """Publish all available samples from a streaming or batch DataFrame.

        For a file-based topic, republishing the same table writes only the missing messages.
        """
        if samples.isStreaming:
            self.drain(samples, checkpoint)
        else:
            with cached(samples):
                self.commit(samples, compute_content_tag(samples))

    def commit(self, batch: DataFrame, tag: str) -> None:
        messages = encode_samples(with_copy_no(batch))
        run_concurrently(
            self.spark,
            lambda: self.topic.publish(messages, ["sample_id", "copy_no"], tag),
            lambda: self.incomplete.write(
                batch.filter(~is_complete("captured_at")), tag
            ),
        )


def publish_gesture_history(events: DataFrame, topic: Topic) -> None:
    """Publish archived gesture events with a non-null timestamp and type, in arrival order."""
    valid_events = events.dropna(subset=["ts", "gesture_type"]).withColumns(
        {"gesture": col("gesture_type"), "ts_ms": unix_millis("ts")}
    )
    topic.publish(encode_gestures(valid_events), ["id"], compute_content_tag(events))


def compute_content_tag(df: DataFrame) -> str:
    """Return a tag based on an order-independent hash of the rows, used to detect reruns."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    return f"table-{n_rows}-{hash_sum}"
