"""An idempotent foreachBatch sink that commits each micro-batch to the mart exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ordermart.session import override_settings
from ordermart.sources.mart import Mart, Written


@dataclass(frozen=True)
class BatchChanges:
    """The table overwrites and appends from one micro-batch, as passed to `Mart.commit`."""

    replace: Mapping[str, Written] = field(default_factory=dict)
    add: Mapping[str, Written] = field(default_factory=dict)


def run_available_now(
    mart: Mart,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], BatchChanges],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run, then stop.

    Each batch ID is committed together with the batch's changes. If the job stops before Spark
    checkpoints the batch as complete, Spark replays it and the stored ID prevents a second commit.
    """
    progress_key = f"streams/{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= mart.mark(progress_key, -1):
            # A replayed batch must still be consumed so that stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = process_batch(batch_df)
        mart.commit(changes.replace, changes.add, marks={progress_key: batch_id})

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{mart.root}/{progress_key}")
    # A streaming query captures the session config at startup, so the override can be temporary.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with override_settings(mart.spark, shuffle_conf):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
