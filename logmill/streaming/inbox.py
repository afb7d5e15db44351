"""Streams that label inbox log files and append them to the master table as they arrive.

The inbox is either a watched folder or a stream of ``file_id, file_path, arrived_at, file_bytes``.
A file is ingested if it passes ``is_watched`` and is the first with its path. Each file is its own
labelling batch, regardless of how many files arrive in a micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from logmill.plans.intake import (
    drain_folder,
    first_of_each_path,
    inbox_jobs,
    is_watched,
    label_files,
    record_files,
)
from logmill.runtime import files
from logmill.runtime.scratch import scratch_path, short_lived_tables
from logmill.runtime.sizes import exclude_known_keys
from logmill.sources.arrivals import decode_arrivals
from logmill.sources.store import Store
from logmill.streaming.running import start


def watch_folder(
    folder: str,
    store: Store,
    archive_dir: str | None = None,
    every: str | None = None,
    **options
) -> StreamingQuery:
    """Label files as they arrive in ``folder``. Files must appear atomically, e.g. by a rename.

    Spark's file source skips empty files and some file names, so this stream only acts as a
    timer. On each trigger, ``drain_folder`` compares a full listing with the ledger.
    """
    files.require_exists(store.spark, folder)

    def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
        with short_lived_tables(store.spark):
            drain_folder(folder, store, archive_dir, **options)

    timer_df = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start(
        timer_df.writeStream.foreachBatch(poll_folder),
        scratch_path(store.spark, "watch"),
        every,
    )


def label_inbox(
    inbox_df: DataFrame, store: Store, every: str | None = None, **options
) -> StreamingQuery:
    """Label a stream of incoming files in ``file_id`` order."""

    def label_batch(new_files_df: DataFrame) -> None:
        label_files(decode_arrivals(new_files_df), store, **options)

    return _start_new_files_stream(inbox_df, store, every, label_batch)


def record_inbox(
    inbox_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Validate incoming files and record each outcome in the ledger, without labelling them."""

    def record_batch(new_files_df: DataFrame) -> None:
        record_files(decode_arrivals(new_files_df), store)

    return _start_new_files_stream(inbox_df, store, every, record_batch)


def _start_new_files_stream(
    inbox_df: DataFrame,
    store: Store,
    every: str | None,
    handler: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Pass new watched files to ``handler``. Checking the ledger makes replays idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = first_of_each_path(batch_df).withColumn(
            "from_inbox", lit(True)
        )
        with short_lived_tables(store.spark):
            handler(
                exclude_known_keys(deduplicated_df, inbox_jobs(store), ["file_path"])
            )

    writer = inbox_df.filter(is_watched()).writeStream.foreachBatch(process_batch)
    return start(writer, files.join(store.root, "streams", "inbox"), every)
