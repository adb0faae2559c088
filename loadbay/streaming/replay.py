"""Replay archived feeds through a streaming job by recreating the original file deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from loadbay.concurrency import run_concurrently
from loadbay.sources.files import Files
from loadbay.sources.scratch import new_scratch_path
from loadbay.streaming.inbox import StreamJob


def replay(job: StreamJob, tables: Mapping[str, DataFrame], batch_key: Column) -> None:
    """Deliver the tables' rows unchanged, in ``batch_key`` order, running the job after each batch.

    The job stops between batches, so each run after the first resumes from persisted state. Its
    inbox must be on the same file system as the shared scratch directory.
    """
    staging_dir = new_scratch_path(job.spark, "drops")
    fs = Files(job.spark, staging_dir)

    def stage_batches(table: str) -> list[str]:
        keyed_df = tables[table].withColumn("drop", batch_key)
        keyed_df.write.partitionBy("drop").parquet(f"{staging_dir}/{table}")
        return [
            name.removeprefix("drop=")
            for name in fs.subfolders(f"{staging_dir}/{table}")
        ]

    batches_per_table = run_concurrently(
        job.spark, *[partial(stage_batches, table) for table in tables]
    )
    for batch_name in sorted(set().union(*batches_per_table)):
        for table, batch_names in zip(tables, batches_per_table):
            if batch_name in batch_names:
                fs.move(
                    f"{staging_dir}/{table}/drop={batch_name}",
                    f"{job.folder(table)}/{batch_name}",
                )
        job.catch_up()
