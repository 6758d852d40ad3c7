"""Helpers for replaying tables through a streaming job out of order, restarting after each batch."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tractwise.runtime import new_scratch_path
from tractwise.sources.files import build_stream_reader


def backdate(path: Path, days: int) -> None:
    """Set a file's access and modification times to ``days`` days ago to simulate late arrival."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def replay_in_batches(job, *dfs: DataFrame, deliveries: int = 3) -> DataFrame:
    """Split the rows round-robin into batches, run the job on each, and return its final result."""
    spark = dfs[0].sparkSession
    sources = {Path(new_scratch_path(spark)): (df.schema, df.toArrow()) for df in dfs}
    for batch_id in range(deliveries):
        streams = []
        for offset, (input_dir, (schema, table)) in enumerate(sources.items()):
            input_dir.mkdir(exist_ok=True)
            batch_mask = [
                (i + offset) % deliveries == batch_id for i in range(table.num_rows)
            ]
            pq.write_table(
                table.filter(batch_mask) if batch_mask else table,
                input_dir / f"{batch_id}.parquet",
            )
            backdate(input_dir / f"{batch_id}.parquet", days=30 * batch_id)
            streams.append(
                build_stream_reader(spark).schema(schema).parquet(str(input_dir))
            )
        job.start(*streams).awaitTermination()
    return job.result()
