"""Replay stored logs through a streaming job in arrival order, as in a backfill."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from pagesift.sources.filesystem import escape_glob
from pagesift.streaming.job import StreamJob


def build_arrival_batch_filters(
    *logs: DataFrame, count: int = 3, by: str = "arrived_at"
) -> list[Column]:
    """Build filters that split the logs into consecutive batches of similar size, keeping equal timestamps together."""
    timestamps = reduce(
        DataFrame.union, (log.select(unix_micros(by).alias("instant")) for log in logs)
    )
    upper_bounds = timestamps.agg(
        percentile_approx("instant", [(index + 1) / count for index in range(count)])
    ).first()[0]
    cutoff_filters = [
        col(by) <= timestamp_micros(lit(bound))
        for bound in sorted(set((upper_bounds or [])[:-1]))
    ]
    return [
        ~previous & current
        for previous, current in pairwise([lit(False), *cutoff_filters, lit(True)])
    ]


def replay(job: StreamJob, *logs: DataFrame, batches: int = 3) -> DataFrame:
    """Replay the logs in batches, restarting the job for each batch, and return the final results."""
    logs_by_input_dir = {
        f"{job.folder}/inbox-{index}": log for index, log in enumerate(logs)
    }
    for batch_filter in build_arrival_batch_filters(*logs, count=batches):
        sources = []
        for input_dir, log in logs_by_input_dir.items():
            log.filter(batch_filter).write.mode("append").parquet(input_dir)
            sources.append(
                job.spark.readStream.schema(log.schema).parquet(escape_glob(input_dir))
            )
        job.catch_up(*sources)
    return job.results()
