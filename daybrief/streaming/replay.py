"""Replay historical data through a streaming job to bootstrap or validate it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from daybrief.sources.events import read_table, split_by_load_time, get_table_path
from daybrief.storage.scratch import ScratchDir
from daybrief.streaming.live_job import StreamingJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamingJob, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run a new job over the tables in ``data_dir`` in ``num_batches`` batches and return its result.

    Rows are batched by arrival time, regardless of file layout. The job stops after each batch and
    resumes from its checkpoint for the next, as it would under a scheduler. To stream files in
    place, use ``StreamingJob.follow``.
    """
    if num_batches < 2:
        raise ValueError(
            "a replay needs two batches or more; use follow() to read in one go"
        )
    tables = [read_table(job.spark, data_dir, schema) for schema in job.inputs]
    with ScratchDir(job.spark, "inbox") as staging_dir:
        for batch_dfs in zip(
            *(_split_by_arrival_time(table, num_batches) for table in tables),
            strict=True
        ):
            for schema, df in zip(job.inputs, batch_dfs, strict=True):
                df.write.mode("append").parquet(
                    get_table_path(staging_dir.folder, schema)
                )
            job.follow(staging_dir.folder)
    job.settle()
    return job.result()


def _split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = df.agg(percentile_approx("loaded_at", quantiles, 100)).first()[0]
    if not cutoffs:
        return [df] * num_batches
    batches = []
    for cutoff in cutoffs:
        batch_df, df = split_by_load_time(df, cutoff)
        batches.append(batch_df)
    return [*batches, df]
