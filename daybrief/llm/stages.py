"""Run checkpointed stages over a corpus, so that runs can resume and leave no raw text behind.

Each stage runs in an ``enclosure``, a scratch scope that is deleted along with its operators'
intermediate data whether the stage succeeds or fails. A stage's checkpoint is deleted as soon as
the next stage finishes. A successful run therefore leaves only its output, and a failed run only
the checkpoint to resume from.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from daybrief.storage import files
from daybrief.storage.scratch import ScratchDir, enclosure, materialize, get_shared_dir

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], output_dir: str, job_name: str
) -> DataFrame:
    """Run the stages in order, materializing each result and writing the last to ``output_dir``.

    Attempts with the same ``job_name`` must use the same input and settings, and must not run
    concurrently. A retry skips the stages that a failed attempt completed. Because an attempt only
    deletes what it wrote itself, the retry leaves the old checkpoint in place and reports its path
    in a warning.
    """
    spark = docs.sparkSession
    if files.has_files(spark, output_dir):
        raise ValueError(f"{output_dir} is not empty; use a new folder")
    num_completed, docs = _resume_from_checkpoint(docs, stages, job_name)
    prev_checkpoint = None
    for name, stage in stages[num_completed:-1]:
        checkpoint = ScratchDir(spark, f"{job_name}-after-{name}")
        with enclosure(spark, name):
            docs = materialize(stage(docs), f"{checkpoint.folder}/documents")
        files.mark(spark, f"{checkpoint.folder}/finished")
        if prev_checkpoint:
            prev_checkpoint.remove()
        prev_checkpoint = checkpoint

    name, stage = stages[-1]
    with enclosure(spark, name):
        result_df = stage(docs)
        # Append because an attempt that failed mid-write may have left an empty directory.
        result_df.write.mode("append").parquet(output_dir)
    if prev_checkpoint:
        prev_checkpoint.remove()
    return spark.read.schema(result_df.schema).parquet(output_dir)


def _resume_from_checkpoint(
    docs: DataFrame, stages: Sequence[Stage], job_name: str
) -> tuple[int, DataFrame]:
    """Return the furthest checkpoint's completed stage count and documents, or ``(0, docs)``."""
    spark = docs.sparkSession
    shared_dir = get_shared_dir(spark)
    for num_completed, (name, _) in reversed(list(enumerate(stages, 1))):
        for checkpoint_name in files.glob_file_names(
            spark, shared_dir, f"{job_name}-after-{name}-*"
        ):
            if files.exists(spark, f"{shared_dir}/{checkpoint_name}/finished"):
                cleanup_hint = "it holds texts of the corpus, so delete it once this run has succeeded"
                warnings.warn(
                    f"resuming from {shared_dir}/{checkpoint_name}; {cleanup_hint}",
                    stacklevel=3,
                )
                return num_completed, spark.read.parquet(
                    f"{shared_dir}/{checkpoint_name}/documents"
                )
    return 0, docs
