"""Replay a stored table through a streaming job, for backfills or restart testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.session import temporary_folder
from dialtone.sources import files
from dialtone.streaming.job import StreamingJob


def replay(
    job: StreamingJob, df: DataFrame, order_by: Column, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` through ``job`` in order of the numeric ``order_by``, and return the result.

    Rows are split into batches of roughly equal size. The job stops after each batch and restarts
    from its checkpoint for the next.
    """
    spark = df.sparkSession
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = df.agg(F.percentile_approx(order_by, quantiles, 100)).first()[0] or []
    batch_index = sum(
        ((order_by > boundary).cast("int") for boundary in boundaries[:-1]), F.lit(0)
    )

    replay_dir = temporary_folder(spark, "replay")
    staging_dir = files.join_path(replay_dir, "waiting")
    input_dir = files.make_folder(spark, files.join_path(replay_dir, "inbox"))
    # Small row groups allow a batch to be read in parallel, even if a single task wrote it.
    writer = df.withColumn("batch", batch_index).write.option(
        "parquet.block.size", 2 << 20
    )
    writer.partitionBy("batch").parquet(staging_dir)

    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    for index in range(num_batches):
        batch_dir = files.join_path(staging_dir, f"batch={index}")
        if files.exists(spark, batch_dir):
            files.move(spark, batch_dir, files.join_path(input_dir, str(index)))
            job.start(stream).awaitTermination()
    return job.result()
