"""Streaming upsert of pixel exports into the curated samples table.

Each micro-batch of exports is merged into the curated table by ``row_id``
(``pixclass.operators.curated``): a row is replaced only by a later export.
The merge is idempotent and independent of batch order, so a batch replayed
after a failure, exports that arrive late, or input applied twice all leave
the same final table. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixclass.operators import curated
from pixclass.sources.tables import PIXEL_SAMPLES
from pixclass.streaming.common import landing_stream, run_available


def upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge every landed export file into the curated table, then return."""
    stream = landing_stream(spark, landing_dir, PIXEL_SAMPLES, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        curated.merge_exports(batch.sparkSession, table_dir, batch)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_curated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of the curated table (empty before the first merge)."""
    table = curated.read_curated(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], PIXEL_SAMPLES)
    return table
