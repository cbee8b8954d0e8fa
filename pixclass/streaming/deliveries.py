"""Deliveries of landing files: when each began and ended, and which lines it added.

A file may be delivered more than once. A new delivery begins where none of the
file's lines arrived for an hour. Lines that arrive in the same clock hour thus
always belong together, so each batch is reduced to one row per file, clock hour and
32,768 line numbers, holding those numbers as a bitmap. These rows are all the state:
about a bit for every line landed, and a large file is spread over many of them.

A delivery is reported by the batch that shows it has ended, by holding lines that
arrived an hour or more after its last one. Reports need lines to land in order of
arrival; ``read_deliveries`` is right in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixclass.functions.times import utc_date
from pixclass.operators import changes
from pixclass.sources.tables import PIXEL_LINES
from pixclass.streaming.common import landing_stream, read_parts, run_available, write_snapshot

HOUR = 3_600_000_000  # microseconds
CELL = ["src_file", "hour", "bucket"]
DELIVERIES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("delivery_no", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("new_lines", T.LongType()),
        T.StructField("days_late", T.IntegerType()),
    ]
)


def arrivals(lines: DataFrame) -> DataFrame:
    """Per file, clock hour and range of line numbers: first and last arrival, and the line numbers as a bitmap."""
    hour = F.floor(F.unix_micros("arrived_at") / F.lit(HOUR))
    return lines.groupBy("src_file", hour.alias("hour"), F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("held"),
    )


def merged(cells: DataFrame, keys: list[str] = CELL) -> DataFrame:
    """Rows of ``arrivals`` with equal ``keys`` as one; merging a row twice changes nothing."""
    return cells.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.bitmap_or_agg("held").alias("held")
    )


def deliveries(cells: DataFrame) -> DataFrame:
    """All deliveries that merged ``arrivals`` show, the unfinished ones as they stand."""
    in_file = Window.partitionBy("src_file").orderBy("hour")
    hours = cells.groupBy("src_file", "hour").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_file))
    hours = hours.withColumn("begins", F.when(pause < HOUR, 0).otherwise(1))
    numbers = hours.select("src_file", "hour", F.sum("begins").over(in_file).alias("delivery_no"))
    parts = merged(cells.join(numbers, ["src_file", "hour"]), ["src_file", "delivery_no", "bucket"])
    so_far = Window.partitionBy("src_file", "bucket").orderBy("delivery_no")
    parts = parts.withColumn("known", F.bitmap_count(F.bitmap_or_agg("held").over(so_far)))
    parts = parts.withColumn("added", F.col("known") - F.lag("known", 1, 0).over(so_far))
    due = F.regexp_extract("src_file", r"\Alanding/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z", 1).try_cast("date")
    return parts.groupBy("src_file", "delivery_no").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum(F.bitmap_count("held")).alias("lines"),
        F.sum("added").alias("new_lines"),
    ).withColumn("days_late", F.date_diff(utc_date("started_at"), due))


def _latest(cells: DataFrame | None) -> int | None:
    """The last arrival in microseconds."""
    return None if cells is None else cells.agg(F.unix_micros(F.max("last_at"))).first()[0]


def delivery_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Report the deliveries that have ended among all landed lines, then return."""
    table = f"{out_dir}/arrivals"

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        changes.append(arrivals(batch), table, batch_id)
        before = _latest(changes.read(session, table, merged, before=batch_id))
        cells = changes.read(session, table, merged, before=batch_id + 1)
        now = _latest(cells)
        # Only files that had an unfinished delivery, or got lines since, can have one that ended now.
        open_files = cells.groupBy("src_file").agg(F.unix_micros(F.max("last_at")).alias("last"))
        if before is not None:
            open_files = open_files.where(F.col("last") + HOUR > before)
        over = F.unix_micros("ended_at") + HOUR
        ended = deliveries(cells.join(open_files.select("src_file"), "src_file", "left_semi")).where(over <= now)
        write_snapshot(ended if before is None else ended.where(over > before), f"{out_dir}/reports", batch_id)
        changes.combine(session, table, merged, before=batch_id + 1)

    query = (
        landing_stream(spark, landing_dir, PIXEL_LINES, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(report)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every delivery reported as ended so far."""
    return read_parts(spark, f"{out_dir}/reports", DELIVERIES)


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """All deliveries so far, with those that have not ended yet."""
    cells = changes.read(spark, f"{out_dir}/arrivals", merged)
    return spark.createDataFrame([], DELIVERIES) if cells is None else deliveries(cells)


# SQL (DuckDB) stating the deliveries of a whole table of lines.
FILE_DELIVERIES_SQL = """
WITH paused AS (
  SELECT src_file, line_no, arrived_at,
         arrived_at - lag(arrived_at) OVER (PARTITION BY src_file ORDER BY arrived_at) < INTERVAL 1 HOUR AS same
  FROM pixel_lines
),
numbered AS (
  SELECT src_file, line_no, arrived_at,
         sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY src_file ORDER BY arrived_at)::BIGINT AS delivery_no
  FROM paused
),
known AS (SELECT *, min(delivery_no) OVER (PARTITION BY src_file, line_no) AS first_no FROM numbered)
SELECT src_file, delivery_no, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(DISTINCT line_no) AS lines,
       count(DISTINCT line_no) FILTER (delivery_no = first_no) AS new_lines,
       date_diff('day', TRY_CAST(regexp_extract(src_file, '^landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 1) AS DATE),
                 min(arrived_at)::DATE)::INTEGER AS days_late
FROM known GROUP BY src_file, delivery_no
"""
