"""Shards of bounded size by extendible hashing.

Every row has a 64-bit address. A directory maps address prefixes to shards: it
starts with one shard for everything, and only a shard over the byte limit
splits in two on the next address bit. Sizes are summed per cell of addresses
first, so the directory is worked out on cells, sixteen bits at a time, and rows
are never counted again for a split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize, table

BITS = 64
STEP = 16


def _prefix(address: str, depth: Column, bits: int = BITS) -> Column:
    """The first ``depth`` of an address's ``bits`` bits."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col(address), (F.lit(bits) - depth).cast("int"))
    )


def assign_shards(rows: DataFrame, size: Column, key: list[str], byte_limit: int) -> DataFrame:
    """``rows`` with ``shard``, the address bits that its rows share, and ``shard_bytes``, its total ``size``.

    A shard exceeds ``byte_limit`` only if it is a single row that does. The
    first half of an address is a hash of the ``key`` columns; the rest follows
    from the row's position, so that even identical rows can be parted. A null
    size counts as 0, null keys hash like any value, and no rows give no shards.
    Columns of ``rows`` that are named like the two new ones are replaced.
    """
    content = F.xxhash64(*key, *(F.col(k).isNull() for k in key))
    position = F.xxhash64(F.monotonically_increasing_id())
    address = content.bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(position.bitwiseAND(F.lit((1 << 32) - 1)))
    addressed = rows.select(F.struct("*").alias("row"), address.alias("address"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    rest = materialize(addressed, "addressed")
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("shard", "shard_bytes")]
    done = []
    for bits in range(STEP, BITS + 1, STEP):
        rest = rest.withColumn("cell", _prefix("address", F.lit(bits)))
        cells = materialize(rest.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "address-cells")
        found = materialize(_directory(cells, bits, byte_limit), "shard-directory")
        done.append(rest.join(found, "cell").select(*kept, "shard", "shard_bytes"))
        if cells.join(found, "cell", "left_anti").isEmpty():
            break
        rest = rest.join(found, "cell", "left_anti")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _directory(cells: DataFrame, bits: int, byte_limit: int) -> DataFrame:
    """The shard of each cell that needs no more than ``bits`` address bits."""
    first = bits - STEP + (bits > STEP)
    depths = F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth")
    buckets = cells.select("cell", "size", "n", depths).withColumn("prefix", _prefix("cell", F.col("depth"), bits))
    sums = buckets.groupBy("depth", "prefix").agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("rows"))
    fits = (F.col("shard_bytes") <= byte_limit) | (F.col("rows") == 1) | (F.col("depth") == BITS)
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    least = F.min(F.struct("depth", "prefix", "shard_bytes")).alias("least")
    return (
        buckets.select("cell", "depth", "prefix")
        .join(sums.where(fits), ["depth", "prefix"])
        .groupBy("cell")
        .agg(least)
        .select("cell", "least.*")
        .select("cell", name.alias("shard"), "shard_bytes")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard below ``path``, each written by one task."""
    named = sharded.withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length("text").cast("long").alias("bytes"), F.xxhash64("text").alias("text_hash")
    )
    return assign_shards(docs, F.col("bytes"), ["doc_id", "text_hash"], 64 << 20).drop("text_hash")
