"""Place rows in shards by a hierarchical weighted hash tree: region, rack, shard.

At each level a row draws one number for every child from its key and the
child's name, weighted so that a child wins in proportion to the shards below
it; the largest draw decides. A draw depends on nothing else, so a child whose
weight grows only takes rows, and rows move only into the subtree whose weight
changed. A shard added to a running system forms a region of its own; so it
takes rows from all others, and no row moves between those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pasarlytics.llm.common import read, saved

SHARDS = 40
ROW_BYTES = 16


@dataclass(frozen=True)
class ShardTree:
    """Regions of racks of shard weights; shards are numbered in order from 0."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a new region."""
        return ShardTree((*self.regions, ((weight,),)))

    def shard_of(self, key: Column) -> Column:
        """The shard of each row, by its key."""
        racks, shards = max(map(len, self.regions)), max(len(rack) for racks in self.regions for rack in racks)
        region = _draw(key, [], [F.lit(float(sum(map(sum, region)))) for region in self.regions])
        rack = _draw(key, [region], [
            _table([sum(region[i]) if i < len(region) else 0 for region in self.regions])[region]
            for i in range(racks)])
        flat = [region[i] if i < len(region) else () for region in self.regions for i in range(racks)]
        place = region * racks + rack
        shard = _draw(key, [region, rack], [
            _table([rack[i] if i < len(rack) else 0 for rack in flat])[place] for i in range(shards)])
        first = [sum(map(len, flat[:i])) for i in range(len(flat))]
        return F.array(*map(F.lit, first))[place] + shard


def _table(values: list[float]) -> Column:
    return F.array(*[F.lit(float(value)) for value in values])


def _draw(key: Column, path: list[Column], weights: list[Column]) -> Column:
    """Number of the child that wins a row below the node at ``path``: the least exponential draw.

    A child of weight 0 is absent.
    """
    draws = []
    for child, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(len(path)), *path, F.lit(child)), 11)
        wait = -F.log((bits + F.lit(0.5)) / F.lit(2.0 ** 53)) / weight
        draws.append(F.when(weight > 0, F.struct(wait.alias("wait"), F.lit(child).alias("child"))))
    return F.least(*draws)["child"] if len(draws) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of each row.

    ``size`` counts a text's UTF-8 bytes and a fixed 16 for the row; a null text
    has none and the checksum 0. ``slot`` numbers the rows of a shard without
    gaps from 0. ``grown_shard`` is the shard after one more is added. Rows with
    the same id share a shard, null ids too. An empty table gives no rows.

    Slots are numbered within each task's rows and then moved up by the counts of
    earlier tasks, so that no shard has to pass through one task.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        tree.shard_of(key).alias("shard"), tree.grown().shard_of(key).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")).withColumn("part", F.shiftright("row", 16)), "sharded-rows")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return rows.withColumn("within", within).join(bases, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot"), "grown_shard")


def run_assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards: 4 regions of 5 racks of 2."""
    placed = assign_shards(read(spark, tables_dir, "documents"), ShardTree.even(4, 5, SHARDS // 20))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
