"""Continuous register maintenance: requests arrive over time, some late, and the register reflects all of them.

A late request counts as if it had come in time, even if that changes what later
ones did. So a micro-batch replays all requests so far of each tenant that it has
news of, from the register as it was at the start, and stores the replay under its
own number. Of several replays of a tenant the last counts. Register, income,
outcomes and logs are views of the stored replays, so late arrivals correct them
all at once, and a micro-batch that was stopped is simply run again.

Within a tenant, only requests linked by renames are replayed one after the other;
all other groups run side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics import schemas
from pasarlytics.operators import register as R
from pasarlytics.sources.tables import is_marked, mark

BATCH = T.StructField("batch_id", T.LongType())


class StoreRequestStream:
    """State folders and micro-batch logic of the continuous register maintenance."""

    def __init__(self, spark: SparkSession, stores: DataFrame, state_dir: str):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self._first_stores = stores

    def _stores(self) -> DataFrame:
        return self.spark.read.schema(schemas.STORES).parquet(f"{self.state}/first_register")

    def _requests(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schemas.REQUESTS.fields, BATCH])).parquet(f"{self.state}/requests")

    def _all_replays(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*R.FOLD_SCHEMA.fields, BATCH])).parquet(f"{self.state}/replays")

    def initialise(self) -> None:
        """Keep the register as it is now, unless an earlier start did."""
        if is_marked(self.spark, f"{self.state}/seeded"):
            return
        self._first_stores.select(*schemas.STORES.fieldNames()).write.mode("overwrite").parquet(f"{self.state}/first_register")
        for name, schema in (("requests", schemas.REQUESTS), ("replays", R.FOLD_SCHEMA)):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.state}/{name}/batch_id=-1")
        mark(self.spark, f"{self.state}/seeded")

    def process(self, arrived: DataFrame, batch_id: int) -> None:
        arrived.write.mode("overwrite").parquet(f"{self.state}/requests/batch_id={batch_id}")
        requests = self._requests().where(F.col("batch_id") <= batch_id)
        tenants = requests.where(F.col("batch_id") == batch_id).select("username").distinct()
        known = requests.join(tenants, "username", "left_semi").drop("batch_id").dropDuplicates(["request_seq"])
        replayed = R.replay_requests(known, self._stores().join(tenants, "username", "left_semi"))
        replayed.write.mode("overwrite").parquet(f"{self.state}/replays/batch_id={batch_id}")

    def start(self, requests: DataFrame, available_now: bool = True, processing_time: str = "1 minute"):
        """Start the streaming query; with ``available_now`` it stops when caught up."""
        self.initialise()
        writer = requests.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.state}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()

    # -- views of what has arrived ---------------------------------------------

    def replays(self) -> DataFrame:
        """The last replay of each tenant."""
        rows = self._all_replays()
        last = rows.groupBy("username").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, ["username", "batch_id"], "left_semi").drop("batch_id")

    def register(self) -> DataFrame:
        """The store register after all requests."""
        replayed = self._all_replays().select("batch_id").distinct()  # a stopped micro-batch has requests only
        return R.register_after(self.replays(), self._requests().join(replayed, "batch_id", "left_semi"), self._stores())

    def outcomes(self) -> DataFrame:
        """The outcome of every request, corrected by late ones."""
        return R.request_outcomes(self.replays())

    def income(self, income: DataFrame) -> DataFrame:
        """Income as it was stored at the start, under the ids and names that its stores carry now."""
        return R.income_after(self.replays(), income)

    def edit_log(self) -> DataFrame:
        return R.applied_edits(self.replays())

    def delete_log(self) -> DataFrame:
        return R.applied_deletes(self.replays())
