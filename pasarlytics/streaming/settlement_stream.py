"""Continuous settlement load.

Decoded sheet rows and manifest rows land over time in two folders, in any
order and split in any way. One streaming query reads both as file streams with
declared schemas. For each micro-batch it

1. keeps the arrived rows, under the number of the micro-batch;
2. takes every file of which something arrived, together with what earlier
   micro-batches kept of it, and decodes it as the batch load does. So rows that
   arrive late correct the file's days, and an error row withdraws them;
3. stores the file's outcome and days. Of several decodes of a file, the last counts;
4. merges the income table as it was at the start with the current days of each
   touched month, and stores that month as a new version.

A micro-batch writes only to folders of its own number and replaces nothing
else. One that was stopped part-way runs again under the same number and writes
them anew, so a stop at any point loses and repeats nothing. Its version list
comes last: readers see a month's new version only when it is complete.

A micro-batch reads its own rows, the earlier micro-batches that hold rows of the
same files, the touched months, and the list of files (one narrow row per file and
decode).

Each micro-batch adds a folder to every table. :meth:`SettlementStream.compacted`
merges them into a new state folder, from which the stream then goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasarlytics import schemas
from pasarlytics.operators import income_merge
from pasarlytics.operators.settlements import SettlementBatch
from pasarlytics.sources.tables import is_marked, mark

BATCH = T.StructField("batch_id", T.LongType())
MONTH = T.StructField("month", T.DateType())

# A file of which only the manifest row has arrived has no outcome yet.
FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("months", T.ArrayType(T.DateType())),
])
STATUS_COLUMNS = ("path", "username", "store_account_id", "outcome", "days")

# A row without date says that the file was decoded again and may lack days it had in that month.
DAYS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("net_income", schemas.MONEY_SUM),
])


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *fields])


class SettlementStream:
    """State folders and micro-batch logic of the continuous settlement load."""

    #: What lands, and the columns of each kind.
    KINDS = {"row": schemas.SHEET_ROWS, "file": schemas.MANIFEST}
    #: Further tables that micro-batches keep, without the number of the micro-batch.
    LISTS: dict[str, T.StructType] = {}

    def __init__(self, spark: SparkSession, stores: DataFrame, base_income: DataFrame,
                 state_dir: str, checkpoint: str | None = None):
        self.spark = spark
        self.stores = stores
        self.state = state_dir.rstrip("/")
        self.checkpoint = checkpoint or f"{self.state}/checkpoint"
        self._base_income = base_income

    # -- tables ------------------------------------------------------------

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.state}/{name}")

    def _write(self, df: DataFrame, name: str, batch_id: int, by_month: bool = False) -> None:
        writer = df.write.mode("overwrite")
        if by_month:
            writer = writer.partitionBy("month")
        writer.parquet(f"{self.state}/{name}/batch_id={batch_id}")

    def _versions(self) -> DataFrame:
        """The latest version of each month; bounded by the calendar."""
        return (self._read("versions", _with(T.StructType([MONTH]), BATCH))
                .groupBy("month").agg(F.max("batch_id").alias("batch_id")))

    def _merged_income(self, versions: DataFrame) -> DataFrame:
        return self._read("income", _with(schemas.INCOME, BATCH, MONTH)).join(
            versions, ["batch_id", "month"], "left_semi")

    def income(self) -> DataFrame:
        """The stored income table: merged months, and all others as they were at the start."""
        versions = F.broadcast(self._versions())
        merged = self._merged_income(versions)
        untouched = self._read("base_income", _with(schemas.INCOME, MONTH)).join(
            versions, "month", "left_anti")
        return merged.select(*income_merge.INCOME_COLUMNS).unionByName(
            untouched.select(*income_merge.INCOME_COLUMNS))

    def status(self) -> DataFrame:
        """The outcome of every landed file by all that has arrived of it."""
        last = F.max_by(F.struct(*STATUS_COLUMNS), "batch_id").alias("last")
        return (self._read("files", _with(FILES, BATCH)).groupBy("path").agg(last)
                .select("last.*").where(F.col("outcome").isNotNull()))

    def initialise(self) -> None:
        """Copy the income table by month, unless an earlier start finished that."""
        seeded = f"{self.state}/seeded"
        if is_marked(self.spark, seeded):
            return
        (self._base_income.select(*income_merge.INCOME_COLUMNS, F.trunc("date", "month").alias("month"))
         .write.mode("overwrite").partitionBy("month").parquet(f"{self.state}/base_income"))
        for name, schema, by_month in (("files", FILES, False), ("versions", T.StructType([MONTH]), False),
                                       ("days", _with(DAYS, MONTH), True),
                                       ("income", _with(schemas.INCOME, MONTH), True),
                                       *((name, schema, False) for name, schema in self.LISTS.items()),
                                       *((f"landed/{kind}", schema, False) for kind, schema in self.KINDS.items())):
            self._write(self.spark.createDataFrame([], schema), name, -1, by_month)
        mark(self.spark, seeded)

    # -- one micro-batch ----------------------------------------------------

    def process(self, events: DataFrame, batch_id: int) -> None:
        self._keep(events, batch_id)
        self._write(self._arrived(batch_id), "arrived", batch_id)
        arrived = self._read(f"arrived/batch_id={batch_id}", T.StructType([FILES["path"], FILES["months"], BATCH]))
        # One number for each micro-batch: small however many rows and files they hold.
        batches = F.broadcast(arrived.select("batch_id").distinct())
        paths = arrived.select("path").distinct()

        landed = {kind: self._landed(kind, batches).join(paths, "path", "left_semi") for kind in self.KINDS}
        batch = SettlementBatch(landed["row"], landed["file"].distinct(), self.stores)
        batch.materialize(self.spark, f"{self.state}/decoded/batch_id={batch_id}")
        self._store(batch.settlements(), paths.join(batch.status(), "path", "left"), arrived, batch_id)

    def _keep(self, events: DataFrame, batch_id: int) -> None:
        """Write what arrived, each kind with its own columns."""
        for kind, schema in self.KINDS.items():
            self._write(events.where(F.col("kind") == kind).select(*schema.fieldNames()), f"landed/{kind}", batch_id)

    def _landed(self, kind: str, batches: DataFrame) -> DataFrame:
        """What the given micro-batches kept of one kind."""
        schema = self.KINDS[kind]
        return (self._read(f"landed/{kind}", _with(schema, BATCH)).join(batches, "batch_id", "left_semi")
                .select(*schema.fieldNames()))

    def _store(self, settled: DataFrame, outcomes: DataFrame, arrived: DataFrame, batch_id: int) -> None:
        """Store days, merged months and outcomes; ``arrived`` has the months of earlier decodes."""
        self._store_days(settled, arrived, batch_id)
        self._merge(batch_id)
        months = (self._read(f"days/batch_id={batch_id}", _with(DAYS, MONTH))
                  .groupBy("path").agg(F.collect_set("month").alias("months")))
        self._write(outcomes.join(months, "path", "left").select(*FILES.fieldNames()), "files", batch_id)

    def _arrived(self, batch_id: int) -> DataFrame:
        """Files with news, once for each micro-batch that holds something of them."""
        paths = [self._read(f"landed/{kind}/batch_id={batch_id}", T.StructType([FILES["path"]]))
                 for kind in ("row", "file")]
        now = paths[0].unionByName(paths[1]).distinct()
        earlier = self._read("files", _with(FILES, BATCH)).where(F.col("batch_id") < batch_id)
        return (earlier.select("path", "months", "batch_id").join(now, "path", "left_semi")
                .unionByName(now.withColumn("batch_id", F.lit(batch_id).cast("long")), allowMissingColumns=True))

    def _store_days(self, settled: DataFrame, arrived: DataFrame, batch_id: int) -> None:
        days = settled.select(*DAYS.fieldNames(), F.trunc("date", "month").alias("month"))
        redone = arrived.select("path", F.explode("months").alias("month")).distinct()
        self._write(days.unionByName(redone, allowMissingColumns=True), "days", batch_id, by_month=True)

    def _merge(self, batch_id: int) -> None:
        """Store a new version of every month in which a file of this micro-batch has or had days."""
        touched = self._read(f"days/batch_id={batch_id}", _with(DAYS, MONTH)).select("month").distinct()
        months = F.broadcast(touched)  # bounded by the calendar
        current = self._current(self._read("days", _with(DAYS, BATCH, MONTH)).where(F.col("batch_id") <= batch_id)
                                .join(months, "month", "left_semi"))
        base = self._read("base_income", _with(schemas.INCOME, MONTH)).join(months, "month", "left_semi")
        merged = income_merge.upsert_income(base.select(*income_merge.INCOME_COLUMNS), current)
        self._write(merged.withColumn("month", F.trunc("date", "month")), "income", batch_id, by_month=True)
        self._write(touched.coalesce(1), "versions", batch_id)

    @staticmethod
    def _current(days: DataFrame) -> DataFrame:
        """The days of each file's last decode that touched their month."""
        # A file's days of one month, over its decodes: a small group whatever the tables hold.
        decodes = Window.partitionBy("path", "month")
        return (days.withColumn("_last", F.max("batch_id").over(decodes))
                .where((F.col("batch_id") == F.col("_last")) & F.col("date").isNotNull()))

    # -- upkeep --------------------------------------------------------------

    def compacted(self, state_dir: str) -> SettlementStream:
        """The same state in the new folder ``state_dir``, with one folder a table and few large files.

        Stop the stream first, and start the returned one in its place: it goes on
        from the same checkpoint. Readers keep the old folder, in which nothing
        changes. Once none is left it may go, all but its ``checkpoint``. A call that
        was stopped can be repeated. Of decodes only the last is kept, so that days
        which later ones replaced take no more room.

        The merged folders have the number -1, which no micro-batch has. So one that
        was stopped, or not yet noted as done, runs again beside them and counts as later.
        """
        new = type(self)(self.spark, self.stores, self._base_income, state_dir, self.checkpoint)
        if is_marked(self.spark, f"{new.state}/seeded"):
            return new
        files = self._read("files", _with(FILES, BATCH))
        last = F.max_by(F.struct(*FILES.fieldNames()), "batch_id").alias("last")
        finished = F.broadcast(files.select("batch_id").distinct())
        days = self._read("days", _with(DAYS, BATCH, MONTH)).join(finished, "batch_id", "left_semi")
        versions = self._versions()
        for name, df in {
            "files": files.groupBy("path").agg(last).select("last.*"),
            "versions": versions.select("month"),
            **{f"landed/{kind}": self._read(f"landed/{kind}", schema).select(*schema.fieldNames())
               for kind, schema in self.KINDS.items()},
            **{name: self._read(name, schema).select(*schema.fieldNames()).distinct() for name, schema in self.LISTS.items()},
        }.items():
            new._write(df.hint("rebalance"), name, -1)
        for name, schema, df in (("days", DAYS, self._current(days)),
                                 ("income", schemas.INCOME, self._merged_income(F.broadcast(versions)))):
            new._write(df.select(*schema.fieldNames(), "month").hint("rebalance", "month"), name, -1, by_month=True)
        base = self._read("base_income", _with(schemas.INCOME, MONTH))
        base.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{new.state}/base_income")
        mark(self.spark, f"{new.state}/seeded")
        return new

    def stored_files(self) -> DataFrame:
        """``table``, ``files`` and ``rows``: how many files and rows each stored table has."""
        out = None
        for name in ("files", "versions", "days", "income", "base_income", *self.LISTS, *(f"landed/{kind}" for kind in self.KINDS)):
            rows = self._read(name, T.StructType([])).select(F.input_file_name().alias("file"))
            counted = rows.groupBy("file").count().agg(F.count("*").alias("files"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
            counted = counted.select(F.lit(name).alias("table"), "files", "rows")
            out = counted if out is None else out.unionByName(counted)
        return out

    # -- running -------------------------------------------------------------

    def events(self, streams: dict[str, DataFrame]) -> DataFrame:
        """The landing streams, one of each kind, as one stream of tagged events."""
        columns = {field.name: field for schema in self.KINDS.values() for field in schema.fields}
        out = None
        for kind, stream in streams.items():
            tagged = stream.select(F.lit(kind).alias("kind"), *[
                F.col(name) if name in stream.columns else F.lit(None).cast(field.dataType).alias(name)
                for name, field in columns.items()])
            out = tagged if out is None else out.unionByName(tagged)
        return out

    def start(self, *streams: DataFrame, available_now: bool = True, processing_time: str = "1 minute"):
        """Start the streaming query over one stream of each kind, in the order of ``KINDS``.

        With ``available_now`` it stops when caught up.
        """
        self.initialise()
        writer = (self.events(dict(zip(self.KINDS, streams, strict=True))).writeStream
                  .foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time))
        return writer.start()


def read_landing(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """A file stream over one landing table in ``folder``: Parquet files, or folders of them, under its name."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
