"""What sellers can mend in their uploads: cells that were left out, and files given to the wrong store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions.coerce import is_blank_cell, plain_decimal
from pasarlytics.operators.settlements import (
    LAYOUTS, MARKETPLACES, OK, TOKOPEDIA, TOKOPEDIA_KIND_A, TOKOPEDIA_KIND_B, SettlementBatch)
from pasarlytics.schemas import MONEY_SUM
from pasarlytics.session import run_dir

OTHER_COMMISSION, NO_DATE, NO_AMOUNT, BAD_AMOUNT = "other_commission", "no_date", "no_amount", "bad_amount"


def ignored_cells(batch: SettlementBatch) -> DataFrame:
    """Cells of ok files that add nothing to income: ``path, username, store_account_id, row_no, column_name, cell_text, reason``.

    A row of an uncounted commission or without a date gives one cell; any other
    row gives each amount that should count but is blank or not a plain number.
    """
    ok = batch.status().where(F.col("outcome") == OK).select("path")
    files = (batch.layouts().where("layout_ok").join(ok, "path", "left_semi")
             .join(batch.routes.select("path", F.col("owner").alias("username"), "store_account_id"), "path"))
    rows = (batch.layout_rows.join(files.hint("shuffle_hash"), ["path", "sheet"])
            .where(F.col("row_no") > F.col("header_row_no")))

    def cell(kind: str, reason: Column) -> Column:
        """A finding in the column that the layout has for ``kind`` (date, amount, ...)."""
        position = F.col(f"{kind}_pos").cast("int")
        name = F.coalesce(*[F.when(F.col("marketplace") == layout.marketplace, getattr(layout, f"{kind}_column"))
                            for layout in LAYOUTS])
        text = F.when(position > 0, F.try_element_at("cells", position))
        return F.struct(name.alias("column_name"), text.alias("cell_text"), reason.alias("reason"))

    def text(kind: str) -> Column:
        return cell(kind, F.lit(None).cast("string"))["cell_text"]

    def amount(kind: str, counts: Column) -> Column:
        reason = F.when(is_blank_cell(text(kind)), NO_AMOUNT).when(plain_decimal(text(kind)).isNull(), BAD_AMOUNT)
        return F.when(counts & reason.isNotNull(), cell(kind, reason))

    is_tokopedia = F.col("marketplace") == TOKOPEDIA
    commission = F.coalesce(text("kind"), F.lit(""))
    found = (F.when(is_tokopedia & ~commission.isin(TOKOPEDIA_KIND_A, TOKOPEDIA_KIND_B),
                    F.array(cell("kind", F.lit(OTHER_COMMISSION))))
             .when(is_blank_cell(text("date")), F.array(cell("date", F.lit(NO_DATE))))
             .otherwise(F.array(amount("amount", ~is_tokopedia | (commission == TOKOPEDIA_KIND_A)), amount("fee", is_tokopedia))))
    return (rows.select("path", "username", "store_account_id", "row_no", F.explode(found).alias("found"))
            .where("found is not null").select("path", "username", "store_account_id", "row_no", "found.*")
            .dropDuplicates(["path", "row_no", "column_name"]))


def suggest_file_stores(batch: SettlementBatch, stores: DataFrame) -> DataFrame:
    """Registered stores that each failed file would fit: ``path, username, store_account_id, outcome, given_id, days, net_income, only_one``.

    Only stores of tenants who uploaded the file count. Which store it is matters
    only by its marketplace, so each failed file is decoded once for each of them.
    What later steps read more than once is written to the work folder first.
    """
    spark = stores.sparkSession
    work_path = run_dir(spark, "suggest_file_stores")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_path}/{name}")

    batch.materialize(spark, f"{work_path}/decoded")
    failed = kept(batch.status().where(F.col("outcome") != OK)
                  .select("path", "outcome", F.col("store_account_id").alias("given_id")), "failed")
    rows = kept(batch.sheet_rows.join(failed.select("path"), "path", "left_semi"), "failed_rows")
    tries = F.array(*map(F.lit, MARKETPLACES))

    def tried(marketplace: Column) -> Column:
        return F.concat(marketplace, F.lit(":"), "path")

    trial = rows.withColumn("marketplace", F.explode(tries)).withColumn("path", tried(F.col("marketplace"))).drop("marketplace")
    manifest = failed.select(F.col("path").alias("file"), "path", F.explode(tries).alias("store_account_id")).select(
        "file", tried(F.col("store_account_id")).alias("path"), F.lit(0).cast("long").alias("file_seq"),
        F.lit("").alias("username"), "store_account_id", F.lit(None).cast("timestamp_ntz").alias("uploaded_at"))
    register = spark.createDataFrame(
        [("", name, name, name) for name in MARKETPLACES],
        "username string, store_account_id string, store_name string, account_name string")
    trials = SettlementBatch(trial, manifest, register, batch.date_formats)
    trials.materialize(spark, f"{work_path}/tried")
    fits = (trials.daily_income().groupBy("path")
            .agg(F.count(F.lit(1)).cast("int").alias("days"), F.sum("net_income").cast(MONEY_SUM).alias("net_income"))
            .join(manifest.select("path", F.col("file").alias("_file"), F.col("store_account_id").alias("marketplace")), "path")
            .select(F.col("_file").alias("path"), "marketplace", "days", "net_income"))
    # An id that a tenant has registered twice names no store.
    known = (stores.groupBy("username", "store_account_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.lower("store_name")).alias("marketplace"))
             .where("n = 1").drop("n"))
    found = (rows.select("path", "username").distinct().join(fits, "path").join(known, ["username", "marketplace"])
             .join(failed, "path"))
    alone = found.groupBy("path").agg((F.count(F.lit(1)) == 1).alias("only_one"))
    return found.join(alone, "path").select("path", "username", "store_account_id", "outcome", "given_id", "days",
                                            "net_income", "only_one")
