"""Decode settlement workbooks into daily net income.

Input is one row per decoded sheet row (``path, username, sheet, row_no,
cells, error``), the upload manifest and the store register. A file is routed
by the marketplace of the store its manifest row names (the register's
``store_name`` lower-cased, not trimmed): each marketplace exports its own
layout.

Marketplace  sheet               header row                     date column               amount
shopee       Income              first row with a cell matching  Tanggal Dana Dilepaskan   Total Penghasilan
                                 the regex ``No. Pesanan``
tokopedia    Commission Report   first row                      Finish Date               Total Product Amount
                                                                                           minus Service Fee Gross
tiktok       Order details       first row                      Order settled time(UTC)   Total settlement amount

The whole decode is relational. Headers are one aggregate per (path, sheet);
column positions come from ``array_position`` on the header; each data row
picks its cells by position. A workbook sheet holds at most 1,048,576 rows,
so grouping by file can never build an unbounded group: the skew a single
hot tenant brings is spread over its many files.

Rules for bad cells: a blank date (null or empty) drops the row; any other
unreadable date in a counted row rejects the whole file (the accepted date
layouts can be replaced per batch); an amount that is
not a plain decimal counts as null, and a day whose amounts are all null
sums to 0. Sheet rows delivered twice (equal path, sheet and row_no) count
once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.functions.coerce import is_blank_cell, plain_decimal, settlement_date
from pasarlytics.schemas import MONEY_SUM

SHOPEE, TOKOPEDIA, TIKTOK = "shopee", "tokopedia", "tiktok"
MARKETPLACES = (SHOPEE, TOKOPEDIA, TIKTOK)

# Tokopedia commission rows that count: kind A adds its product amount and
# subtracts its fee, kind B only subtracts its fee. Other names are ignored.
TOKOPEDIA_KIND_A = "Biaya Layanan Power Merchant"
TOKOPEDIA_KIND_B = "Biaya Layanan Bebas Ongkir Power Merchant"

# Outcomes of a landed file.
OK, EMPTY, UNMAPPED, UNSUPPORTED, PARSE_ERROR = "ok", "empty", "unmapped", "unsupported", "parse_error"


@dataclass(frozen=True)
class Layout:
    marketplace: str
    sheet: str
    marker: str | None     # header marker regex; None means the first row
    date_column: str
    amount_column: str
    kind_column: str | None = None
    fee_column: str | None = None


LAYOUTS = (
    Layout(SHOPEE, "Income", "No. Pesanan", "Tanggal Dana Dilepaskan", "Total Penghasilan"),
    Layout(TOKOPEDIA, "Commission Report", None, "Finish Date", "Total Product Amount",
           kind_column="Commission Name", fee_column="Service Fee Gross"),
    Layout(TIKTOK, "Order details", None, "Order settled time(UTC)", "Total settlement amount"),
)
LAYOUT_SHEETS = tuple(layout.sheet for layout in LAYOUTS)


def _by_marketplace(pick) -> Column:
    """A CASE over the marketplace column built from one value per layout."""
    expr = None
    for layout in LAYOUTS:
        value = pick(layout)
        if value is None:
            continue
        cond = F.col("marketplace") == layout.marketplace
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _header_rule(sheet: str, marker: str | None) -> Column:
    on_sheet = F.col("sheet") == sheet
    if marker is None:
        return on_sheet
    return on_sheet & F.exists("cells", lambda c: c.rlike(marker))


def header_rows(rows: DataFrame, rule: Column) -> DataFrame:
    """Per (path, sheet): the lowest row matching ``rule`` and its cells.

    The lowest row number is a hash aggregate; the header cells are then
    picked by joining the rows with it on (path, sheet) and keeping the row
    whose number matches. When ``rows`` is already partitioned by (path,
    sheet) neither step shuffles the rows again, and nothing sorts them.
    """
    first = (rows.where(rule).groupBy("path", "sheet")
             .agg(F.min("row_no").alias("header_row_no")))
    # Join on (path, sheet) only, the rows' own partitioning, and pick the
    # header row with a filter; the hash table is built from the per-file side.
    # The filter is written as a difference so that the optimizer keeps it
    # out of the join keys: a third key would re-shuffle every row.
    return (rows.join(first.hint("shuffle_hash"), ["path", "sheet"])
            .where((F.col("row_no") - F.col("header_row_no")) == 0)
            .select("path", "sheet", "header_row_no", F.col("cells").alias("header"))
            .dropDuplicates(["path", "sheet"]))


def find_headers(sheet_rows: DataFrame, sheet: str, marker: str | None = None) -> DataFrame:
    """Header of ``sheet`` in each file: ``path, header_row_no, header``.

    The header is the lowest row whose cells contain a match of ``marker``
    (a case-sensitive regular expression), or the lowest row when no marker
    is given. Null cells never match.
    """
    rows = sheet_rows.where(F.col("sheet") == sheet).select("path", "sheet", "row_no", "cells")
    return header_rows(rows, _header_rule(sheet, marker)).drop("sheet")


def promote_header(sheet_rows: DataFrame, sheet: str, marker: str | None = None) -> DataFrame:
    """Per file with rows in ``sheet``: its header row and the number of data rows.

    A file whose sheet has no matching row reports a null header and 0 rows.
    Rows delivered twice count once.
    """
    on_sheet = (sheet_rows.where(F.col("sheet") == sheet)
                .select("path", "row_no").dropDuplicates(["path", "row_no"]))
    headers = find_headers(sheet_rows, sheet, marker)
    counted = (on_sheet.join(headers.select("path", "header_row_no"), "path", "left")
               .groupBy("path")
               .agg(F.count_if(F.col("row_no") > F.col("header_row_no")).alias("data_rows")))
    return (counted.join(headers, "path", "left")
            .select("path", "header_row_no", "header",
                    F.col("data_rows").cast("bigint").alias("data_rows")))


def layout_headers(rows: DataFrame) -> DataFrame:
    """Headers of all layout sheets at once: ``path, sheet, header_row_no, header``."""
    rule = None
    for layout in LAYOUTS:
        r = _header_rule(layout.sheet, layout.marker)
        rule = r if rule is None else rule | r
    return header_rows(rows, rule)


def file_routes(sheet_rows: DataFrame, manifest: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per landed file with its manifest row and register match.

    Columns: path, username (uploader), has_error, file_seq, owner and
    store_account_id (the manifest's), uploaded_at, in_manifest, store_matches, store_name,
    account_name, marketplace.
    """
    # Group by (path, username) first: string keys keep this a hash aggregate
    # that combines map-side, where min(username) over all sheet rows would
    # need a sort-based aggregate. The result has one row per file.
    per_uploader = sheet_rows.groupBy("path", "username").agg(
        F.max(F.col("error").isNotNull()).alias("has_error"))
    files = per_uploader.groupBy("path").agg(
        F.min("username").alias("username"), F.max("has_error").alias("has_error"))
    owners = manifest.select("path", "file_seq", F.col("username").alias("_owner"),
                             "store_account_id", "uploaded_at")
    register = stores.select(F.col("username").alias("_owner"), "store_account_id",
                             "store_name", "account_name")
    matches = (owners.join(register, ["_owner", "store_account_id"])
               .groupBy("path")
               .agg(F.count(F.lit(1)).alias("store_matches"),
                    F.max("store_name").alias("store_name"),
                    F.max("account_name").alias("account_name")))
    return (files.join(owners, "path", "left")
            .join(matches, "path", "left")
            .select("path", "username", "has_error", "file_seq", F.col("_owner").alias("owner"),
                    "store_account_id", "uploaded_at",
                    F.col("_owner").isNotNull().alias("in_manifest"),
                    F.coalesce("store_matches", F.lit(0)).alias("store_matches"),
                    "store_name", "account_name",
                    F.lower("store_name").alias("marketplace")))


class SettlementBatch:
    """The shared plan of one batch of landed files.

    Status, daily rows and per-layout results all derive from the frames
    built here, so a job that writes several of them can persist the few
    per-file frames once and reuse them.
    """

    def __init__(self, sheet_rows: DataFrame, manifest: DataFrame, stores: DataFrame,
                 date_formats: Sequence[str] | None = None):
        self.sheet_rows = sheet_rows
        self.date_formats = date_formats
        self.routes = file_routes(sheet_rows, manifest, stores)
        # The one shuffle of cell data: rows of the layout sheets, clustered
        # by file and sheet. Header search, de-duplication, day sums and the
        # per-file check all run on this partitioning without moving rows again.
        self.layout_rows = (sheet_rows.where(F.col("sheet").isin(*LAYOUT_SHEETS))
                            .select("path", "sheet", "row_no", "cells")
                            .repartition("path", "sheet"))
        self._days: DataFrame | None = None
        self._layouts: DataFrame | None = None

    def use_day_rows(self, days: DataFrame) -> None:
        """Reuse materialised day rows (for example read back from a staging table)."""
        self._days = days

    def materialize(self, spark, path: str) -> None:
        """Write the per-file routes and layouts and the day rows under ``path`` and read them back.

        All are small (one row per file, one per file and day); every later
        output of the batch (status, settlements, merge) then reads them
        instead of decoding the sheet rows again.
        """
        routes = self.routes
        routes.write.mode("overwrite").parquet(f"{path}/routes")
        self.routes = spark.read.schema(routes.schema).parquet(f"{path}/routes")
        layouts = self._build_layouts()
        layouts.write.mode("overwrite").parquet(f"{path}/layouts")
        self._layouts = spark.read.schema(layouts.schema).parquet(f"{path}/layouts")
        days = self.day_rows()
        days.write.mode("overwrite").parquet(f"{path}/days")
        self._days = spark.read.schema(days.schema).parquet(f"{path}/days")

    # -- per-file layout ---------------------------------------------------

    def layouts(self) -> DataFrame:
        """Routed files joined to their layout sheet's header and column positions."""
        if self._layouts is None:
            self._layouts = self._build_layouts()
        return self._layouts

    def _build_layouts(self) -> DataFrame:
        routed = (self.routes
                  .where(F.col("in_manifest") & (F.col("store_matches") == 1) & ~F.col("has_error")
                         & F.col("marketplace").isin(*MARKETPLACES))
                  .select("path", "marketplace",
                          _by_marketplace(lambda l: F.lit(l.sheet)).alias("sheet")))
        headers = layout_headers(self.layout_rows)
        joined = routed.join(headers, ["path", "sheet"], "left")

        def pos(name_of) -> Column:
            return F.coalesce(_by_marketplace(
                lambda l: F.array_position("header", name_of(l)) if name_of(l) else None),
                F.lit(0))

        with_pos = joined.select(
            "path", "sheet", "marketplace", "header_row_no",
            pos(lambda l: l.date_column).alias("date_pos"),
            pos(lambda l: l.amount_column).alias("amount_pos"),
            pos(lambda l: l.kind_column).alias("kind_pos"),
            pos(lambda l: l.fee_column).alias("fee_pos"),
        )
        needs_kind = F.col("marketplace") == TOKOPEDIA
        columns_ok = ((F.col("date_pos") > 0) & (F.col("amount_pos") > 0)
                      & (~needs_kind | ((F.col("kind_pos") > 0) & (F.col("fee_pos") > 0))))
        return with_pos.withColumn("layout_ok", F.col("header_row_no").isNotNull() & columns_ok)

    # -- row decoding ------------------------------------------------------

    def day_rows(self) -> DataFrame:
        """Per (path, date): net income, plus a file flag for unreadable dates.

        Columns: path, marketplace, date, net_income, file_rejected.
        """
        if self._days is not None:
            return self._days
        layouts = self.layouts().where("layout_ok")
        # Rows are already clustered by (path, sheet); a shuffled hash join
        # built on the per-file layouts keeps them in place and unsorted.
        rows = (self.layout_rows
                .join(layouts.hint("shuffle_hash"), ["path", "sheet"])
                .where(F.col("row_no") > F.col("header_row_no")))

        def cell(pos: str) -> Column:
            return F.when(F.col(pos) > 0, F.try_element_at("cells", F.col(pos).cast("int")))

        kind = cell("kind_pos")
        amount = plain_decimal(cell("amount_pos"))
        fee = F.coalesce(plain_decimal(cell("fee_pos")), F.lit(0))
        is_tokopedia = F.col("marketplace") == TOKOPEDIA
        counted = ~is_tokopedia | kind.isin(TOKOPEDIA_KIND_A, TOKOPEDIA_KIND_B)
        net = (F.when(~is_tokopedia, amount)
               .when(kind == TOKOPEDIA_KIND_A, F.coalesce(amount, F.lit(0)) - fee)
               .otherwise(-fee))
        date_text = cell("date_pos")
        narrow = (rows.where(counted & ~is_blank_cell(date_text))
                  .select("path", "sheet", "row_no", "marketplace",
                          settlement_date(date_text, self.date_formats).alias("date"),
                          net.alias("net")))
        # The marketplace is fixed per file; keeping it in the key leaves only
        # fixed-width buffers, so the de-duplication is a hash aggregate.
        unique_rows = narrow.dropDuplicates(["path", "sheet", "row_no", "marketplace"])
        per_day = (unique_rows.groupBy("path", "sheet", "marketplace", "date")
                   .agg(F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_SUM).alias("net_income")))
        this_file = Window.partitionBy("path", "sheet")
        return per_day.select(
            "path", "marketplace", "date", "net_income",
            F.max(F.col("date").isNull()).over(this_file).alias("file_rejected"))

    def daily_income(self, marketplace: str | None = None) -> DataFrame:
        """``path, date, net_income`` of files that decode cleanly."""
        days = self.day_rows().where(~F.col("file_rejected"))
        if marketplace is not None:
            days = days.where(F.col("marketplace") == marketplace)
        return days.select("path", "date", "net_income")

    # -- outcomes ----------------------------------------------------------

    def status(self) -> DataFrame:
        """One outcome per landed file: ok, empty, unmapped, unsupported, parse_error."""
        per_file = (self.day_rows().groupBy("path")
                    .agg(F.max("file_rejected").alias("file_rejected"),
                         F.count_if(F.col("date").isNotNull()).alias("n_days")))
        layouts = self.layouts().select("path", "layout_ok")
        files = (self.routes.join(layouts, "path", "left").join(per_file, "path", "left"))
        outcome = (
            F.when(~F.col("in_manifest") | (F.col("store_matches") != 1), F.lit(UNMAPPED))
            .when(~F.col("marketplace").isin(*MARKETPLACES), F.lit(UNSUPPORTED))
            .when(F.col("has_error") | ~F.coalesce("layout_ok", F.lit(False))
                  | F.coalesce("file_rejected", F.lit(False)), F.lit(PARSE_ERROR))
            .when(F.coalesce("n_days", F.lit(0)) == 0, F.lit(EMPTY))
            .otherwise(F.lit(OK)))
        return files.select(
            "path", "username", "store_account_id", outcome.alias("outcome"),
            F.when(outcome == OK, F.col("n_days")).otherwise(F.lit(0)).cast("int").alias("days"))

    def settlements(self) -> DataFrame:
        """Daily income of every ok file, tagged with manifest and register fields.

        The tenant and account are those of the register row the manifest
        names (an exact match), so they equal the manifest's.
        """
        files = self.routes.select("path", "file_seq", F.col("owner").alias("username"),
                                   "store_account_id", "store_name", "account_name")
        return (self.daily_income().join(files, "path")
                .select("path", "file_seq", "username", "store_account_id", "store_name",
                        "account_name", "date", "net_income"))
