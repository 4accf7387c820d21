"""Read the stored tables with their declared schemas.

Each table lives as Parquet under one folder, as ``<folder>/<name>.parquet``,
or as a table of a catalog database. Reading Parquet with an explicit schema
means no inference pass and a stable result type; the scan still receives
pushed filters and the pruned column list from Catalyst. Catalog tables are
cast to the declared schema column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan stored table ``name`` with its declared schema.

    ``tables_dir`` is a folder of Parquet tables, or ``catalog:<database>``
    for tables registered in the session catalog.
    """
    schema = schemas.TABLES[name]
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir[len(CATALOG_PREFIX):]
        table = spark.table(f"{database}.{name}" if database else name)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                              for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def mark(spark: SparkSession, path: str, on: bool = True) -> None:
    """Note that a step is done, or with ``on`` false that it is not, in one small file."""
    spark.range(int(on)).coalesce(1).write.mode("overwrite").parquet(path)


def is_marked(spark: SparkSession, path: str) -> bool:
    """Whether :func:`mark` was called there; a call that was stopped does not count."""
    try:
        return not spark.read.schema("id long").parquet(path).isEmpty()
    except AnalysisException:
        return False  # nothing was ever noted there


class Tables:
    """The six stored tables of one deployment, read lazily on demand.

    With ``tenants``, every table is restricted to those usernames; the
    filter reaches the Parquet scan, so other tenants' row groups are skipped
    where the files' statistics allow. Tables that name only a landing path hold
    the rows of paths that the manifest gives to those tenants.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 tenants: Sequence[str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tenants = list(tenants) if tenants else None

    def read(self, name: str) -> DataFrame:
        return self.scoped(read_table(self.spark, self.tables_dir, name))

    def scoped(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, a table or a stream of one, that belong to the chosen tenants."""
        if not self.tenants:
            return df
        if "username" in df.columns:
            return df.where(F.col("username").isin(self.tenants))
        return df.join(self.manifest().select("path").distinct(), "path", "left_semi")

    def income(self) -> DataFrame:
        return self.read("income_days")

    def stores(self) -> DataFrame:
        return self.read("seller_stores")

    def metrics(self) -> DataFrame:
        return self.read("admin_metrics")

    def manifest(self) -> DataFrame:
        return self.read("upload_files")

    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    def requests(self) -> DataFrame:
        return self.read("store_requests")


def tables_of(spark: SparkSession, source: str | Tables) -> Tables:
    """Jobs accept a tables folder (or ``catalog:<database>``) or a ready ``Tables``."""
    return source if isinstance(source, Tables) else Tables(spark, source)
