"""Declared schemas of the stored tables and of intermediate frames.

Money is ``DECIMAL(18,2)`` when stored, so that sums never depend on the
order in which partitions are combined. Sums widen to ``DECIMAL(38,2)``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

INCOME = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("net_income", MONEY),
])

STORES = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("store_create_date", T.DateType()),
    T.StructField("store_account_id", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", MONEY),
])

MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

FILE_LOADS = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("again", T.BooleanType()),
])

RELOAD_ROWS = T.StructType([T.StructField("load_seq", T.LongType()),
                            *[f for f in SHEET_ROWS.fields if f.name != "path"]])

REQUESTS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("store_create_date", T.DateType()),
    T.StructField("store_account_id", T.StringType()),
    T.StructField("new_store_name", T.StringType()),
    T.StructField("new_account_name", T.StringType()),
])

EDIT_LOG = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("prev_store_account_id", T.StringType()),
    T.StructField("new_store_account_id", T.StringType()),
])

DELETE_LOG = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("deleted_store_account_id", T.StringType()),
])

# Stored table name -> declared schema.
TABLES = {
    "file_loads": FILE_LOADS,
    "reload_rows": RELOAD_ROWS,
    "income_days": INCOME,
    "seller_stores": STORES,
    "admin_metrics": METRICS,
    "upload_files": MANIFEST,
    "sheet_rows": SHEET_ROWS,
    "store_requests": REQUESTS,
}
