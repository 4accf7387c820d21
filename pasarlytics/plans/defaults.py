"""Default report parameters of the shipped jobs.

Scheduled runs pass their own values; these defaults describe the standard
reporting period the jobs are documented and tested with.
"""

import datetime as dt

REPORT_DATE = dt.date(2024, 11, 15)        # "today" of the reports
REPORT_YEAR = 2024
REPORT_MONTH = 10
REPORT_QUARTER = 3
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2024, 12, 31)
BROWSE_START = dt.date(2024, 6, 1)
BROWSE_END = dt.date(2024, 6, 30)
EXPORT_START = dt.date(2024, 10, 1)
EXPORT_END = dt.date(2024, 10, 31)

# Metric types of the reports: visitors, orders and sales in rupiah.
VISITORS, ORDERS, SALES = "Pengunjung", "Pesanan", "Penjualan"
REPORT_METRICS = (VISITORS, ORDERS, SALES)

# Generic comparison: October 2024 against September 2024.
CURRENT_RANGE = (dt.date(2024, 10, 1), dt.date(2024, 10, 31))
PREVIOUS_RANGE = (dt.date(2024, 9, 1), dt.date(2024, 9, 30))

# Two caller-chosen slices: the first half of October and of September 2024.
FRAME_CURRENT = (dt.date(2024, 10, 1), dt.date(2024, 10, 15))
FRAME_PREVIOUS = (dt.date(2024, 9, 1), dt.date(2024, 9, 15))

LATE_MIN_DAYS = 30

YEAR_REPORT_DATE = dt.date(2025, 1, 15)    # "today" of the yearly report
SELECTION_START = dt.date(2024, 3, 1)
SELECTION_END = dt.date(2024, 6, 30)
SELECTED_MARKETPLACE = "Shopee"
GAP_MIN_DAYS = 7
