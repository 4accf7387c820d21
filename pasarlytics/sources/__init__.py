"""Scans and sinks: stored tables, xlsx workbooks, report exports."""
