"""Marketplace funnel, stock and sales analytics on PySpark."""

from shelfpulse.params import Period, ReportParams
from shelfpulse.session import build_session
from shelfpulse.sources.tables import FileSource, JdbcSource, Tables

__all__ = [
    "FileSource",
    "JdbcSource",
    "Period",
    "ReportParams",
    "Tables",
    "build_session",
]
