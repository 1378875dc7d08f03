"""Readers and writers: raw tables, CSV deliveries, the calendar and saved tables."""

from ridecast.sources.tables import read_csv_table, read_table, write_table
from ridecast.sources.calendar import date_spine

__all__ = ["read_table", "read_csv_table", "write_table", "date_spine"]
