"""Readers for raw inputs and sinks for the staging and warehouse tables."""

from tripmart.sources.raw import read_trip_file, read_zone_file, read_zone_csv
from tripmart.sources.tables import read_table, write_table

__all__ = ["read_trip_file", "read_zone_file", "read_zone_csv", "read_table", "write_table"]
