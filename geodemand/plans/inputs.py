"""Input table access and the preprocessing steps shared by most jobs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from geodemand.operators import cleaning, matching
from geodemand.operators.site_index import SiteIndex
from geodemand.sources.line_tables import unpack_lines
from geodemand.sources.map_file import read_city_map
from geodemand.sources.tables import MAP_COLUMNS, read_table
from geodemand.storage import materialize, scratch_folder


class InputTables:
    """Provides access to one city's tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_table(self._spark, self._data_dir, name)

    def files(self, name: str) -> str:
        """Unpack a table of text lines into files in a scratch directory and return its path."""
        return unpack_lines(self.table(name), scratch_folder(self._spark, name))

    def stations(self) -> DataFrame:
        """Return the fire stations with complete records from the city map."""
        return cleaning.stations(self.table("city_map"))

    def new_stations(self) -> DataFrame:
        """Return the fire stations with complete records from the updated city map, which is supplied as CSV."""
        return cleaning.stations(
            read_city_map(self._spark, self.files("map_lines"), MAP_COLUMNS)
        )

    @functools.cached_property
    def station_index(self) -> SiteIndex:
        """Spatial index of the stations for nearest-neighbour joins."""
        return SiteIndex(self.stations())

    def calls(self) -> DataFrame:
        """Return the raw call log."""
        return self.table("call_log")

    def clean_calls(self) -> DataFrame:
        """Return the cleaned call log."""
        return cleaning.clean_calls(self.calls())

    def local_calls(self) -> DataFrame:
        """Return the cleaned calls located in or near the city, each with its home station."""
        return matching.with_home_station(self.clean_calls(), self.station_index)

    def matches(self) -> DataFrame:
        """Match the calls in the log to their nearest stations."""
        return matching.match_calls(self.calls(), self.station_index)

    def counts(self) -> DataFrame:
        """Return the monthly counts, materialized so that repeated reads do not recompute them."""
        return materialize(matching.count_by_month(self.matches()), "counts")
