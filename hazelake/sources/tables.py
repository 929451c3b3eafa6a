"""The lake: landed inputs of one deployment and the tables built from them.

Inputs are Parquet tables standing for the landed files (one folder per
deployment): `aq_raw_readings` holds the export lines with their header
already applied and the path of their file, `aq_stations` the metadata
lines, `aq_uploads` the landing log and `aq_dashboard_views` the saved
dashboard filters. Built tables go to a shared folder (see
`hazelake.session.lake_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelake import session as _session
from hazelake.functions import is_csv_path

RAW_TABLE = "aq_raw_readings"
STATIONS_TABLE = "aq_stations"
UPLOADS_TABLE = "aq_uploads"
VIEWS_TABLE = "aq_dashboard_views"
DELIVERED_TABLE = "aq_delivered_files"


class Lake:
    """Named inputs under `data_dir` and the folder for built tables."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = _session.configure(spark)
        self.data_dir = data_dir.rstrip("/")
        self._root = root

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = _session.lake_root(self.spark, self.data_dir)
        return self._root

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stream_path(self, name: str) -> str:
        """Pattern that only this input matches, for a file stream (which needs
        a folder or a pattern rather than a single file)."""
        return f"{self.data_dir}/{name}.parque[t]"

    def read_input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.input_path(name))

    def raw_lines(self, view: str = "aqi_ext") -> DataFrame:
        """Export lines of finished `.csv` files, registered as `view`.

        The view is defined over the files in place (nothing is copied), and
        lines of unfinished uploads such as `.csv.part` are left out, as a
        `*.csv` file pattern would leave them out of a folder scan.
        """
        self.read_input(RAW_TABLE).where(is_csv_path("source_file")).createOrReplaceTempView(view)
        return self.spark.table(view)

    def stations(self) -> DataFrame:
        return self.read_input(STATIONS_TABLE)

    def uploads(self) -> DataFrame:
        return self.read_input(UPLOADS_TABLE)

    def dashboard_views(self) -> DataFrame:
        return self.read_input(VIEWS_TABLE)

    def delivered_files(self) -> DataFrame:
        return self.read_input(DELIVERED_TABLE)
