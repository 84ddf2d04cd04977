"""A date-partitioned table that supports atomically overwriting any set of partitions."""

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.constraints import conform_to_schema
from freshet.schemas import TableSpec
from freshet.sources.literals import literal_table
from freshet.storage.folders import Folder, Journal
from freshet.storage.workspace import make_unique_name


class DatePartitionedTable:
    """A table whose commits map every date to its partition folder. Files are never modified or deleted."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, date_column: str
    ):
        self.spark = spark
        self.spec = spec
        self.date_column = date_column
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.commits = Journal(spark, self.folder.path_of("commits"))

    def exists(self) -> bool:
        return self.commits.last >= 0

    def folders(self) -> dict[date, str]:
        """Return the current path of each non-empty partition, keyed by date."""
        partition_paths = self.commits.newest().get("folders", {})
        return {
            date.fromisoformat(day): self.folder.path_of(path)
            for day, path in partition_paths.items()
        }

    def notes(self) -> dict[str, Any]:
        """Return the writer-supplied metadata from the latest commit."""
        return self.commits.newest().get("notes", {})

    def read(self) -> DataFrame:
        paths = self.folders().values()
        if not paths:
            return literal_table(self.spark, self.spec.types, [])
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def replace_dates(
        self, df: DataFrame, cleared: Collection[date] = (), **metadata: Any
    ) -> None:
        """Overwrite the date partitions present in ``df``, and drop any others listed in ``cleared``."""
        data_dir = f"data/{make_unique_name('dates')}"
        conformed_df = conform_to_schema(df, self.spec, not_null=[self.date_column])
        conformed_df.withColumn("date", F.col(self.date_column)).write.parquet(
            self.folder.path_of(data_dir), partitionBy="date"
        )
        partition_paths = self.commits.newest().get("folders", {})
        for day in cleared:
            partition_paths.pop(day.isoformat(), None)
        for name in self.folder.names(f"{data_dir}/date=*"):
            partition_paths[name.removeprefix("date=")] = f"{data_dir}/{name}"
        self.commits.append({"folders": partition_paths, "notes": metadata})
