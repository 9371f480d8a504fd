"""The root folder that holds all files and tables for a set of jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger import storage
from skyledger.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Workspace:
    """A root folder and the warehouse stored under it."""

    spark: SparkSession
    root: str
    warehouse: Warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, database_prefix: str = ""
    ) -> "Workspace":
        """Open the workspace at `root`, creating the folder if it does not exist."""
        root = storage.make_folder(spark, root)
        return cls(spark, root, Warehouse(spark, f"{root}/warehouse", database_prefix))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create an empty workspace in the shared folder, with isolated databases."""
        name = storage.unique_name(label)
        return cls.at(spark, f"{storage.get_shared_folder(spark)}/{name}", f"{name}_")

    def folder(self, name: str) -> str:
        """Return the path of a folder under the root."""
        return f"{self.root}/{name}"
