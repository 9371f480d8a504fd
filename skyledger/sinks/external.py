"""Full refreshes of external database tables through JDBC or another connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.warehouse import match_columns
from skyledger.storage import materialize_with_count


@dataclass(frozen=True)
class ExternalWarehouse:
    """An external database that can replace `Warehouse` as a load target.

    Attributes:
        options: Connector options, such as `url`, `user` and `password`.
        table_option: The connector option that specifies the table name.
        table_prefix: A catalog or folder prefix for table names such as `raw.daily_weather`.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connector: str = "jdbc"
    table_option: str = "dbtable"
    table_prefix: str = ""

    def load(self, table: str, df: DataFrame) -> int:
        """Truncate an existing table, insert `df` by column name and return the row count.

        `df` is materialized first, so an error computing it leaves the table unchanged. If the
        insert itself fails, the table stays incomplete until the load is retried.
        """
        options = {**self.options, self.table_option: self.table_prefix + table}
        columns = (
            self.spark.read.format(self.connector).options(**options).load().columns
        )
        staged_df, row_count = materialize_with_count(match_columns(df, columns, table))
        staged_df.write.format(self.connector).options(truncate=True, **options).save(
            mode="overwrite"
        )
        return row_count
