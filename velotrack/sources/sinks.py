"""Serving-table targets: Parquet tables in a folder, or a JDBC database.

Both replace a table's schema and rows when they overwrite it.  There is no
transaction across tables, so a publish that fails part way is repaired by
running it again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class TableTarget:
    """Where serving tables are written and read back from."""

    def overwrite(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table written before, with the same columns."""
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class ParquetTarget(TableTarget):
    """Serving tables as Parquet folders ``root/<table>``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


def jdbc_url(host: str, port: int | str, dbname: str, scheme: str = "postgresql") -> str:
    """A JDBC URL such as ``jdbc:postgresql://host:5432/db``."""
    return f"jdbc:{scheme}://{host}:{port}/{dbname}"


@dataclass
class JdbcTarget(TableTarget):
    """Serving tables in a relational database reached over JDBC.

    Connection settings are arguments; there are no default credentials.  Each
    task opens one connection and inserts in batches of ``batch_size`` rows;
    ``num_partitions`` caps the number of concurrent connections.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    batch_size: int = 10000
    num_partitions: int | None = None
    extra: dict[str, str] = field(default_factory=dict)

    @classmethod
    def connect(cls, host: str, port: int | str, dbname: str, user: str, password: str,
                driver: str = "org.postgresql.Driver", scheme: str = "postgresql",
                **kwargs) -> "JdbcTarget":
        return cls(url=jdbc_url(host, port, dbname, scheme), user=user, password=password,
                   driver=driver, **kwargs)

    def _options(self, table: str) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": table, "batchsize": str(self.batch_size)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        opts.update(self.extra)
        return opts

    def overwrite(self, df: DataFrame, table: str) -> None:
        # Overwrite without truncate drops and recreates the table, so the
        # table takes the DataFrame's schema.
        df.write.format("jdbc").options(**self._options(table)).mode("overwrite").save()

    def append(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(**self._options(table)).mode("append").save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        opts = self._options(table)
        opts.pop("batchsize", None)
        opts.pop("numPartitions", None)
        return spark.read.format("jdbc").options(**opts).option("pushDownPredicate", "false").load()


def overwrite_jdbc(df: DataFrame, table: str, host: str, port: int | str, dbname: str,
                   user: str, password: str, driver: str = "org.postgresql.Driver",
                   scheme: str = "postgresql") -> None:
    """Replace ``table``'s schema and rows in the database at ``host:port/dbname``."""
    JdbcTarget.connect(host, port, dbname, user, password, driver=driver, scheme=scheme).overwrite(
        df, table)
