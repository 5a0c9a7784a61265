"""Relational databases through Spark's JDBC source.

Reads are split into parallel ranges of a numeric column (``partitionColumn``,
``lowerBound``, ``upperBound``, ``numPartitions``) so that many tasks read at
once; without them Spark reads a table with a single task.  Writes go one
connection per partition in batches.  Vendor drivers are supplied by the
deployment; hosts and credentials come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# JDBC URL prefix and driver class per database vendor
VENDORS = {
    "oracle": ("jdbc:oracle:thin:@{location}", "oracle.jdbc.OracleDriver"),
    "postgresql": ("jdbc:postgresql://{location}", "org.postgresql.Driver"),
    "mysql": ("jdbc:mysql://{location}", "com.mysql.cj.jdbc.Driver"),
    "sqlserver": ("jdbc:sqlserver://{location}", "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "derby": ("jdbc:derby:{location}", "org.apache.derby.iapi.jdbc.AutoloadedDriver"),
}


def jdbc_url(vendor: str, location: str) -> tuple[str, str]:
    """(url, driver class) for a vendor and a host:port/service location."""
    key = vendor.lower()
    if key not in VENDORS:
        raise ValueError(f"unknown database vendor {vendor!r}; known: {sorted(VENDORS)}")
    template, driver = VENDORS[key]
    return template.format(location=location), driver


@dataclass(frozen=True)
class JdbcTarget:
    """A database table to read or write."""

    vendor: str
    location: str
    table: str
    user: str | None = None
    password: str | None = None
    options: dict = field(default_factory=dict)

    def connection_options(self) -> dict:
        url, driver = jdbc_url(self.vendor, self.location)
        opts = {"url": url, "driver": driver, "dbtable": self.table}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        opts.update(self.options)
        return opts


def range_read_options(column: str, lower: int, upper: int, partitions: int, fetch_size: int = 10000) -> dict:
    """Options that split a JDBC read into ``partitions`` ranges of ``column``."""
    if partitions < 1 or upper < lower:
        raise ValueError("need partitions >= 1 and upper >= lower")
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(partitions),
        "fetchsize": str(fetch_size),
    }


def read_jdbc(spark: SparkSession, target: JdbcTarget, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read a table; with a partition column, read ``partitions`` ranges in parallel."""
    reader = spark.read.format("jdbc").options(**target.connection_options())
    if partition_column is not None:
        reader = reader.options(**range_read_options(partition_column, lower, upper, partitions))
    return reader.load()


def write_jdbc(df: DataFrame, target: JdbcTarget, mode: str = "overwrite", batch_size: int = 10000,
               partitions: int | None = None, truncate: bool = True) -> None:
    """Write a table; overwrite truncates instead of dropping when ``truncate``."""
    writer = df.write.format("jdbc").options(**target.connection_options())
    writer = writer.option("batchsize", str(batch_size)).option("truncate", str(truncate).lower())
    if partitions is not None:
        writer = writer.option("numPartitions", str(partitions))
    writer.mode(mode).save()
