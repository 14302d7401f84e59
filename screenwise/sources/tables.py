"""Access to the raw extracts as lazy DataFrames.

Each table lives at ``<root>/<name>.parquet``.  Reading applies the declared
schema, so a column absent from a file comes back as null and a column of the
wrong type fails fast instead of leaking into the reports.  Nothing is read
until an operator asks for a table, and Catalyst prunes every scan down to the
columns and row groups the query touches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from .schema import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its declared schema; absent nullable columns read as null."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """Name-to-DataFrame mapping over a folder of extracts, read on first use.

    Operators take any ``Mapping[str, DataFrame]``; this one reads parquet
    files, while tests pass plain dicts of in-memory frames.
    """

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...] = tuple(RAW_SCHEMAS)):
        self.spark = spark
        self.root = root
        self._names = names
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The nine raw tables under ``root`` as lazy DataFrames."""
    return Tables(spark, root)
