"""Intermediate tables of one run, in the cluster's shared folder.

Written tables cut the lineage, so losing an executor costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.storage import run_dir


class Workspace:
    """A fresh folder for one run; what it holds can be deleted once the run's results are stored."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, name), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows and read them back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
