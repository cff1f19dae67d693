"""Stage tables of one run, written under the shared work folder.

A written table cuts the lineage: a lost executor costs the tasks of one
stage, not the run, and the next step knows the exact sizes it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposure_analytics.session import new_run_dir, prepare


class Stages:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = prepare(spark)
        self.folder = new_run_dir(spark, name)
        self._made = 0

    def path(self, name: str) -> str:
        self._made += 1
        return f"{self.folder}/{self._made:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.path(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.stage_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that this run wrote and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(saved.stage_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
