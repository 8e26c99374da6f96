"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import run_folder


class Workspace:
    """Parquet copies of intermediate results, in a fresh folder of one run.

    Writing a result cuts its lineage and fixes its rows: a lost executor
    costs a reread, never a recomputation, and later plans see its true size.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark, self.folder, self.count = spark, run_folder(spark, label), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write rows and return them as read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, rows: DataFrame) -> None:
        """Remove the files of a result that ``keep`` returned and nothing reads any more."""
        jvm = self.spark._jvm
        for path in {name.rsplit("/", 1)[0] for name in rows.inputFiles()}:
            if path.split(":", 1)[-1].lstrip("/").startswith(self.folder.split(":", 1)[-1].lstrip("/") + "/"):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
