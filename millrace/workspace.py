"""Output locations for a job's files, tables, models and streaming checkpoints."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.functions.columns import sql_literal
from millrace.plans.lineage import ensure_checkpoint_dir
from millrace.streaming.options import StreamOptions


@dataclass(frozen=True)
class Workspace:
    """A root directory and a database. Rerunning a job in the same workspace overwrites or resumes its output."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace under the cluster's shared checkpoint directory."""
        run_name = f"run_{uuid.uuid4().hex}"
        return cls(spark, f"{ensure_checkpoint_dir(spark)}/{run_name}", run_name)

    def folder(self, name: str) -> str:
        """Return the path of the output directory `name`."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of the table or view `name`. The database is created on first use."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_literal(self.folder('tables'))}"
        )
        return f"{self.database}.{name}"

    def stream(self, name: str) -> StreamOptions:
        """Return options for a stream that checkpoints here under `name`, processes all available data and stops."""
        return StreamOptions(self.folder(f"checkpoints/{name}"))
