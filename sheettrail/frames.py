"""Helpers to materialize intermediate results in shared storage and build small metadata DataFrames."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheettrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/sheettrail/{prefix}-{uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, *metrics: Column, partition_by: Sequence[str] = ()
) -> dict[str, int]:
    """Write Parquet to a new path and return the ``rows`` count and other metrics, observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"), *metrics)
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table to the shared directory, where it survives executor loss.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def create_metadata_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata rows. Uses Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
