"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kassa.session import fresh_output_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Several later steps then share one computation, values that depend on how rows were split stay
    as they are, and a lost executor costs a re-read.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
