"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kassa.session import fresh_output_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and
    lets several later steps use the rows without computing them again.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
