"""Reading saved listing pages as whole UTF-8 files.

A manifest names each page file with its page number, category and name separator.
Files are read with Spark's whole-file text reader and matched to the manifest on their
path, so pages never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _plain_path(c: Column) -> Column:
    """A file path without a ``file:`` scheme, for matching local and URI spellings."""
    return F.regexp_replace(c, r"^file:(//)?", "")


def _file_path() -> Column:
    """The plain path of the file being read, which Spark reports percent-encoded."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return _plain_path(F.url_decode(encoded))


def read_catalog_pages(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Pages of ``manifest`` (``path, page_no, category, separator``) found in ``folder``.

    ``html`` is the whole file content, byte for byte. Manifest entries whose file does
    not exist give no row; files not in the manifest are ignored.
    """
    files = spark.read.text(folder, wholetext=True).select(
        _file_path().alias("_path"), F.col("value").alias("html")
    )
    m = manifest.select(
        _plain_path(F.col("path")).alias("_path"),
        F.col("page_no").cast("long"),
        "category",
        "separator",
    )
    return m.join(files, "_path").select("page_no", "html", "category", "separator")
