"""Loading named tables from a folder.

A table is either ``<name>.parquet`` or, for logs and text, the raw files in
the subfolder ``<name>``: comma-separated lines of ``click_log`` and
``buy_log``, and text files of ``text_lines`` with a subfolder per corpus.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.logs import read_buys, read_clicks
from millrace.sources.text import read_corpora

#: Session setting: ``FAILFAST`` (default) or ``PERMISSIVE`` for raw log lines that cannot be parsed.
BAD_LINES = "spark.millrace.badLines"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table, with a given schema or the one in its files.

    Column pruning and filters reach the Parquet scan.  Where there is no
    Parquet table, raw files are read.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in ("click_log", "buy_log", "text_lines"):
            raise
    folder = f"{root.rstrip('/')}/{name}"
    if name == "text_lines":
        return read_corpora(spark, folder)
    read = read_clicks if name == "click_log" else read_buys
    return read(spark, folder, spark.conf.get(BAD_LINES, "FAILFAST"))
