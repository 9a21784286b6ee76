"""Writing tables to a folder and reading them back.

Jobs hand their results to later stages through written tables rather than
caches: a written table survives the loss of executors and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and return the written table.

    With ``partition_by`` the rows of each value lie in a folder of their own; the
    tasks write where their rows are, without a shuffle.
    """
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text, one value per line."""
    lines.write.text(path)
