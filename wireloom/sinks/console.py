"""Console previews of DataFrames."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def print_preview(df: DataFrame, title: str, limit: int = PREVIEW_ROWS) -> None:
    """Print a title and the first ``limit`` rows. Only those rows are collected to the driver."""
    print(title)
    df.show(limit, truncate=32)
