"""Fill date gaps in daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import null_safe_join
from orderlake.sources.scratch import materialize


def fill_missing_days(
    df: DataFrame, date_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add rows for missing dates so every series covers the full date range of `df`.

    `df` must have at most one row per series and date. Other columns are null in the added rows.
    """
    df = materialize(df)
    if series_cols:
        start_date, end_date = df.agg(F.min(date_col), F.max(date_col)).first()
        dates = F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
        date_spine = (
            df.select(*series_cols).distinct().withColumn(date_col, F.explode(dates))
        )
    else:
        date_spine = df.select(
            F.explode(F.sequence(F.min(date_col), F.max(date_col))).alias(date_col)
        )
    return null_safe_join(date_spine, df, [*series_cols, date_col], "left")
