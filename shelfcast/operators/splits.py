"""Date-based train/holdout splits. All series share one cutoff, so a series that ends early has no holdout rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from shelfcast.functions import windows
from shelfcast.schema import HOLDOUT_DAYS
from shelfcast.sources.staging import stage


@dataclass(frozen=True)
class Split:
    """A DataFrame and the last date of its training set. The cutoff is None only for an empty DataFrame."""

    rows: DataFrame
    cutoff: date | None

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("ds") <= self.cutoff)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(col("ds") > self.cutoff)

    @property
    def marked(self) -> DataFrame:
        """All rows, with a ``split`` column set to ``train`` or ``holdout``."""
        return self.rows.withColumn(
            "split", when(col("ds") <= self.cutoff, "train").otherwise("holdout")
        )


def split_by_date(df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Split:
    """Split a DataFrame ``holdout_days`` before its latest date. This scans ``ds``, so stage expensive inputs first."""
    return Split(df, df.agg(date_sub(F.max("ds"), holdout_days)).first()[0])


def with_series_tail(df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add an ``in_tail`` flag for rows in the last ``holdout_days`` of their series.

    Only those few rows can be in the holdout, and they include the latest date. Extracting them while partitioned
    by series avoids computing the full DataFrame once for the cutoff and again for the holdout rows.
    """
    last_day = F.max("ds").over(windows.series_window())
    return df.withColumn("in_tail", col("ds") > date_sub(last_day, holdout_days))


def is_holdout_candidate(
    is_labelled: Column, holdout_days: int = HOLDOUT_DAYS
) -> Column:
    """Return a predicate for labelled rows in the ``holdout_days`` ending at their series' last labelled row.

    Splitting these rows gives the same cutoff and holdout as splitting all labelled rows. Other rows need not be dropped.
    """
    last_day = F.max(when(is_labelled, col("ds"))).over(windows.series_window())
    return is_labelled & (col("ds") > date_sub(last_day, holdout_days))


def extract_holdout(df: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the holdout rows of a daily DataFrame. The input is computed once and never fully materialized."""
    tails = with_series_tail(df, holdout_days).filter("in_tail").drop("in_tail")
    return split_by_date(stage(tails, "tails"), holdout_days).holdout
