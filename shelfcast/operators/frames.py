"""Generic DataFrame utilities with no built-in Spark equivalent."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfcast.functions.numeric import array_literal
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.staging import materialize, stage

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
PARTITION_ROW_MASK = (1 << 33) - 1


def union_with_source(
    dfs_by_source: Mapping[str | int, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames by column name, prepending ``source_col`` to identify each row's source."""
    tagged_dfs = (
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def explode_cases(key_col: str, cases: Mapping[str, Iterable[Column]]) -> Column:
    """Return an expression that explodes a row into one row per case: its key in ``key_col``, then its values."""
    return inline(
        array(
            *(struct(lit(key).alias(key_col), *values) for key, values in cases.items())
        )
    )


def fill_missing_groups(
    summary_df: DataFrame, group_col: str, groups: Iterable[str], counts: list[str]
) -> DataFrame:
    """Add a summary row for each missing group, with 0 in the ``counts`` columns and null elsewhere."""
    groups_df = summary_df.sparkSession.tvf.explode(lit(list(groups))).toDF(group_col)
    return groups_df.join(summary_df, group_col, "left").fillna(0, counts)


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Iterable[str]
) -> list[Column]:
    """Build a null-safe equality join condition for two aliased DataFrames."""
    return [
        col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
        for name in key
    ]


def overlay(stored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, keeping the change with the highest ``batch`` for each key."""
    value_struct = struct(*(name for name in changes.columns if name not in key))
    latest_df = (
        changes.groupBy(*key)
        .agg(max_by(value_struct, "batch").alias("newest"))
        .select(*key, "newest.*")
    )
    unchanged_df = stored.alias("stored").join(
        changes.alias("changes"),
        null_safe_join_condition("stored", "changes", key),
        "left_anti",
    )
    return unchanged_df.unionByName(latest_df)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup with one row per join key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle. An
    aggregate on the same key would share the join's shuffle and prevent that, so the lookup is staged first.
    """
    return df.join(stage(lookup_df, "lookup"), key, how)


def hint_hash_join(small_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the much smaller DataFrame as the build side, to avoid sorting the other side.

    The hint is skipped if Spark would broadcast the DataFrame, since it would force a shuffle of both sides.
    """
    size_bytes = small_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = (
        small_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        small_df if size_bytes <= broadcast_threshold else small_df.hint("shuffle_hash")
    )


def flag_matching_days(df: DataFrame, days_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether ``days_df`` has a row for the same series and day.

    Joining on the series keys alone avoids reshuffling rows that a window has already partitioned by series. The date
    arrays are staged because their shuffle could otherwise impose its partition count on ``df``.
    """
    series_dates_df = days_df.groupBy(*SERIES_KEYS).agg(
        collect_set("ds").alias(flag_col)
    )
    has_match = coalesce(array_contains(flag_col, col("ds")), lit(False))
    return join_lookup(df, series_dates_df, SERIES_KEYS, "left").withColumn(
        flag_col, has_match
    )


def filter_matching_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Keep rows whose series and day are in ``days_df``, so that a later join does not shuffle unmatched rows."""
    return (
        flag_matching_days(df, days_df, "is_listed")
        .filter("is_listed")
        .drop("is_listed")
    )


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a range-partitioned, sorted DataFrame without moving it to a single partition.

    Only partition sizes are collected. Each row number is the partition's offset plus the row's position in it.
    """
    materialized_df = materialize(sorted_df)
    partition_sizes = dict(
        materialized_df.groupBy(spark_partition_id()).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(array_literal(list(offsets), "bigint"), spark_partition_id())
    return materialized_df.withColumn(
        output_col,
        offset + monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK),
    )
