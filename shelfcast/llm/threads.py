"""Reconstruct conversation threads in reply order from quoted text.

Each message's parent is found by joining its quoted passages, by hash, to the message they originate from. Reply
order is a pre-order traversal of the resulting tree. Quotes are stripped first, so only their hashes are shuffled.

Most conversations are short, and their hashes, trees and texts are each shuffled once, by conversation. Long
conversations are partitioned by passage and by message instead, to avoid skew.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    dense_rank,
    expr,
    get,
    inline,
    inline_outer,
    isnull,
    lag,
    lit,
    nullif,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import append_computed_columns, broadcast_if_small
from shelfcast.llm.quotes import strip_quotes, extract_passages
from shelfcast.llm.reply_order import (
    MESSAGE_KEY,
    TOP,
    traverse_local,
    traverse_distributed,
)
from shelfcast.operators.frames import join_lookup
from shelfcast.sources.staging import stage

PASSAGE_ARROW_TYPE = pa.struct(
    [("level", pa.int32()), ("hash", pa.int64()), ("chars", pa.int32())]
)
PASSAGES_SQL_TYPE = "array<struct<level:int,hash:bigint,chars:int>>"
VISIT_ARROW_TYPE = pa.struct([("position", pa.int64()), ("depth", pa.int64())])
VISITS_SQL_TYPE = "array<struct<position:bigint,depth:bigint>>"

LINKED_COLUMNS = ["position", "turn", "reply_to", "depth", "role", "text"]
LAST_TURN = 2**63 - 1


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Normalise the message columns and add the key columns ``scope`` and ``id``."""
    scope = struct("conv_id").alias("scope")
    text = coalesce("text", lit("")).alias("text")
    normalised = messages.select(scope, col("turn").cast("bigint"), "role", text)
    return normalised.withColumn(
        "id", shiftleft(xxhash64("turn", isnull("role"), "role", "text"), 1)
    )


def _message_sort_key() -> Column:
    return struct(coalesce("turn", lit(LAST_TURN)).alias("rank"), "id").alias("place")


def _without_quotes(df: DataFrame) -> DataFrame:
    def strip_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([strip_quotes(text) for text in texts.to_pylist()], texts.type)
        ]

    return append_computed_columns(
        df, ["text"], {"text": "string"}, lambda: strip_batch
    )


def _with_passages(df: DataFrame) -> DataFrame:
    """Replace each message's text with its parsed ``passages`` and drop ``role``."""

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(extract_passages(texts.to_pylist()), pa.list_(PASSAGE_ARROW_TYPE))
        ]

    parsed = append_computed_columns(
        df.drop("role"), ["text"], {"text": PASSAGES_SQL_TYPE}, lambda: parse_batch
    )
    return parsed.withColumnRenamed("text", "passages")


def _select_parents(
    passages: DataFrame, key_cols: list[str], min_chars: int
) -> DataFrame:
    """Return the ``place`` of each message's parent, or null, chosen from the ``original`` of its quoted passages."""
    candidates = passages.groupBy(*key_cols, "level", "original").agg(
        F.sum("chars").alias("chars")
    )
    candidates = candidates.withColumn(
        "quoted", F.sum("chars").over(Window.partitionBy(*key_cols, "level"))
    )
    meets_threshold = (col("chars") >= min_chars) | (2 * col("chars") >= col("quoted"))
    is_eligible = (
        (col("level") > 0) & meets_threshold & (col("original") < col("place"))
    )
    best_candidate = F.max(
        when(is_eligible, struct(-col("level"), "chars", "original"))
    )
    return candidates.groupBy(*key_cols).agg(best_candidate["original"].alias("parent"))


def _number_messages(df: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``place``, their zero-based index. The result is partitioned by conversation."""
    window = Window.partitionBy("scope").orderBy(coalesce("turn", lit(LAST_TURN)), "id")
    df = df.withColumns(
        {"place": dense_rank().over(window) - 1, "before": lag("id").over(window)}
    )
    return df.filter(~col("id").eqNullSafe(col("before"))).drop("before")


def _link_short_conversations(df: DataFrame, min_chars: int) -> DataFrame:
    """Link replies in conversations of bounded size, processing each within a single partition."""

    @arrow_udf(VISITS_SQL_TYPE)
    def traverse_trees(parents: pa.Array) -> pa.Array:
        return pa.array(
            [traverse_local(tree) for tree in parents.to_pylist()],
            pa.list_(VISIT_ARROW_TYPE),
        )

    key_cols = ["place", "scope", "turn"]
    passages = _number_messages(_with_passages(df)).select(
        *key_cols, inline_outer("passages")
    )
    original = F.min(when(col("level") == 0, col("place"))).over(
        Window.partitionBy("hash", "scope")
    )
    parents = _select_parents(
        passages.withColumn("original", original), key_cols, min_chars
    )
    tree = sort_array(collect_list(struct("place", "parent", "turn"))).alias("tree")
    trees = (
        parents.groupBy("scope")
        .agg(tree)
        .withColumn("visits", traverse_trees("tree.parent"))
    )

    joined = _number_messages(_without_quotes(df)).join(trees.hint("merge"), "scope")
    visit = get("visits", "place")
    parent = get("tree", get("tree", "place")["parent"])
    return joined.withColumns(
        {
            "position": visit["position"],
            "depth": visit["depth"],
            "reply_to": parent["turn"],
        }
    )


def _link_long_conversations(df: DataFrame, min_chars: int) -> DataFrame:
    """Link replies in conversations of any size, using a distributed tree traversal."""
    parsed = stage(
        _with_passages(df)
        .dropDuplicates(MESSAGE_KEY)
        .select(*MESSAGE_KEY, _message_sort_key(), "passages"),
        "message-passages",
    )
    key_cols = [*MESSAGE_KEY, "place"]
    passages = parsed.select(*key_cols, inline("passages"))
    originals = (
        passages.filter("level = 0")
        .groupBy("scope", "hash")
        .agg(F.min("place").alias("original"))
    )
    quotes = join_lookup(
        passages.filter("level > 0"), originals, ["scope", "hash"], "left"
    )
    tree = parsed.select(key_cols).join(
        _select_parents(quotes, key_cols, min_chars).drop("place"), MESSAGE_KEY, "left"
    )
    parent_cols = {
        "above": coalesce("parent.id", lit(TOP)),
        "reply_to": nullif("parent.rank", lit(LAST_TURN)),
    }
    tree = stage(tree.withColumns(parent_cols).drop("parent"), "reply-tree")
    positions = tree.select(*MESSAGE_KEY, "reply_to").join(
        traverse_distributed(tree), MESSAGE_KEY
    )
    return _without_quotes(df).dropDuplicates(MESSAGE_KEY).join(positions, MESSAGE_KEY)


def _link_conversations(
    messages: DataFrame, min_chars: int, task_messages: int
) -> list[DataFrame]:
    """Link short and, if any, long conversations as separate DataFrames. A union would lose their partitioning."""
    keyed_messages = _with_message_key(messages)
    message_counts = keyed_messages.groupBy("scope").count()
    long_conversations = stage(
        message_counts.filter(col("count") > task_messages).select("scope"),
        "long-conversations",
    )
    if long_conversations.isEmpty():
        return [_link_short_conversations(keyed_messages, min_chars)]
    long_conversations = broadcast_if_small(long_conversations)
    return [
        _link_short_conversations(
            keyed_messages.join(long_conversations, "scope", "left_anti"), min_chars
        ),
        _link_long_conversations(
            keyed_messages.join(long_conversations, "scope", "left_semi"), min_chars
        ),
    ]


def link_replies(
    messages: DataFrame, min_chars: int = 20, task_messages: int = 1024
) -> DataFrame:
    """Strip quotes from messages and add ``reply_to``, ``depth`` and ``position``.

    Expects the columns ``conv_id``, ``turn``, ``role`` and ``text``. Lines starting with ``>`` are quotes, and the
    number of markers is their nesting level. A passage is attributed to the first message in the conversation that
    contains it unquoted. A message's parent is the earlier message it quotes at the shallowest level, for at least
    ``min_chars`` characters or half of the text at that level. Ties go to the most quoted message, then the latest.

    ``reply_to`` is the parent's turn. ``position`` is the zero-based index in reply order: each message is followed
    by its replies, sorted by turn. Messages without a parent have depth 0, so a chat without quotes keeps its order.

    Conversations with more than ``task_messages`` rows are distributed across tasks, with the same result.

    Duplicate rows are dropped. Null ids form one conversation, null turns sort last, and equal turns are ordered by
    hash. Null roles are preserved. Null text is treated as empty, and messages that end up empty are kept. Texts are
    never truncated. Other columns are ignored. Empty input produces an empty DataFrame.
    """
    linked_dfs = _link_conversations(messages, min_chars, task_messages)
    return reduce(
        DataFrame.union,
        (df.select("scope.conv_id", *LINKED_COLUMNS) for df in linked_dfs),
    )


def build_conversations(
    messages: DataFrame,
    max_messages: int = 256,
    min_chars: int = 20,
    task_messages: int = 1024,
) -> DataFrame:
    """Group the output of ``link_replies`` into one ordered ``messages`` array per ``conv_id`` and ``part``.

    Conversations longer than ``max_messages`` are split into multiple parts, numbered from 0.
    """

    def group_into_parts(df: DataFrame) -> DataFrame:
        parts = df.groupBy("scope", expr(f"position div {max_messages}").alias("part"))
        parts = parts.agg(
            sort_array(collect_list(struct(*LINKED_COLUMNS))).alias("messages")
        )
        return parts.select("scope.conv_id", "part", "messages")

    return reduce(
        DataFrame.union,
        map(group_into_parts, _link_conversations(messages, min_chars, task_messages)),
    )
