"""Format the top-ranked branches of reply trees as training conversations with a loss mask.

Paths are found and ranked using ids only. The texts of a conversation that fits in one part are then shuffled
once, to the task that formats it. Longer conversations are distributed across many tasks at every step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    isnull,
    length,
    lit,
    map_from_entries,
    nanvl,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from impasto.llm.corpus import text_or_empty
from impasto.llm.reply_trees import best_paths
from impasto.operators.ranking import top_row_per_key, add_sorted_index
from impasto.runtime.partitions import broadcast_if_small
from impasto.runtime.workspace import materialize

# The special tokens that wrap a turn of each role. Any other role's name goes between the first two fallback markers.
TEMPLATE = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
BOS_TOKEN = "<s>"

# Conversations with more turns than this are split across rows to keep row and group sizes bounded.
TURNS_PER_PART = 1000

_SPECIAL_TOKENS = [
    BOS_TOKEN,
    *FALLBACK_ROLE_MARKERS,
    *(token for tokens in TEMPLATE.values() for token in tokens),
]
_SPECIAL_TOKEN_PATTERN = "|".join(map(re.escape, _SPECIAL_TOKENS))

# Special tokens and entities in a text are escaped by replacing their first character with an entity.
_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ENTITY_PATTERN = "|".join(_ENTITIES.values())


def escape(text: Column) -> Column:
    """Escape special tokens and entities in `text`. Text that contains neither is unchanged."""
    for character, entity in _ENTITIES.items():
        text = regexp_replace(
            text,
            f"\\{character}(?<=(?={_ENTITY_PATTERN if character == '&' else _SPECIAL_TOKEN_PATTERN}).)",
            entity,
        )
    return text


def unescape(text: str) -> str:
    characters = {entity: character for character, entity in _ENTITIES.items()}
    return re.sub(_ENTITY_PATTERN, lambda match: characters[match[0]], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn in a formatted conversation or conversation part."""
    role_by_token = {start_token: role for role, (start_token, _) in TEMPLATE.items()}
    segments = re.split(f"({_SPECIAL_TOKEN_PATTERN})", formatted)
    for preceding_text, token, text in zip(
        segments[::2], segments[1::2], segments[2::2]
    ):
        if token in role_by_token or token == FALLBACK_ROLE_MARKERS[1]:
            yield role_by_token.get(token) or unescape(preceding_text), unescape(text)


def _role() -> Column:
    return coalesce(col("role").cast("string"), lit("")).alias("role")


def _message_key(message_id: Column) -> Column:
    """Build a message join key that matches even when `conv_id` is null."""
    return when(
        message_id.isNotNull(), struct("conv_id", message_id.alias("message_id"))
    )


def _find_skewed_conversations(df: DataFrame, max_rows: int) -> DataFrame:
    """Find conversations that must not go to a single task: those with over `max_rows` rows or a null id."""
    row_counts = df.groupBy("conv_id").count()
    skewed_keys = row_counts.filter((col("count") > max_rows) | isnull("conv_id"))
    skewed_keys = materialize(skewed_keys.select(struct("conv_id").alias("crowded")))
    return broadcast_if_small(skewed_keys, skewed_keys.count())


def _split_by_skew(
    df: DataFrame, skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of regular conversations and the rows of skewed ones."""
    join_condition = struct("conv_id") == col("crowded")
    return df.join(skewed_keys, join_condition, "left_anti"), df.join(
        skewed_keys, join_condition, "left_semi"
    )


def _apply_template(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Concatenate the turns in each part of each path, and compute the spans of the assistant's text."""
    role, body = col("role"), escape(col("text"))
    prefix = concat(
        lit(FALLBACK_ROLE_MARKERS[0]), escape(role), lit(FALLBACK_ROLE_MARKERS[1])
    )
    suffix = lit(FALLBACK_ROLE_MARKERS[2])
    for name, (start, end) in TEMPLATE.items():
        prefix = when(role == name, start).otherwise(prefix)
        suffix = when(role == name, end).otherwise(suffix)
    prefix = concat(when(col("position") == 0, BOS_TOKEN).otherwise(""), prefix)
    part = expr(f"position DIV {turns_per_part}")
    formatted_turn = concat("opener", "body", "closer")
    keys = ["conv_id", "branch", "part"]
    end = F.sum(length(formatted_turn)).over(
        Window.partitionBy(keys).orderBy("position")
    ) - length("closer")
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    sorted_turns = sort_array(
        collect_list(struct("position", formatted_turn.alias("piece")))
    )
    return (
        turns.withColumns(
            {"opener": prefix, "body": body, "closer": suffix, "part": part}
        )
        .withColumn("span", when(role == "assistant", span))
        .groupBy(keys)
        .agg(
            ceil(first("depth") / turns_per_part).alias("n_parts"),
            first("path_score").alias("path_score"),
            count("*").alias("n_turns"),
            array_join(sorted_turns.piece, "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def _format_paths(
    paths: DataFrame,
    regular_df: DataFrame,
    skewed_df: DataFrame,
    skewed_keys: DataFrame,
    turns_per_part: int,
) -> DataFrame:
    """Join the output of `best_paths` to the messages of regular and skewed conversations, and format it."""
    path_columns = ["branch", "path_score", "depth", "position"]
    regular_paths, skewed_paths = _split_by_skew(
        paths.select("node.*", *path_columns), skewed_keys
    )
    # Joining on `conv_id` alone reuses the existing partitioning, so the texts are not shuffled again.
    path_positions = (
        regular_paths.repartition("conv_id")
        .groupBy("conv_id", "message_id")
        .agg(collect_list(struct(*path_columns)).alias("places"))
        .groupBy("conv_id")
        .agg(
            map_from_entries(collect_list(struct("message_id", "places"))).alias(
                "places"
            )
        )
    )
    regular_turns = regular_df.join(path_positions.hint("merge"), "conv_id").selectExpr(
        "conv_id", "role", "text", "inline(places[message_id])"
    )
    node = _message_key(col("message_id")).alias("node")
    skewed_turns = skewed_df.select(node, "conv_id", "role", "text").join(
        skewed_paths.select(node, *path_columns), "node"
    )
    single_part_df = _apply_template(regular_turns, turns_per_part).withColumn(
        "n_parts", lit(1).cast("long")
    )
    return single_part_df.unionByName(_apply_template(skewed_turns, turns_per_part))


def format_conversations(
    messages: DataFrame, branches: int | None = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation, or all paths if `branches` is None.

    `messages` must have `conv_id`, `message_id`, `parent_id` (null for a root), `role`, `text` and `score`; other
    columns are ignored. Paths are ranked by mean score, then length, then smallest leaf id. Each produces a row
    with `conv_id`, `branch` (1-based), `path_score`, `part`, `n_parts`, `n_turns`, the `formatted` text, and
    `loss_spans`, the code point offsets of the assistant's text. `part` is 0 unless a path is longer than
    `turns_per_part`, in which case concatenating its parts gives the full text. `parse_turns` recovers the turns.

    Null roles and texts are treated as empty, and null or NaN scores as 0. Rows with the same message id are
    deduplicated, keeping the highest score. Messages with no id or no path to a root are excluded. Rows with a
    null `conv_id` form one conversation.
    """
    normalized_df = messages.filter(col("message_id").isNotNull()).select(
        "conv_id",
        "message_id",
        _message_key(col("parent_id")).alias("above"),
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        _role(),
        text_or_empty().alias("text"),
    )
    edges = normalized_df.select(
        _message_key(col("message_id")).alias("node"), "above", "score"
    )
    paths = best_paths(top_row_per_key(edges, ["node"], ["score", "above"]), branches)
    skewed_keys = _find_skewed_conversations(normalized_df, turns_per_part)
    regular_df, skewed_df = _split_by_skew(normalized_df, skewed_keys)
    regular_df, skewed_df = (
        top_row_per_key(
            df, ["conv_id", "message_id"], ["score", "above", "role", "text"]
        )
        for df in (regular_df.repartition("conv_id"), skewed_df)
    )
    return _format_paths(paths, regular_df, skewed_df, skewed_keys, turns_per_part)


def format_transcripts(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format linear transcripts (`conv_id`, `turn`, `role`, `text`) in the same way as `format_conversations`.

    Every row, including duplicates, becomes a reply to the previous one. Rows are ordered by turn (nulls last),
    then by role and text (nulls treated as empty). Rows with a null `conv_id` form one conversation. Other
    columns are ignored, and `path_score` is always 0.
    """
    turn_struct = struct(
        isnull("turn").alias("unplaced"), "turn", _role(), text_or_empty().alias("text")
    )
    normalized_df = turns.select("conv_id", turn_struct.alias("said"))
    skewed_keys = _find_skewed_conversations(normalized_df, turns_per_part)
    regular_df, skewed_df = _split_by_skew(normalized_df, skewed_keys)
    skewed_df = add_sorted_index(
        skewed_df.withColumn("tree", struct("conv_id")), "said", "message_id", ["tree"]
    )
    # A linear chain's edges depend only on its length, so they can be built without reading any text.
    regular_ids = (
        regular_df.groupBy("conv_id")
        .count()
        .selectExpr("conv_id", "explode(sequence(0, count - 1)) AS message_id")
    )
    message_id = col("message_id")
    edges = regular_ids.unionByName(skewed_df.select("conv_id", "message_id")).select(
        _message_key(message_id).alias("node"),
        _message_key(when(message_id > 0, message_id - 1)).alias("above"),
        lit(0.0).alias("score"),
    )
    turn_index = (
        row_number().over(Window.partitionBy("conv_id").orderBy("said")).cast("long")
        - 1
    )
    regular_df, skewed_df = (
        df.select("conv_id", "message_id", "said.role", "said.text")
        for df in (regular_df.withColumn("message_id", turn_index), skewed_df)
    )
    return _format_paths(
        best_paths(edges, 1), regular_df, skewed_df, skewed_keys, turns_per_part
    )
