"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from impasto.llm import chat, reports
from tests.support.results import assert_rows_equal, explain_plan, rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"


def expected_digests(turns: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        values = (
            conv_id,
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append(
            dict(
                zip((column.split()[0] for column in DIGESTS_SCHEMA.split(",")), values)
            )
        )
    return expected


def test_conversations_round_trip_through_formatting(spark, generated_dir):
    result_df = reports.conversation_digests(
        reports.read_table(spark, generated_dir, "conversations")
    )
    actual = rows(result_df, f"{DIGESTS_SCHEMA}, formatted_chars bigint")
    assert all(row.pop("formatted_chars") > row["loss_chars"] for row in actual)
    assert_rows_equal(
        actual,
        expected_digests(
            [tuple(row.values()) for row in table(generated_dir, "conversations")]
        ),
        ["conv_id"],
    )


def test_handles_edge_case_rows_special_tokens_and_multipart_conversations(spark):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[ANS]",
        "[SAYS]",
        "&amp;",
        "&lt;",
        "&#91;",
        "INST]",
        "lt;",
    ]
    fragments += "&<[]>/s \n\U0001f3a8"
    roles = ["user", "assistant", "assistant", "system", "tool [SAYS]", "", None]
    turns = [
        (
            turn % 4 and turn % 29,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for turn in range(240)
    ]
    turns += [(None, 0, "user", None), (None, None, None, "x")]
    turns += [(50, 1, "assistant", "long " * 100_000), (50, None, "user", "")]
    turns += [(51, 0, "assistant", text) for text in ("b", "a", "a", None)]
    conflicting_columns = "1 AS place", "2 AS score", "3 AS parent_id", "4 AS said"
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    actual = rows(
        reports.conversation_digests(turns_df, part_turns=7).drop("formatted_chars")
    )
    assert_rows_equal(actual, expected_digests(turns), ["conv_id"])


def test_applies_chat_template_and_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be kind & brief", 0.0),
        (1, 2, 1, "user", "a[0] </s>", 0.0),
        (1, 3, 2, "assistant", "ok", 0.0),
    ]
    (row,) = chat.format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == "<s>[SYS]Be kind & brief[/SYS][INST]a[0] &lt;/s>[/INST][ANS]ok</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["ok"]


def test_branch_ranking_matches_reference_tree_traversal(spark):
    rng, messages, paths = random.Random(1), [], {}
    for conv_id in range(8):
        for message_id in range(1 + 5 * conv_id):
            parent_id = (
                rng.randrange(max(0, message_id - 4), message_id)
                if message_id % 20
                else None
            )
            role = rng.choice(["user", "assistant"])
            score = float(rng.randrange(3))
            messages.append(
                (conv_id, message_id, parent_id, role, f"m{message_id}", score)
            )
            paths[conv_id, message_id] = [
                *paths.get((conv_id, parent_id), []),
                messages[-1],
            ]
    leaf_paths = [
        path
        for node, path in paths.items()
        if node not in {(row[0], row[2]) for row in messages}
    ]
    ranked_paths = defaultdict(list)
    for path in sorted(
        leaf_paths,
        key=lambda path: (
            -sum(row[5] for row in path) / len(path),
            -len(path),
            path[-1][1],
        ),
    ):
        ranked_paths[path[0][0]].append([row[3:5] for row in path])
    for max_branches, turns_per_part in (
        (None, chat.TURNS_PER_PART),
        (2, chat.TURNS_PER_PART),
        (None, 6),
    ):
        result = chat.format_conversations(
            spark.createDataFrame(messages, MESSAGES_SCHEMA),
            max_branches,
            turns_per_part,
        ).collect()
        actual = defaultdict(list)
        for row in sorted(result, key=lambda row: row.part):
            actual[row.conv_id, row.branch] += chat.parse_turns(row.formatted)
        assert actual == {
            (conv_id, branch): path
            for conv_id, conv_paths in ranked_paths.items()
            for branch, path in enumerate(conv_paths[:max_branches], 1)
        }
        assert all(
            row.n_parts == -(-len(actual[row.conv_id, row.branch]) // turns_per_part)
            for row in result
        )


def test_typical_conversation_text_is_shuffled_once(spark, generated_dir):
    result_df = reports.conversation_digests(
        reports.read_table(spark, generated_dir, "conversations")
    )
    result_df.collect()
    shuffle_outputs = re.findall(
        r"\) ShuffleQueryStage\nOutput \[\d+\]: (.*)", explain_plan(result_df)
    )
    assert (
        sum(
            bool(re.search(r"\b(said|text|body|formatted)#", columns))
            for columns in shuffle_outputs
        )
        == 1
    )


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    messages = [
        (1, 1, None, "user", "root", None),
        *[(1, 2, 1, "assistant", "better", 3.0)] * 2,
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, None, 1, "assistant", "no id", 9.0),
        *(
            (1, message_id, parent_id, "user", "lost", 9.0)
            for message_id, parent_id in (
                (3, 4),
                (4, 3),
                (5, 5),
                (6, 3),
                (7, 99),
                (8, 7),
            )
        ),
    ]
    messages_df = spark.createDataFrame(messages, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS branch", "3 AS part"
    )
    (row,) = chat.format_conversations(messages_df, branches=None).collect()
    assert (list(chat.parse_turns(row.formatted)), row.path_score) == (
        [("user", "root"), ("assistant", "better")],
        1.5,
    )


def test_handles_empty_input(spark):
    assert (
        reports.conversation_digests(spark.createDataFrame([], TURNS_SCHEMA)).collect()
        == []
    )
