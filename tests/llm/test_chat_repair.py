"""Tests for chat repair and rendering. All conversations are synthetic."""

import re
from itertools import groupby, product

import pytest

from tests.llm.corpus import with_conflicting_columns
from waybill.llm.chat_repair import ChatFormat, repair_and_render
from waybill.operators.ordered import HOT_GROUP_SETTING

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant")
BRACKET_FORMAT = ChatFormat(opening="[{role}:", closing="]", merge_separator="+")


def collect_transcripts(turns_df, chat_format=BRACKET_FORMAT, **options):
    """Return (repair cost, roles, text) by conversation ID, combined across all parts."""
    rows = (
        repair_and_render(turns_df, chat_format, **options)
        .orderBy("conv_id", "part")
        .collect()
    )
    transcripts = {}
    for conv_id, parts in groupby(rows, lambda row: row.conv_id):
        costs, roles, texts = zip(
            *((part.cost, part.roles, part.text) for part in parts)
        )
        transcripts[conv_id] = (sum(costs), sum(roles, []), "".join(texts))
    return transcripts


def conversation(conv_id, *roles):
    return [(conv_id, turn, role, f"t{turn}") for turn, role in enumerate(roles)]


def brute_force_min_cost(roles):
    """Return the minimum cost over all order-preserving alignments to a valid role sequence."""
    costs = []
    for has_system, steps in product((0, 1), product(range(4), repeat=len(roles))):
        positions = [sum(steps[: n + 1]) for n in range(len(roles))]
        n_pairs = max((positions[-1] - has_system) // 2 + 1, 1)
        valid_roles = ["system"] * has_system + ["user", "assistant"] * n_pairs
        relabel_cost = sum(
            (3 if role else 1) * (role != valid_roles[i])
            for role, i in zip(roles, positions)
        )
        n_filled = len(set(positions))
        costs.append(
            relabel_cost + (len(roles) - n_filled) + 2 * (len(valid_roles) - n_filled)
        )
    return min(costs)


@pytest.mark.parametrize("part_turns", [1, 3, 1024])
def test_repair_is_valid_and_minimum_cost_for_all_short_conversations(
    frame, part_turns
):
    cases = [
        roles
        for length in range(1, 5)
        for roles in product([*ROLES, None], repeat=length)
    ]
    rows = [row for n, roles in enumerate(cases) for row in conversation(n, *roles)]
    repaired = collect_transcripts(
        frame(TURNS_SCHEMA, *reversed(rows)), part_turns=part_turns
    )
    for input_roles, (cost, roles, text) in zip(cases, repaired.values(), strict=True):
        assert cost == brute_force_min_cost(input_roles)
        assert re.fullmatch(
            r"(\[system:[^]]*])?(\[user:[^]]*]\[assistant:[^]]*])+", text
        )
        assert re.findall(r"\[(\w+):", text) == roles
        assert re.findall(r"t(\d)", text) == [
            str(turn) for turn in range(len(input_roles))
        ]


def test_merges_relabels_and_insertions_are_counted_and_rendered(frame):
    turns = conversation(1, "user", "user", "assistant", "system", "assistant", "user")
    row = repair_and_render(frame(TURNS_SCHEMA, *turns)).first()
    assert (row.n_turns, row.n_merged, row.n_relabelled, row.n_inserted) == (6, 1, 1, 1)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n"
        for role, text in zip(
            ["user", "assistant"] * 3, ["t0\n\nt1", "t2", "t3", "t4", "t5", ""]
        )
    )


def test_edge_case_turns_are_ordered_deterministically(frame):
    long_text = "é" * 1_000_000
    turns_df = frame(
        TURNS_SCHEMA,
        (1, None, "assistant", "last"),
        (1, 0, "GPT", "b"),
        (1, 0, " Human ", "a"),
        (1, 0, " Human ", "a"),
        (1, 5, "narrator", None),
        (None, 1, "user", long_text),
        (None, 2, None, ""),
    )
    texts = {
        conv_id: text
        for conv_id, (*_, text) in collect_transcripts(
            with_conflicting_columns(turns_df)
        ).items()
    }
    assert texts == {
        1: "[user:a][assistant:b][user:][assistant:last]",
        None: f"[user:{long_text}][assistant:]",
    }


def test_hot_key_conversation_is_split_and_fully_rendered(spark):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "100")
    rows = conversation(1, *["user", "user", "assistant"] * 1000)
    cost, _, text = collect_transcripts(
        session.createDataFrame(rows, TURNS_SCHEMA), part_turns=64
    )[1]
    assert cost == 1000
    assert text == "".join(
        f"[user:t{n}+t{n + 1}][assistant:t{n + 2}]" for n in range(0, 3000, 3)
    )


def test_empty_input_returns_no_rows(frame):
    assert repair_and_render(frame(TURNS_SCHEMA)).collect() == []
