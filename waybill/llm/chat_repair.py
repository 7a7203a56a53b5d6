"""Repair the role order of conversations at minimum cost and render them for training.

A state machine defines the valid role transitions. A dynamic program over turns and states finds
the minimum-cost way to make a conversation valid, by merging a turn into the previous one,
relabelling its role, or inserting empty turns. No text is dropped or reordered.

Long conversations are split into parts. Each part yields a small table of minimum costs between
entry and exit states. These tables determine the state at each boundary, and the parts are then
rendered independently. Splitting does not change the repair cost, and no row holds more than one
part's text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from waybill.operators.ordered import OrderedGroups

START, END = "<start>", "<end>"

# Valid role transitions. The state is the role of the previous turn.
LEGAL_TURNS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", END),
}

# Common aliases for the three canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}

_OPEN, _MERGE, _INSERT = "open", "merge", "insert"
_ROUTES_SCHEMA = "array<struct<entry: string, exit: string, cost: long>>"
_RENDERED_SCHEMA = """n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long,
    roles array<string>, text string"""


@dataclass(frozen=True)
class ChatFormat:
    """Valid role transitions, repair costs and the chat template."""

    legal_turns: Mapping[str, Sequence[str]] = field(default_factory=LEGAL_TURNS.copy)
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3
    # Cost of assigning a role to a turn whose role is null or unknown.
    label_cost: int = 1
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"


def repair_and_render(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat(), part_turns: int = 1024
) -> DataFrame:
    """Repair and render each conversation in a table of `conv_id`, `turn`, `role` and `text`.

    Returns one row per conversation and zero-based `part` of up to `part_turns` turns: `n_turns`
    read, `n_merged`, `n_relabelled`, `n_inserted`, the repair `cost`, the `roles` of the turns that
    begin in the part, and the rendered `text`. Concatenating the parts gives the full conversation.

    Roles are trimmed and lowercased; a null or unknown role gets the lowest-cost label. Null text
    is treated as empty. Turns are sorted by number (nulls last), then by the order of roles in
    `legal_turns`, then by text. Duplicate rows count once. Rows with a null `conv_id` form one
    conversation. Text is never truncated. Other columns are ignored, and empty input gives an empty
    result.
    """
    repairer = _Repairer(chat_format)
    parts = _split_conversations(turns, chat_format, part_turns)
    is_single_part = (F.col("part") == 0) & F.col("is_last")
    single_part_df = parts.where(is_single_part).withColumns(
        {"entry": F.lit(START), "exit": F.lit(END)}
    )

    multi_part_df = parts.where(~is_single_part)
    routes = _apply_per_row(repairer.routes, _ROUTES_SCHEMA, "turns.role").alias(
        "routes"
    )
    sorted_routes = F.sort_array(F.collect_list(F.struct("part", "routes")))["routes"]
    best_routes_df = (
        multi_part_df.select("conversation", "part", routes)
        .groupBy("conversation")
        .agg(sorted_routes.alias("routes"))
        .withColumn(
            "routes", _apply_per_row(_find_min_cost_path, _ROUTES_SCHEMA, "routes")
        )
        .select("conversation", F.posexplode("routes").alias("part", "route"))
        .select("conversation", "part", "route.entry", "route.exit")
    )
    return (
        single_part_df.unionByName(
            multi_part_df.join(best_routes_df, ["conversation", "part"])
        )
        .withColumn(
            "rendered",
            _apply_per_row(repairer.render, _RENDERED_SCHEMA, "turns", "entry", "exit"),
        )
        .select("conversation.conv_id", "part", "rendered.*")
    )


def _split_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_turns: int
) -> DataFrame:
    """Return one row per `conversation` and `part`, with sorted `turns` and an `is_last` flag."""
    roles = [role for role in chat_format.legal_turns if role != START]
    role_mapping = {**chat_format.aliases, **{role: role for role in roles}}
    role_lookup = F.create_map(
        *(F.lit(name) for pair in role_mapping.items() for name in pair)
    )
    role = F.try_element_at(role_lookup, F.lower(F.trim("role")))
    normalized_df = turns.select(
        F.struct(F.col("conv_id").alias("conv_id")).alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.array_position(F.lit(roles), role).alias("role_order"),
        role.alias("role"),
        F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )
    numbered_turns = (
        OrderedGroups.of(
            normalized_df,
            ["conversation"],
            ["unnumbered", "turn", "role_order", "text"],
        )
        .with_earlier_sum("position", F.lit(1))
        .with_next("next_turn", F.struct("turn"))
    )
    part = (
        F.floor(F.coalesce("position", F.lit(0)) / part_turns).cast("int").alias("part")
    )
    return numbered_turns.rows.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        ),
        F.bool_or(F.col("next_turn").isNull()).alias("is_last"),
    )


def _apply_per_row(func: Callable, schema: str, *columns: str) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), result_type
        )

    return F.arrow_udf(apply, schema).asNondeterministic()(*columns)


def _find_min_cost_path(parts: list[list[dict]]) -> list[dict]:
    """Select one route per part to form the minimum-cost path from `START` to `END`."""
    best_paths = {START: (0, None)}
    for routes in parts:
        prev_paths, best_paths = best_paths, {}
        for route in routes:
            if route["entry"] in prev_paths:
                cost, path = prev_paths[route["entry"]]
                _relax_state(
                    best_paths, route["exit"], cost + route["cost"], (path, route)
                )
    return _steps(best_paths[END][1])


def _relax_state(
    best_paths: dict[str, tuple], state: str, cost: int, path: tuple
) -> None:
    """Keep the lowest-cost path to `state`. Ties keep the existing path."""
    if state not in best_paths or cost < best_paths[state][0]:
        best_paths[state] = (cost, path)


def _steps(path: tuple | None) -> list:
    """Return a path's steps in order. A path is a linked list: None or `(previous_path, step)`."""
    steps = []
    while path:
        path, step = path
        steps.append(step)
    return steps[::-1]


@dataclass(frozen=True)
class _Repairer:
    """Repairs one part of a conversation using dynamic programming."""

    chat: ChatFormat

    def routes(self, roles: list[str | None]) -> list[dict]:
        """Return the minimum cost from each entry state to each reachable exit state."""
        return [
            {"entry": entry_state, "exit": exit_state, "cost": cost}
            for entry_state in self.chat.legal_turns
            for exit_state, (cost, _) in self._search(roles, entry_state).items()
        ]

    def render(self, turns: list[dict], entry_state: str, exit_state: str) -> dict:
        cost, path = self._search([turn["role"] for turn in turns], entry_state)[
            exit_state
        ]
        fragments = []
        roles = []
        action_counts = Counter()
        turn_iter = iter(turns)
        for action, role in _steps(path):
            if role == END:
                fragments.append(self.chat.closing)
                break
            if action == _MERGE:
                fragments.append(self.chat.merge_separator)
            else:
                fragments.append(
                    self.chat.closing if roles or entry_state != START else ""
                )
                fragments.append(self.chat.opening.format(role=role))
                roles.append(role)
            action_counts[action] += 1
            if action != _INSERT:
                turn = next(turn_iter)
                fragments.append(turn["text"])
                action_counts["relabel"] += turn["role"] != role
        return {
            "n_turns": len(turns),
            "n_merged": action_counts[_MERGE],
            "n_relabelled": action_counts["relabel"],
            "n_inserted": action_counts[_INSERT],
            "cost": cost,
            "roles": roles,
            "text": "".join(fragments),
        }

    def _search(self, roles: list[str | None], entry_state: str) -> dict[str, tuple]:
        """Return the cost and path of the minimum-cost repair ending in each state."""
        chat_format = self.chat
        best_paths = {entry_state: (0, None)}
        for input_role in roles:
            prev_paths = self._with_insertions(best_paths)
            best_paths = {}
            prev_paths.pop(END, None)
            relabel_cost = (
                chat_format.label_cost
                if input_role is None
                else chat_format.relabel_cost
            )
            for state, (cost, path) in prev_paths.items():
                transitions = [
                    (_OPEN, role, 0)
                    for role in chat_format.legal_turns[state]
                    if role != END
                ]
                if state != START:
                    transitions.append((_MERGE, state, chat_format.merge_cost))
                for action, role, step_cost in transitions:
                    step_cost += 0 if role == input_role else relabel_cost
                    _relax_state(
                        best_paths, role, cost + step_cost, (path, (action, role))
                    )
        return self._with_insertions(best_paths)

    def _with_insertions(self, best_paths: dict[str, tuple]) -> dict[str, tuple]:
        """Extend the paths by inserting empty turns. A valid transition to `END` has no cost."""
        best_paths = dict(best_paths)
        for _ in self.chat.legal_turns:
            for state, (cost, path) in list(best_paths.items()):
                for role in self.chat.legal_turns.get(state, ()):
                    step_cost = 0 if role == END else self.chat.insert_cost
                    _relax_state(
                        best_paths, role, cost + step_cost, (path, (_INSERT, role))
                    )
        return best_paths
