"""Chat transcripts in legal turn order, rendered for training.

A legal conversation may open with a system turn; then user and assistant take
turns and the assistant has the last word. Transcripts that break this are
repaired at the least cost: a turn can be merged into the one before, get
another role, or follow an inserted empty turn. Dynamic programming over the
role of the last turn finds the cheapest repair.

The costs of a stretch of turns, from each role before it to each role after it,
can be computed without knowing the rest. A conversation too large for one task
is therefore solved in parts: first the roles at the parts' borders, then each
part by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, written

#: The role of the last turn; "" before the first.
STATES = ("", "system", "user", "assistant")
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL = 1, 2, 3
#: For a turn whose role is missing or unknown.
NAME = 1
#: Cost of the empty turns that end a conversation after each state.
CLOSING = {"": (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}
#: Turns of a conversation that one task handles at once.
LARGE = 10_000
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def _moves(role: str | None) -> dict[tuple[int, int], tuple[int, str]]:
    """For a turn with this role: cost and kind of the cheapest step between two states."""
    out: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: str, end: str, cost: int, kind: str) -> None:
        cost += 0 if end == role else RELABEL if role in STATES[1:] else NAME
        key = STATES.index(start), STATES.index(end)
        if cost < out.get(key, (np.inf,))[0]:
            out[key] = cost, kind

    for start, following in FOLLOWS.items():
        for end in following:
            offer(start, end, 0, "append")
        if start:
            offer(start, start, MERGE, "merge")
        for between in following:
            for end in FOLLOWS[between]:
                offer(start, end, INSERT, between)
    return out


MOVES = {role: _moves(role) for role in (None, *STATES[1:])}


def _known(role: str | None) -> str | None:
    role = role.strip().lower() if role else None
    return role if role in STATES[1:] else None


def cheapest(steps: list[dict[tuple[int, int], float]], entry: int, closing: list[float]) -> tuple[float, list[int]]:
    """Least total cost and the state after each step, from ``entry``; ``closing`` is added to the last state.

    Ties go to the state listed first.
    """
    costs, back = {entry: 0.0}, []
    for step in steps:
        reached: dict[int, tuple[float, int]] = {}
        for (start, end), cost in sorted(step.items()):
            if start in costs and costs[start] + cost < reached.get(end, (np.inf,))[0]:
                reached[end] = costs[start] + cost, start
        costs = {end: cost for end, (cost, _) in reached.items()}
        back.append({end: start for end, (_, start) in reached.items()})
    total, state = min((cost + closing[end], end) for end, cost in costs.items())
    path = []
    for origin in reversed(back):
        path.append(state)
        state = origin[state]
    return total, path[::-1]


def repaired(roles: list, texts: list, entry: int = 0, leave: int | None = None) -> tuple[float, list[tuple[str, str]]]:
    """Cost and turns of the cheapest repair; ``leave`` fixes the last state and leaves the end open."""
    roles = [_known(r) for r in roles]
    closing = [INSERT * len(CLOSING[s]) for s in STATES]
    if leave is not None:
        closing = [0 if s == leave else np.inf for s in range(len(STATES))]
    total, path = cheapest([{k: c for k, (c, _) in MOVES[r].items()} for r in roles], entry, closing)
    turns, state = [], entry
    for role, text, end in zip(roles, texts, path, strict=True):
        kind = MOVES[role][state, end][1]
        if kind == "merge" and turns:
            turns[-1][1].append(text or "")
        else:
            turns += [[kind, []]] if kind in STATES else []
            turns.append([STATES[end], [text or ""]])
        state = end
    if leave is None:
        turns += [[role, []] for role in CLOSING[STATES[state]]]
    return total, [(role, "\n".join(parts)) for role, parts in turns]


def render(turns: list[tuple[str, str]], goes_on: bool = False, unfinished: bool = False) -> str:
    """The turns one after another; a text cannot pass for a marker.

    ``goes_on``: the first turn belongs to the last of the part before.
    ``unfinished``: the next part goes on with the last turn.
    """
    head, tail = TEMPLATE.split("{text}")
    pieces = [piece for role, text in turns for piece in (head.format(role=role), text.replace("<|", "< |"), tail)]
    if goes_on:
        pieces[0] = "\n"
    return "".join(pieces[:-1] if unfinished else pieces)


def _routes(parts: pd.DataFrame) -> pd.DataFrame:
    """States before and after each part of one conversation."""
    parts = parts.sort_values("part", ignore_index=True)
    steps = []
    for roles in parts["roles"]:
        known = [{k: c for k, (c, _) in MOVES[_known(r)].items()} for r in roles]
        step = {}
        for start in range(len(STATES)):
            for end in range(len(STATES)):
                only = [0 if s == end else np.inf for s in range(len(STATES))]
                cost = cheapest(known, start, only)[0]
                if cost < np.inf:
                    step[start, end] = cost
        steps.append(step)
    _, path = cheapest(steps, 0, [INSERT * len(CLOSING[s]) for s in STATES])
    entry, leave = [0, *path[:-1]], [*path[:-1], None]
    goes_on = []
    for roles, start, end in zip(parts["roles"], entry, leave, strict=True):
        closing = [INSERT * len(CLOSING[s]) if end is None else 0 if i == end else np.inf for i, s in enumerate(STATES)]
        first = cheapest([{k: c for k, (c, _) in MOVES[_known(r)].items()} for r in roles], start, closing)[1][0]
        goes_on.append(MOVES[_known(roles[0])][start, first][1] == "merge")
    return parts[["conv_id", "part"]].assign(
        entry=entry, leave=pd.array(leave, "Int32"), goes_on=goes_on, unfinished=[*goes_on[1:], False]
    )


def format_conversations(turns: DataFrame, large: int = LARGE) -> DataFrame:
    """One row per conversation: ``text`` as rendered, the repaired ``turns`` and the repair's ``cost``.

    Turns are ordered by number, then role and text. Rows that repeat a turn
    exactly count once. Turns without a conversation id form one conversation.
    Roles are read without regard to case; missing and unknown roles are named
    at a small cost; a missing text is empty. A conversation of more than
    ``large`` turns is repaired in parts by several tasks and put together at the
    end; the total cost is the least possible in any case, though equally cheap
    repairs may differ with the parts.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text").distinct()
    sizes = turns.groupBy(F.col("conv_id").cast("long").alias("id")).count().where(F.col("count") > large)
    sizes = written(sizes.select("id"), "large-conversations")
    is_large = F.col("conv_id").eqNullSafe(F.col("id"))
    # Ranges of turns keep a large conversation's order across tasks.
    ranges = rows.join(sizes, is_large, "left_semi").repartitionByRange("conv_id", "turn", "role", "text")
    placed = rows.join(sizes, is_large, "left_anti").withColumn("part", F.lit(0))
    placed = placed.union(ranges.withColumn("part", F.spark_partition_id()))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    parts = written(placed.groupBy("conv_id", "part").agg(ordered.alias("given")), "conversation-parts")

    # Only large conversations have several parts, and no more than there are partitions.
    several = parts.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select(F.col("conv_id").alias("id"))
    split = parts.join(several, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")
    split = split.select("conv_id", "part", F.col("given.role").alias("roles"))
    schema = "conv_id long, part int, entry int, leave int, goes_on boolean, unfinished boolean"
    routes = split.groupBy("conv_id").applyInPandas(_routes, schema).withColumnsRenamed({"conv_id": "id", "part": "p"})
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("p"))
    routed = parts.join(written(routes, "conversation-borders"), same, "left")

    @F.pandas_udf("text string, turns array<struct<role: string, text: string>>, cost double")
    def repair(roles: pd.Series, texts: pd.Series, entry: pd.Series, leave: pd.Series, goes_on: pd.Series, open_: pd.Series) -> pd.DataFrame:
        out = []
        for r, t, first, last, joined, unfinished in zip(roles, texts, entry, leave, goes_on, open_, strict=True):
            cost, legal = repaired(list(r), list(t), int(first), None if last < 0 else int(last))
            out.append((render(legal, joined, unfinished), [{"role": a, "text": b} for a, b in legal], cost))
        return pd.DataFrame(out, columns=["text", "turns", "cost"])

    flags = [F.coalesce(F.col(c), F.lit(x)) for c, x in (("entry", 0), ("leave", -1), ("goes_on", False), ("unfinished", False))]
    done = routed.select("conv_id", "part", "entry", "goes_on", repair("given.role", "given.text", *flags).alias("r"))
    done = done.select("conv_id", "part", "entry", "goes_on", "r.*")
    whole = done.where("entry is null").select("conv_id", "text", "turns", "cost")
    return whole.union(_put_together(done.where("entry is not null")))


def _put_together(parts: DataFrame) -> DataFrame:
    """One row per conversation from its repaired parts; a turn that goes on in the next part becomes one again."""

    def add(turns: Column, part: Column) -> Column:
        before, first = F.element_at(turns, -1), F.element_at(part["turns"], 1)
        joined = F.struct(before["role"].alias("role"), F.concat(before["text"], F.lit("\n"), first["text"]).alias("text"))
        rest = F.slice(part["turns"], F.lit(2), F.size(part["turns"]))
        going_on = F.concat(F.slice(turns, F.lit(1), F.size(turns) - 1), F.array(joined), rest)
        return F.when(part["goes_on"], going_on).otherwise(F.concat(turns, part["turns"]))

    rows = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "goes_on", "text", "turns"))).alias("parts"), F.sum("cost").alias("cost")
    )
    later = F.slice("parts", F.lit(2), F.size("parts"))
    return rows.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
        F.aggregate(later, F.element_at("parts", 1)["turns"], add).alias("turns"),
        "cost",
    )


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the corpus in legal turn order, rendered for training."""
    return format_conversations(corpus_table(spark, folder, "conversations"))
