"""Repair of damaged conversations: the cheapest edits that make the turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept (K), deleted (D) or given the role that fits (R), and turns
without text inserted (I).  The letters of the edits, in order, are the audit of a repair; among
the cheapest repairs the one with the least audit is chosen.

Each turn is one byte in this step: its role and its fault.  So what meets for a conversation is
no longer than the audit that it gets.  First the cost of the best repair from every turn on
is computed, for each role that the turn before may have.  Edits that keep to these costs are arcs
between (turn, role before) nodes.  Nodes are ranked by their least audit of 1, 2, 4, ... letters,
each time from the ranks of the round before, while a pointer leads to the node that far on.  The
ranks choose the arcs, and the pointers read the whole audit in as many steps.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stockyard.session import stored

BLANKS = " \t\n\r\x0b\x0c"
INITIALS = "sua"
CHUNK_BITS = 16  # turns are gathered in chunks of at most 2^16
BLOCK = 1 << 13  # turns that are solved at a time
EDITS = b"DIKR"
NEVER = 1 << 40
BATCH_CHARACTERS = 1 << 21

# States: nothing said yet, after a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)  # who speaks next in each state
END = 12  # the code after the last turn


def edit_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(costs, states, steps) of each edit, for each code of a turn and each state before it.
    A code is 3 * role (system, user, assistant, other) + fault (none, truncated, must go)."""
    costs = np.full((END + 1, 4, 4), NEVER)
    states, steps = np.zeros_like(costs), np.zeros_like(costs)
    for code in range(END + 1):
        role, fault = divmod(code, 3)
        for state in range(4):
            due = DUE[state]
            costs[code, state, 1], states[code, state, 1] = 2, due
            if code == END:
                continue
            costs[code, state, 0], states[code, state, 0] = 3, state
            steps[code, state, [0, 2, 3]] = 1
            if fault < 2:
                said = role + 1
                if said == due or (said == SYSTEM and state == NOTHING):
                    costs[code, state, 2], states[code, state, 2] = fault, said
                costs[code, state, 3], states[code, state, 3] = 2 + fault, due
    return costs, states, steps


COSTS, STATES, STEPS = edit_tables()


def least_sums(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The costs from state to state over two stretches, from those over each."""
    return (first[..., :, :, None] + second[..., None, :, :]).min(axis=-2)


def turn_costs() -> np.ndarray:
    """The least cost from state to state over one turn of each code, with inserts before it."""
    same = np.where(np.eye(4, dtype=bool), 0, NEVER)
    insert = same.copy()
    insert[range(4), DUE] = 2
    inserts = least_sums(least_sums(insert, insert), insert)
    over = np.full((END + 1, 4, 4), NEVER)
    for code in range(END):
        for state in range(4):
            for edit in (0, 2, 3):
                to = STATES[code, state, edit]
                over[code, state, to] = min(over[code, state, to], COSTS[code, state, edit])
    over = least_sums(inserts, over)
    over[END] = same
    return over


OVER_TURN = turn_costs()
FINAL_COSTS = np.array([0, 4, 2, 0])  # of the inserts that a conversation needs at its end


def costs_to_end(codes: np.ndarray, ends: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from each place in each state.  ``ends`` is the end of each place's
    stretch, and ``after`` the costs of each state there."""
    over, span, at = OVER_TURN[codes], 1, np.arange(len(codes))
    while span < (ends - at).max(initial=0) + 1:
        over = np.minimum(least_sums(over, over[np.minimum(at + span, ends)]), NEVER)
        span *= 2
    return (over + after[:, None, :]).min(axis=2)


def least_paths(
    codes: np.ndarray, ends: np.ndarray, costs: np.ndarray, starts: np.ndarray, final: bool
) -> list[tuple[bytes, int]]:
    """The least audit from each start node to its stretch's end, and the state there."""
    place, state = np.divmod(np.arange(4 * len(codes)), 4)
    code = codes[place]
    targets = 4 * (place[:, None] + STEPS[code, state]) + STATES[code, state]
    flat = np.append(costs.ravel(), NEVER)
    best = COSTS[code, state] + flat[np.minimum(targets, len(flat) - 1)] == flat[:-1, None]
    best &= (flat[:-1, None] < NEVER) & (final | (code[:, None] != END))
    letter = np.where(best.any(axis=1), best.argmax(axis=1) + 1, 0)
    nodes = np.arange(len(letter))
    ranks = letter
    follow = np.where(letter > 0, targets[nodes, letter - 1], nodes)
    pointers, lengths = [follow], (letter > 0).astype(np.int64)
    while (letter[pointers[-1][starts]] > 0).any():
        follow = pointers[-1]
        ranks = np.unique(ranks * (len(nodes) + 5) + ranks[follow], return_inverse=True)[1]
        lengths = lengths + lengths[follow]
        pointers.append(follow[follow])
    first = np.where(best, np.arange(1, 5) * len(nodes) * 2 + ranks[np.minimum(targets, len(nodes) - 1)], NEVER)
    letter = np.where(letter > 0, first.argmin(axis=1) + 1, 0)

    counts = lengths[starts]
    path = np.repeat(starts, counts)
    step = np.arange(len(path)) - np.repeat(np.cumsum(counts) - counts, counts)
    for k, follow in enumerate(pointers):
        path = np.where(step >> k & 1, follow[path], path)
    audit = np.frombuffer(b" " + EDITS, np.uint8)[letter[path]].tobytes()
    cuts = np.cumsum([0, *counts])
    return [
        (audit[a:b], int(pointers[-1][start] % 4))
        for a, b, start in zip(cuts[:-1], cuts[1:], starts, strict=True)
    ]


def solved(conversations: list[np.ndarray]) -> list[tuple[int, bytes]]:
    """(cost, audit) of some conversations that fit into memory together."""
    sizes = np.array([len(own) + 1 for own in conversations])
    codes = np.concatenate([part for own in conversations for part in (own, [END])]).astype(np.int64)
    lasts = np.cumsum(sizes) - 1
    ends = np.repeat(lasts, sizes)
    costs = costs_to_end(codes, ends, np.broadcast_to(FINAL_COSTS, (len(codes), 4)))
    starts = 4 * (lasts - sizes + 1)
    audits = least_paths(codes, ends, costs, starts, True)
    return [(int(cost), audit) for cost, (audit, _) in zip(costs.ravel()[starts], audits, strict=True)]


def solved_in_blocks(conversation: np.ndarray) -> tuple[int, bytes]:
    """(cost, audit) of one long conversation: costs go from block to block backwards, of which
    only those between blocks are kept, and the audit is read forwards."""
    blocks = [np.append(conversation[k : k + BLOCK], END) for k in range(0, len(conversation), BLOCK)]

    def block_costs(block: np.ndarray, after: np.ndarray) -> np.ndarray:
        return costs_to_end(block, np.full(len(block), len(block) - 1), np.broadcast_to(after, (len(block), 4)))

    after = [FINAL_COSTS]
    for block in reversed(blocks):
        after.append(block_costs(block, after[-1])[0])
    total, state, audits = int(after[-1][NOTHING]), NOTHING, []
    for k, block in enumerate(blocks):
        costs = block_costs(block, after[len(blocks) - 1 - k])
        ends = np.full(len(block), len(block) - 1)
        [(audit, state)] = least_paths(block, ends, costs, np.array([state]), k == len(blocks) - 1)
        audits.append(audit)
    return total, b"".join(audits)


def repairs(codes: list[bytes]) -> list[tuple[int, bytes]]:
    """(cost, audit) of each conversation, given as the codes of its turns as letters from a."""
    out, some, turns = [], [], 0
    for text in [*codes, None]:
        own = None if text is None else np.frombuffer(text, np.uint8) - ord("a")
        if some and (own is None or turns + len(own) > BLOCK):
            out += solved(some)
            some, turns = [], 0
        if own is not None and len(own) > BLOCK:
            out.append(solved_in_blocks(own))
        elif own is not None:
            some.append(own)
            turns += len(own) + 1
    return out


def illegal_pairs(codes: bytes) -> int:
    """Neighbouring turns whose roles can't follow each other."""
    roles = (np.frombuffer(codes, np.uint8) - ord("a")) // 3
    legal = np.isin(4 * roles[:-1] + roles[1:], [4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1])
    return int(np.count_nonzero(~legal))


def repair_plans(codes: pa.Array) -> pa.Array:
    """(illegal, cost, audit) of each conversation."""
    texts = [value.as_buffer().to_pybytes() for value in codes]
    plans = repairs(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array([illegal_pairs(text) for text in texts], pa.int64()),
            pa.array([cost for cost, _ in plans], pa.int64()),
            pa.array([audit.decode() for _, audit in plans], pa.string()),
        ],
        ["illegal", "cost", "audit"],
    )


def turn_order() -> list[Column]:
    """The order of a conversation's turns.  Turns with one number go by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]


def with_spaces(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, text_key), in which a null role or text is one space."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("text_key"),
    )


def coded_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, row, blank, duplicate, truncated, code) of each turn; rows are numbered in
    order, with gaps."""
    ending = F.rtrim(F.col("text"), F.lit(BLANKS))
    numbered = stored(
        turns.select(
            "conv_id", "turn", "role", "text_key",
            (ending == "").alias("blank"),
            (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("open"),
            # Tells equal turns apart, so that even very many of them are sorted in several tasks.
            F.monotonically_increasing_id().alias("tie"),
        )
        .orderBy("conv_id", *turn_order(), "tie")
        .withColumn("row", F.monotonically_increasing_id()),
        "numbered_turns",
    )
    said = numbered.groupBy("conv_id", "role", "text_key").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("times")
    )
    repeated = stored(said.where("times > 1").drop("times"), "repeated_turns").alias("said")
    same = [F.col(f"turns.{name}").eqNullSafe(F.col(f"said.{name}")) for name in ("conv_id", "role", "text_key")]
    duplicate = ~F.col("blank") & F.coalesce(F.col("row") > F.col("said.first"), F.lit(False))
    truncated = ~F.col("blank") & ~F.col("duplicate") & F.col("open")
    role = F.instr(F.lit(INITIALS), F.left(F.col("role"), F.lit(1)))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    fault = F.when(F.col("blank") | F.col("duplicate"), 2).when(F.col("truncated"), 1).otherwise(0)
    return (
        numbered.alias("turns")
        .join(repeated, same, "left")
        .select("turns.*", duplicate.alias("duplicate"))
        .withColumn("truncated", truncated)
        .select(
            "conv_id", "turn", "row", "blank", "duplicate", "truncated",
            F.char(F.lit(ord("a")) + 3 * role + fault).alias("code"),
        )
    )


def conversation_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation."""
    coded = stored(coded_turns(turns), "coded_turns")
    in_order = lambda key, value: F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda one: one[value]), ""
    )
    faults = ("blank", "duplicate", "truncated")
    chunks = coded.groupBy("conv_id", F.shiftright("row", CHUNK_BITS).alias("chunk")).agg(
        in_order("row", "code").alias("codes"), *[F.count_if(fault).alias(fault) for fault in faults]
    )
    plans = chunks.groupBy("conv_id").agg(
        in_order("chunk", "codes").alias("codes"), *[F.sum(fault).alias(fault) for fault in faults]
    )
    numbers = coded.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps")
    )
    same = F.col("plans.conv_id").eqNullSafe(F.col("numbers.conv_id"))
    repair_plan = F.arrow_udf(repair_plans, "illegal long, cost long, audit string")
    return (
        plans.withColumn("plan", repair_plan("codes")).alias("plans")
        .join(numbers.alias("numbers"), same)
        .select("plans.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *faults, "plan.*")
    )


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of repaired conversations, as (conv_id, role, text), from (conv_id, role, text,
    audit) rows in order; the first row of each conversation holds its audit and no turn."""
    conversation, audit, at, before = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, before
        while audit[at : at + 1] == "I":
            before = "assistant" if before == "user" else "user"
            at += 1
            yield conversation, before, ""

    for conv_id, role, text, plan in rows:
        if plan is not None:
            yield from inserted()
            conversation, audit, at, before = conv_id, plan, 0, ""
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit == "D":
            continue
        if edit == "R":
            role = "assistant" if before == "user" else "user"
        before = "user" if role[0] == "u" else role
        yield conversation, role, text
    yield from inserted()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, role, text) of the repaired conversations.  Each conversation lies in one
    partition, with its turns in order; they are read one after the other, never all at once."""
    kind = turns.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)
    audits = plans.select(
        "conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
        F.lit("").alias("text"), F.lit(0).cast("long").alias("text_key"), "audit",
    )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (id_type, pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, of) for column, of in zip(columns, types, strict=True)], ["conv_id", "role", "text"]
        )

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        some, size = [], 0
        for turn in edited(rows):
            some.append(turn)
            size += len(turn[2]) + 100
            if size > BATCH_CHARACTERS:
                yield batch_of(some)
                some, size = [], 0
        yield batch_of(some)

    return (
        turns.withColumn("audit", F.lit(None).cast("string"))
        .unionByName(audits)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *turn_order())
        .select("conv_id", "role", "text", "audit")
        .mapInArrow(edit, f"conv_id {kind.simpleString()}, role string, text string")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of conversations whose turns follow each other within a partition: of
    the lines ``role:text``, read one after the other."""
    kind = turns.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        ids.append(conversation)
                        found.append(digest.hexdigest())
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(found, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            last = [pa.array([conversation], id_type), pa.array([digest.hexdigest()])]
            yield pa.RecordBatch.from_arrays(last, ["conv_id", "sha256"])

    return turns.mapInArrow(digested, f"conv_id {kind.simpleString()}, sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` needs conv_id, turn (a number), role and text; other columns are not read.
    ``ids`` may name conversations (conv_id) to report even if none of their turns is left.
    Returns one row per conversation: conv_id; gaps, the missing turn numbers between the first
    and the last; blank, duplicate and truncated, the turns by their first fault; illegal,
    neighbours whose roles can't follow each other; cost and audit of the repair; and
    repaired_sha256, a digest of the repaired turns.

    A role or text that is null is one space, so such a text is blank.  Turns without a number
    come first; turns with one number go by role and text, and equal ones are duplicates.  Rows
    without a conv_id are one conversation.  One without turns has zeros, an empty audit and the
    digest of an empty text, and so has one that loses all its turns, but for its faults and cost.
    An empty table gives no rows but those of ``ids``.
    """
    turns = with_spaces(conversations)
    plans = stored(conversation_plans(turns), "conversation_plans")
    digests = conversation_digests(repaired_turns(turns, plans.select("conv_id", "audit")))
    named = (conversations if ids is None else ids.select("conv_id").union(conversations.select("conv_id")))
    same = lambda table: F.col("named.conv_id").eqNullSafe(F.col(f"{table}.conv_id"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        named.select("conv_id").distinct().alias("named")
        .join(plans.alias("plans"), same("plans"), "left")
        .join(digests.alias("digests"), same("digests"), "left")
        .select(
            "named.conv_id",
            *[F.coalesce(number, F.lit(0)).cast("long").alias(number) for number in numbers],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
