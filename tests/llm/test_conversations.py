"""Conversation repair against a search over all repairs.  All turns are made up for these tests."""

import hashlib
import random

from stockyard.llm import conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, repaired turns) of (role, text, fault) turns, keeping the best repair for each last role."""
    best = {"": (0, "", ())}

    def offer(states, last, repair):
        if last not in states or repair[:2] < states[last][:2]:
            states[last] = repair

    def insert():
        for _ in range(4):
            for last, (cost, audit, said) in list(best.items()):
                offer(best, DUE[last], (cost + 2, audit + "I", (*said, ROLES[DUE[last]] + ":")))

    for role, text, fault in turns:
        insert()
        then = {}
        for last, (cost, audit, said) in best.items():
            offer(then, last, (cost + 3, audit + "D", said))
            if fault != "must go":
                cost, due = cost + (fault == "truncated"), DUE[last]
                if role[0] == due or (role[0] == "s" and not last):
                    offer(then, role[0], (cost, audit + "K", (*said, f"{role}:{text}")))
                offer(then, due, (cost + 2, audit + "R", (*said, f"{ROLES[due]}:{text}")))
        best = then
    insert()
    return min((best[last] for last in ("", "a") if last in best), key=lambda repair: repair[:2])


def test_audits_are_the_cheapest_and_least():
    draw = random.Random(1)
    faults = ["", "truncated", "must go"]
    roles = ["system", "user", "assistant", "other"]
    coded = [bytes(draw.choice(b"addddeegggghfcjl") for _ in range(draw.randint(0, 40))) for _ in range(300)]
    plans = conversations.repairs(coded)
    for codes, (cost, audit) in zip(coded, plans, strict=True):
        turns = [(roles[(code - 97) // 3], "", faults[(code - 97) % 3]) for code in codes]
        assert (cost, audit.decode()) == cheapest(turns)[:2]


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    draw = random.Random(2)
    coded = [bytes(draw.choice(b"addddeegggghfcjl") for _ in range(size)) for size in (100, 7, 8, 1, 0, 64)]
    whole = conversations.repairs(coded)
    monkeypatch.setattr(conversations, "BLOCK", 8)
    assert conversations.repairs(coded) == whole


def test_report(spark):
    turns = [
        (1, 0, "user", "Where?"), (1, 1, "assistant", "Here."),
        (2, 0, "user", "Who?"), (2, 4, "user", "Who?"), (2, 5, "assistant", "Me"), (2, 6, "assistant", " \t"),
        (3, None, None, "Hi!"), (3, None, "user", None), (3, 5, "user", "x"),
        (None, 1, "system", "Be kind."), (4, 1, "tool", ""),
    ]
    table = spark.createDataFrame([(*turn, 1, "x") for turn in turns],
                                  "conv_id long, turn int, role string, text string, row int, audit string")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in conversations.repair_report(table, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    third = got.pop(3)
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Where?", "assistant:Here.")),
        2: (3, 1, 1, 1, 2, 7, "KDKD", digest("user:Who?", "assistant:Me")),
        4: (0, 1, 0, 0, 0, 3, "D", digest()),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 3, "D", digest()),
    }
    want = cheapest([(" ", "Hi!", ""), ("user", " ", "must go"), ("user", "x", "truncated")])
    assert third == (0, 1, 0, 1, 2, *want[:2], digest(*want[2]))
    assert conversations.repair_report(table.limit(0)).count() == 0


def test_long_and_repeated_turns(spark):
    long = "A word. " * 200_000
    turns = [(1, 0, "user", long), (1, 1, "assistant", long), (1, 2, "assistant", long)]
    turns += [(2, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(20_000)]
    report = conversations.repair_report(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {row["conv_id"]: row for row in report.collect()}
    assert (got[1]["duplicate"], got[1]["audit"]) == (1, "KKD")
    assert got[1]["repaired_sha256"] == hashlib.sha256(f"user:{long}\nassistant:{long}".encode()).hexdigest()
    assert (got[2]["cost"], got[2]["audit"]) == (0, "K" * 20_000)
