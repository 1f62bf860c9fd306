"""Repair of made-up damaged conversations, against all possible edits of short ones."""

import hashlib
import itertools
import random
import re

import pytest

from cumulus.llm.conversation_repair import Message, Repair, fault_of, repaired, summaries

SCHEMA = "conv_id long, turn long, role string, text string, place int, cost string"


def cheapest(messages):
    """Least cost, first letters and result of every way to edit (role, fault) pairs."""
    found = []
    gaps = [("", ""), ("I", "u"), ("I", "a")]
    choices = [[("D", "", 2)] + ([(k, r, c + 5 * (fault == "truncated")) for k, r, c in (("K", role[:1], 0), ("R", "u", 1), ("R", "a", 1))] if fault in (None, "truncated") else []) for role, fault in messages]
    for between in itertools.product(gaps, repeat=len(messages) + 1):
        for edits in itertools.product(*choices):
            parts = [x for gap, edit in zip(between, (*edits, ("", "", 0))) for x in ((*gap, 5 * bool(gap[0])), edit)]
            if re.fullmatch("(s?(ua)+)?", "".join(p[1] for p in parts)):
                found.append((sum(p[2] for p in parts), "".join(p[0] for p in parts), "".join(p[1] for p in parts)))
    return min(found)


def search(messages):
    out = []
    repair = Repair(out.append)
    for role, fault in messages:
        repair.read(Message(0, role, "", fault))
    repair.end()
    return sum(e.cost for e in out), "".join(e.kind for e in out), "".join((e.role or "")[:1] for e in out)


def test_equals_all_possible_edits():
    rng = random.Random(3)
    for n in [0, 1, 1, 1, 1] + [2, 3] * 40 + [4] * 15:
        messages = [(rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]
        assert search(messages) == cheapest(messages), messages


@pytest.mark.parametrize("roles, bound", [(["user", "assistant"], 20), (["user"] + ["user", "assistant"] * 6, 40), (["system"], 50_000)])
def test_holds_few_edits_of_a_long_conversation(roles, bound):
    out = []
    repair, most = Repair(out.append), 0
    for i in range(50_000):
        repair.read(Message(i, roles[i % len(roles)], "", None))
        most = max(most, i - len(out))
    repair.end()
    assert len([e for e in out if e.kind != "I"]) == 50_000 and most < bound


def test_faults():
    assert [fault_of(t, True) for t in ("", " \t\r\n", " ", "a", "a. ", "why?\n")] == ["blank", "blank", "truncated", "truncated", None, None]
    assert fault_of("a.", False) == "duplicate" and fault_of(" ", False) == "blank"


def test_conversations(spark):
    long = "word " * 200_000 + "end."
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Hi."), (1, 5, "assistant", "Cut"),
        (2, None, None, None), (2, 3, "assistant", "Alone."),
        (3, 0, "system", "Be kind."), (3, 1, "user", long), (3, 2, "assistant", long), (None, 0, "user", "No."),
    ]
    conversations = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    edits = repaired(conversations)
    found = {r.conv_id: r for r in summaries(edits).collect()}
    # The cut-off answer and what repeats go; the first pair stays.
    assert tuple(found[1])[1:8] == (2, 0, 2, 1, 1, 6, "KKDDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 4, "DD") and found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].audit == "KKK" and found[3].repaired_sha256 == hashlib.sha256(f"system:Be kind.\nuser:{long}\nassistant:{long}".encode()).hexdigest()
    assert found[None].audit == "D" and len(found) == 4
    kept = edits.where("conv_id = 1 AND edit <> 'D'").orderBy("place").select("role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Hi."), ("assistant", "Yes.")]
    assert summaries(repaired(conversations.where("false"))).count() == 0
