"""Conversation repair against trying every edit, on chat turns made up for the test."""

import hashlib
import random
from itertools import product

from storelens.llm import conversation_repair as repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def _every_edit(marks):
    """(cost, letters) of the best edits, by trying all with at most two insertions before a turn."""
    best = None
    for letters in product("DKR", repeat=len(marks)):
        for inserted in product(range(3), repeat=len(marks) + 1):
            last, cost, audit, legal = "", 0, "", True
            for i in range(len(marks) + 1):
                for _ in range(inserted[i]):
                    last, cost, audit = "a" if last == "u" else "u", cost + 2, audit + "I"
                if i == len(marks):
                    break
                letter, mark = letters[i], marks[i]
                audit += letter
                if letter == "D":
                    cost += 3
                    continue
                if mark == "-":
                    legal = False
                    break
                cost += mark.isupper()
                role = mark.lower()
                if letter == "R":
                    last, cost = "a" if last == "u" else "u", cost + 2
                elif {"s": last == "", "u": last != "u", "a": last == "u", "x": False}[role]:
                    last = role
                else:
                    legal = False
                    break
            if legal and last in ("", "a") and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_search_finds_the_best_edits_whole_and_in_pieces():
    draw = random.Random(5)
    for _ in range(120):
        marks = "".join(draw.choices("suaxSUA-", k=draw.randrange(5)))
        cut = draw.randrange(len(marks) + 1)
        best = _every_edit(marks)
        assert repair.chained([repair.piece_ways(marks)] if marks else []) == best
        assert repair.chained([repair.piece_ways(part) for part in (marks[:cut], marks[cut:]) if part]) == best


def _hash(turns):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


def test_faults_edits_and_repaired_text(spark):
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),                                    # sound
        (2, 0, "user", "A?"), (2, 2, "user", "B?"), (2, 3, "assistant", "cut off"),              # gap, two users, truncated
        (3, 0, "user", "A?"), (3, 1, "assistant", " \n"), (3, 1, "assistant", "Yes."), (3, 2, "user", "A?"),
        (4, None, None, None),                                                                   # nothing said
        (5, 0, "system", "Be kind."),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, said string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", _hash([("user", "Hello."), ("assistant", "Hi!")]))
    assert got[2] == (1, 0, 0, 1, 1, 3, "KIKK", _hash([("user", "A?"), ("assistant", ""), ("user", "B?"), ("assistant", "cut off")]))
    assert got[3][:6] == (0, 1, 1, 0, 1, 6) and got[3][7] == _hash([("user", "A?"), ("assistant", "Yes.")])
    assert got[4] == (0, 1, 0, 0, 0, 3, "D", _hash([]))
    assert got[5] == (0, 0, 0, 0, 0, 3, "D", _hash([]))
    assert got[None][6] == "KK"
    assert got[9] == (0, 0, 0, 0, 0, 0, "", _hash([]))
    assert len(got) == 7
    told = repair.repaired_turns(df.where("conv_id = 2")).orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in told] == [
        (0, "user", "A?"), (1, "assistant", ""), (2, "user", "B?"), (3, "assistant", "cut off")]
    assert repair.repair_report(df.where("conv_id = 99")).count() == 0


def test_long_conversation_is_cut_into_pieces(spark, monkeypatch):
    draw = random.Random(3)
    turns = [(1, i, ROLES[draw.choice("uuaax")], f"{i}{draw.choice(['.', ''])}") for i in range(60)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = repair.repair_report(df).first()
    monkeypatch.setattr(repair, "PIECE", 8)
    assert repair.repair_report(df).first() == whole
