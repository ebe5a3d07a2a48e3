"""Conversation repair against all possible edits of short conversations, and against a plain search of long ones."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from lodestar.llm import conversation_repair as repair

COST = {"D": 2, "I": 5, "K": 0, "R": 1}


def cheapest_of_all(symbols: list[int]) -> tuple[int, str]:
    """Try every edit of every turn, with up to two inserted turns at each place."""
    found = []
    gaps = ["", "u", "a", "ua", "au"]
    options = [[("D", "")] if s == repair.MUST_GO else [("D", ""), ("K", "sua?"[s // 2]), ("R", "u"), ("R", "a")] for s in symbols]
    for choice in product(*options):
        for inserted in product(gaps, repeat=len(symbols) + 1):
            roles = inserted[0] + "".join(role + more for (_, role), more in zip(choice, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(inserted[0]) + "".join(letter + "I" * len(more) for (letter, _), more in zip(choice, inserted[1:]))
                late = sum(5 for s, (letter, _) in zip(symbols, choice) if letter != "D" and s % 2)
                found.append((sum(map(COST.get, audit)) + late, audit))
    return min(found)


def plain_search(symbols: list[int]) -> tuple[int, str]:
    """The cheapest edits by turn and state, compared whole."""

    @cache
    def best(at: int, state: str, room: int = 3) -> tuple[int, str]:
        due, then = {"": ("u", "u"), "s": ("u", "u"), "u": ("a", "a"), "a": ("u", "u")}[state]
        found = []

        def add(letter: str, cost: int, rest: tuple[int, str]) -> None:
            found.append((cost + rest[0], letter + rest[1]))

        if room:
            add("I", 5, best(at, then, room - 1))
        if at == len(symbols):
            return min(found + [(0, "")] if state in ("", "a") else found or [(10**6, "")])
        s, late = symbols[at], 5 * (symbols[at] % 2)
        add("D", 2, best(at + 1, state))
        if s != repair.MUST_GO:
            role = "sua?"[s // 2]
            if role == due or (role == "s" and state == ""):
                add("K", late, best(at + 1, role))
            add("R", 1 + late, best(at + 1, then))
        return min(found)

    return best(0, "")


def test_short_conversations_take_the_best_of_all_edits():
    tables, pick = repair.BlockTables(), random.Random(2)
    for symbols in [[], [0], [2], [4], [2, 4], [0, 4], [3, 4], *([pick.randrange(9) for _ in range(3)] for _ in range(25))]:
        assert tables.repair(bytes(symbols)) == cheapest_of_all(symbols), symbols


def test_blocks_change_nothing_in_long_conversations():
    tables, pick = repair.BlockTables(), random.Random(4)
    for n in [*range(1, 40), *range(1, 40)]:
        symbols = [pick.choice([0, 2, 2, 4, 4, 3, 5, 6, 8] if n % 2 else [2, 4]) for _ in range(n)]
        assert tables.repair(bytes(symbols)) == plain_search(symbols), symbols


# Made up for the test: turns with each kind of damage.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi."),
    (2, 0, "user", "Where?"),
    (2, 0, "user", "Where?"),
    (2, 3, "assistant", "Here! \n"),
    (3, None, None, None),
    (3, 5, "assistant", "Cut off in the mid"),
    (4, 2, "assistant", "Wrong role?"),
    (4, 3, "assistant", "Yes."),
    (5, 1, "user", "Alone."),
    (None, 1, "user", "No id."),
    (None, 2, "assistant", "None."),
]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, audit string, present int").repartition(4)
    known = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    plans = repair.plan_repairs(turns, known)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 1, 2, "KDK"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 1, 1, "RK"),
        5: (0, 0, 0, 0, 0, 2, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    rows = sorted((str(r["conv_id"]), r["turn"], r["role"], r["text"]) for r in repair.repaired_turns(turns, plans).collect())
    assert rows[3:7] == [("2", 0, "user", "Where?"), ("2", 1, "assistant", "Here! \n"), ("4", 0, "user", "Wrong role?"), ("4", 1, "assistant", "Yes.")]
    assert [r[2] for r in rows] == ["system", "user", "assistant", *["user", "assistant"] * 3]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repair_report(turns, known).collect()}
    assert digests[2] == hashlib.sha256(b"user:Where?\nassistant:Here! \n").hexdigest() and digests[9] == hashlib.sha256(b"").hexdigest()


def test_very_long_texts(spark):
    # Made up for the test: an answer is lost between two questions.
    long = "why " * 300_000 + "?"
    rows = [(1, 0, "user", long + "1?"), (1, 1, "assistant", "A."), (1, 2, "user", long), (1, 4, "user", "b."), (1, 5, "assistant", "C.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    plan = repair.plan_repairs(turns).first()
    assert (plan["cost"], plan["audit"], plan["gaps"]) == (2, "KKDKK", 1)


@pytest.mark.parametrize("known", [None, []])
def test_empty_tables(spark, known):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(none, none if known is not None else None).count() == 0
