"""Conversation repair against every possible edit, on conversations made up for the test."""

import hashlib
import itertools
import random
import re

from reelhouse.llm.conversation_repair import apply_repairs, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string, copy int"
SPACES = " \t\n\x0b\f\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(SPACES)
        out.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def every_repair(rows):
    """Cost, edits and turns of all repairs with at most two insertions in a row, cheapest and first in ASCII order first."""
    found = []
    state = faults(rows)
    steps = [["D"] + ([] if f in "bd" else ["K", "Ru", "Ra"]) for f in state]
    gaps = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    for edits in itertools.product(*steps):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            if sum(map(len, inserted)) > 2:
                continue
            cost, audit, turns = 0, "", []
            for i in range(len(rows) + 1):
                for role in inserted[i]:
                    cost, audit = cost + 5, audit + "I"
                    turns.append(("user" if role == "u" else "assistant", ""))
                if i < len(rows):
                    edit, (role, text) = edits[i], rows[i]
                    cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * (edit != "D" and state[i] == "t")
                    audit += edit[0]
                    if edit != "D":
                        turns.append(({"K": role, "Ru": "user", "Ra": "assistant"}[edit], text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in turns)):
                found.append((cost, audit, turns))
    return min(found, key=lambda f: f[:2])


def plain_search(rows):
    """The same choice for long conversations: costs and texts of edits compared as they are, from the last row back."""
    state, after = faults(rows), {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (5, "I"), "s": (10, "II")}
    for (role, _), fault in zip(reversed(rows), reversed(state), strict=True):
        extra = 5 * (fault == "t")
        new = {}
        for now in after:
            options = [(2 + best[now][0], "D" + best[now][1])]
            if fault in "t-":
                to = after[now][-1]
                options.append((1 + extra + best[to][0], "R" + best[to][1]))
                if role[:1] and role[0] in after[now]:
                    options.append((extra + best[role[0]][0], "K" + best[role[0]][1]))
            new[now] = min(options)
        for _ in range(2):
            new = {now: min(new[now], (5 + new[after[now][-1]][0], "I" + new[after[now][-1]][1])) for now in new}
        best = new
    return best[""]


def check(spark, conversations):
    rows = [(i, t, role, text, "x", 7) for i, c in enumerate(conversations) for t, (role, text) in enumerate(c)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = plan_repairs(table).cache()
    repaired = {}
    for r in sorted(apply_repairs(table, plans).collect(), key=lambda r: (r.conv_id, r.turn)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: r for r in plans.collect()}
    assert sorted(got) == [i for i, c in enumerate(conversations) if c]
    for i, r in got.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest()
    return got, repaired


def test_short_conversations_get_the_cheapest_of_all_repairs(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Yes.", "No!", "Why?", "cut", "", " \n", "Ok. \t"]
    made_up = [[(rng.choices(roles, [5, 5, 2, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randint(1, 4))] for _ in range(150)]
    got, repaired = check(spark, made_up)
    for i, rows in enumerate(made_up):
        cost, audit, turns = every_repair(rows)
        state = faults(rows)
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in itertools.pairwise(rows)]
        assert (got[i].cost, got[i].audit) == (cost, audit), rows
        assert repaired.get(i, []) == [f"{role}:{text}" for role, text in turns]
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(map(state.count, "bdt"))
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs) and got[i].gaps == 0


def test_long_conversations(spark):
    rng = random.Random(6)
    made_up = [
        [(rng.choice(["user", "assistant", "system"]), f"{i % 150}" + rng.choice([".", "!", "?", "?", ".", ""])) for i in range(n)]
        for n in (63, 64, 65, 128, 129, 500, 1000)
    ]
    made_up += [[("user", f"{i}.") for i in range(300)], [("assistant", "")] * 200, [("system", "x" * 300_000 + ".")]]
    got, _ = check(spark, made_up)
    assert [(got[i].cost, got[i].audit) for i in got] == [plain_search(made_up[i]) for i in got]


def test_nulls_gaps_and_empty_tables(spark):
    odd = [
        (1, None, None, None),
        (1, 3, "user", "Hi."),
        (1, 7, "assistant", "Yes."),
        (1, 7, "assistant", "Yes."),
        (2, None, "user", None),
        (None, 4, "user", "So."),
        (None, 6, "assistant", "Then."),
    ]
    table = spark.createDataFrame(odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in plan_repairs(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal, got[1].audit) == (3, 1, 1, 2, "DKKD")
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 2, "D")
    assert (got[None].gaps, got[None].audit) == (1, "KK")
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert plan_repairs(table.limit(0)).count() == 0
