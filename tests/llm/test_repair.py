"""Conversation repair against a search of all edits, with made-up turns."""

import hashlib
import random
import re
from itertools import product

from newsflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string"
WHITE = " \t\n\x0b\f\r"


def faults_of(rows):
    found, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(WHITE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def search(rows):
    """The cheapest edits of a short conversation: every way to edit each turn, with up to two
    inserted turns between them."""
    faults, best = faults_of(rows), None
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    choices = [[("D", None)] if fault in ("blank", "duplicate") else
               [("D", None), ("K", role), ("R", "user"), ("R", "assistant")]
               for (_, role, _), fault in zip(rows, faults)]
    for chosen in product(*choices):
        for between in product(inserts, repeat=len(rows) + 1):
            cost, audit, kept = 0, "", []
            for i, added in enumerate(between):
                cost, audit = cost + 2 * len(added), audit + "I" * len(added)
                kept += [(role, "") for role in added]
                if i < len(rows):
                    edit, role = chosen[i]
                    audit += edit
                    cost += {"D": 3, "K": 0, "R": 2}[edit] + (edit != "D" and faults[i] == "truncated")
                    kept += [(role, rows[i][2])] if role is not None else []
            if best is None or (cost, audit) < best[:2]:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                    best = cost, audit, kept
    return best


def reported(spark, rows, **options):
    df = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in repair.report(spark, df, **options).collect()}


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(5)
    rows = []
    for conversation in range(60):
        for turn in range(rng.randint(1, 3)):
            rows.append((conversation, turn * rng.randint(1, 2), rng.choice(["user", "assistant", "system", "tool", ""]),
                         rng.choice(["Yes.", "Why?", "and then", " ", "Ends here! \n"])))
    got = reported(spark, rows)
    for conversation in range(60):
        own = sorted((r[1:] for r in rows if r[0] == conversation), key=lambda r: r)
        cost, audit, kept = search(own)
        r = got[conversation]
        assert (r.cost, r.audit) == (cost, audit), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults_of(own).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        numbers = {t for t, _, _ in own}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_nulls_repeated_rows_and_a_long_conversation(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hello."), (None, 3, "user", "Hello."),
            (1, None, "assistant", "First."), (1, 7, "user", "x" * 300_000 + ".")]
    # Longer than several batches; one answer is missing and one turn is repeated far away.
    rows += [(2, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000) if i != 5001]
    rows += [(2, 9000, "user", "Turn 0.")]
    got = reported(spark, rows)
    assert got[None].audit == "DKDI" and (got[None].blank, got[None].duplicate, got[None].gaps) == (1, 1, 0)
    assert (got[1].audit, got[1].cost, got[1].gaps) == ("IKKI", 4, 0)
    assert got[2].audit == "K" * 5001 + "I" + "K" * 3998 + "D"
    assert (got[2].gaps, got[2].duplicate, got[2].illegal, got[2].cost) == (1, 1, 1, 5)


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Because"), (2, 0, "assistant", "")]
    df = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = repair.edits(spark, df)
    assert [(r.role, r.text) for r in repair.repaired(found).collect()] == [
        ("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert repair.edits(spark, df.limit(0)).count() == repair.report(spark, df.limit(0)).count() == 0
