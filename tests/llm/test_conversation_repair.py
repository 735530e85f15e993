"""Repaired conversations against a search over all edits."""

import hashlib
import re
from heapq import heappop, heappush
from itertools import groupby

import numpy as np

from keyday.llm.conversation_repair import repair, summaries

GOOD = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(turns):
    """Cost, letters and turns of the cheapest edits, by trying all of them in the order of cost and letters."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, kept = heappop(queue)
        roles = "".join(role[:1] for role, _ in kept)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, letters, kept
        if (at, roles) in done or not GOOD.fullmatch(roles + "a") and not GOOD.fullmatch(roles + "ua") or len(kept) > len(turns) + 2:
            continue
        done.add((at, roles))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 3, letters + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heappush(queue, (cost + 4, letters + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heappush(queue, (cost + extra, letters + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 3 + extra, letters + "R", at + 1, (*kept, (new, text))))


def faults(rows):
    seen = set()
    for role, text in rows:
        fault = None
        if not (own := re.sub(r"[\x20\x09-\x0D]", "", text)):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif own[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        yield role, text, fault


def plain(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", " " if r[3] is None else r[3]))
    turns = list(faults([(r[2] or " ", " " if r[3] is None else r[3]) for r in rows]))
    numbers = {r[1] for r in rows} - {None}
    cost, letters, kept = cheapest(turns)
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    counts = [sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts, illegal, cost, letters,
            hashlib.sha256(text.encode()).hexdigest())


def test_edits_are_the_cheapest_and_first_by_letter(spark):
    random = np.random.default_rng(3)
    # made-up chat turns for the test, with odd roles, faults, repeated turns and nulls
    roles, texts = ["user", "assistant", "system", "tool", None], ["Fine.", "Why?", "cut off", "", " \t", "Übung! ", None, "A", "B.", "C."]
    rows = [(None if conv == 5 else conv, None if random.random() < 0.05 else int(turn + random.integers(0, 2)),
             roles[random.choice(5, p=[0.4, 0.35, 0.12, 0.1, 0.03])], texts[random.integers(0, 10)], "clash")
            for conv in range(150) for turn in range(random.integers(1, 7))]
    told = {r.conversation: tuple(r)[1:] for r in summaries(repair(spark.createDataFrame(rows, SCHEMA).repartition(7))).collect()}
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0))
    want = {conv: plain(list(own)) for conv, own in groupby(rows, key=lambda r: r[0])}
    assert told == want


def test_a_long_conversation_crosses_batches(spark):
    """Roles alternate but for one missing turn in the middle."""
    rows = [(1, k, "assistant" if k % 2 else "user", f"Turn {k}.", None) for k in range(30_001) if k != 15_001]
    row = summaries(repair(spark.createDataFrame(rows, SCHEMA))).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 6)
    assert row.audit == "K" * 15_001 + "I" + "K" * 14_999 + "I"


def test_repaired_turns_keep_their_text(spark):
    rows = spark.createDataFrame([(2**62 + 1, 1, "user", "Hi.", None), (2**62 + 1, 2, "user", "Hello!", None), (None, 1, "user", "Yes.", None)], SCHEMA)
    edits = repair(rows).collect()
    assert [(r.edit, r.role, r.text) for r in edits if r.conversation == 2**62 + 1] == [("K", "user", "Hi."), ("R", "assistant", "Hello!")]
    assert [(r.edit, r.role) for r in edits if r.conversation is None] == [("K", "user"), ("I", "assistant")]


def test_empty_table(spark):
    assert summaries(repair(spark.createDataFrame([], SCHEMA))).count() == 0
