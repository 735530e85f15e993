"""Repair of conversations whose turns were lost, repeated, cut off or given a wrong role.

A good conversation may start with a system turn and then alternates between user
and assistant, ending with the assistant. The cheapest edits that lead there come
from a dynamic program over four states, which are the roles that a turn may follow.

The rows of a conversation reach one task in the order of their turns and stream
through it in Arrow batches; all that is carried from batch to batch are four
costs. The program runs from the last turn to the first and leaves one byte of
backpointers with every row. Spark then sorts the rows the other way round, spilling
what does not fit in memory, and a second pass follows the backpointers. So memory
does not grow with the length of a conversation.
"""

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads, by state and the role's initial.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state that a new or renamed turn leads to, and what it takes from each state to end well.
NEXT, END = (USER, USER, ASSISTANT, USER), (0, 6, 3, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of each edit: delete, insert, keep, rename the role; and of leaving a cut-off turn in.
EDITS, COSTS, CUT_OFF = "DIKR", {"D": 4, "I": 3, "K": 0, "R": 3}, 3
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
SPACES = r"\x20\x09-\x0D"


def step(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """One turn of the program: costs from each state to the end, less the least one, and the edits to choose.

    ``after``: the same costs without this turn. Of equally cheap edits the first by
    letter is chosen, so the letters of all edits are the least in ASCII order. An
    inserted turn leads to the next state with the same turn still to come. The edits
    are packed, two bits a state.
    """
    used = []  # the best way to use the turn up from each state
    for state in range(4):
        options = [(COSTS["D"] + after[state], "D")]
        if fault not in (BLANK, REPEATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            options.append((COSTS["R"] + extra + after[NEXT[state]], "R"))
            if (state, initial) in FOLLOWS:
                options.append((COSTS["K"] + extra + after[FOLLOWS[state, initial]], "K"))
        used.append(min(options))
    insert = lambda state, onward: min(used[state], (COSTS["I"] + onward[0], "I"))
    user, assistant = insert(USER, used[ASSISTANT]), insert(ASSISTANT, used[USER])
    best = [insert(START, user), insert(SYSTEM, user), user, assistant]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), sum(EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best))


def _turns(rows: DataFrame, conversation: str, turn: str) -> DataFrame:
    """The rows in order, each with its place, its first fault, and whether its role may not follow the one before."""
    turns = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK).when(F.row_number().over(same) > 1, REPEATED)
             .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), TRUNCATED))
    before = F.lag(initial).over(in_order)
    return (turns.withColumn("place", F.row_number().over(in_order))
            .withColumn("illegal", before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"))
            .withColumn("fault", fault))


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    after, place, known = END, 1, cache(step)  # there are few different steps
    for batch in batches:
        choices = []
        for now, role, fault in zip(batch["place"].tolist(), batch["role"].tolist(), batch["fault"].tolist()):
            if place == 1:  # the row before was the first turn of another conversation
                after = END
            after, choice = known(after, role[:1], fault if isinstance(fault, str) else None)
            choices.append(choice)
            place = now
        yield batch.assign(choices=choices)


def _forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state = START
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if row.place == 1:
                state = START
            while EDITS[row.choices >> 2 * state & 3] == "I":
                state = NEXT[state]
                rows.append((row.conversation, None, None, "I", ROLES[state], "", None, False))
            edit, role = EDITS[row.choices >> 2 * state & 3], row.role
            if edit == "R":
                state = NEXT[state]
                role = ROLES[state]
            elif edit == "K":
                state = FOLLOWS[state, role[:1]]
            rows.append((row.conversation, row.turn, row.place, edit, role, row.text, row.fault, row.illegal))
            while row.last and END[state]:
                state = NEXT[state]
                rows.append((row.conversation, None, None, "I", ROLES[state], "", None, False))
        yield pd.DataFrame(rows, columns=["conversation", "turn", "place", "edit", "role", "text", "fault", "illegal"]).astype(
            {"place": "Int64"})


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """The cheapest edits that make each conversation a good one, in order.

    ``rows``: the conversation's id, turn, role and text; other columns are not
    used. Turns are taken in order, null first, rows of one turn by role and text. A null role or
    text is one space; rows with a null id are one conversation. Returns
    conversation, turn, place (both null for a new turn), edit (D: deleted, I:
    inserted, K: kept, R: role changed), the new role, text, fault (blank, duplicate,
    truncated or null) and illegal (whether the role could not follow the one before). The
    repaired conversation is what is not deleted. Each conversation's rows come
    together and in order. No rows give no rows.
    """
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    turns = _turns(rows, conversation, turn)
    last = F.lead("place").over(Window.partitionBy("conversation").orderBy("place")).isNull()
    # As text, ids keep all digits where some are null.
    turns = turns.withColumn("last", last).select(
        F.col("conversation").cast("string"), F.col("turn").cast("string"), "role", "text", "place", "illegal", "fault", "last")
    passed = "conversation string, turn string, role string, text string, place int, illegal boolean, fault string, last boolean"
    chosen = (turns.sortWithinPartitions("conversation", F.desc("place"))
              .mapInPandas(_backwards, f"{passed}, choices int").sortWithinPartitions("conversation", "place"))
    edits = chosen.mapInPandas(_forwards, "conversation string, turn string, place int, edit string, role string, text string, "
                                          "fault string, illegal boolean")
    return edits.select(F.col("conversation").cast(types[conversation]), F.col("turn").cast(types[turn]), "place", "edit", "role",
                        "text", "fault", "illegal")


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def told():
        return (name, turns[1] - turns[0] + 1 - turns[2] if turns else 0, *(faults[f] for f in (BLANK, REPEATED, TRUNCATED)),
                illegal, cost, "".join(audit), digest.hexdigest())

    columns = ["conversation", "gaps", BLANK, REPEATED, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    started, name = False, None
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if not started or row.conversation != name:
                if started:
                    rows.append(told())
                started, name, turns, illegal, cost, audit = True, row.conversation, None, 0, 0, []
                digest, faults, lines = hashlib.sha256(), dict.fromkeys((BLANK, REPEATED, TRUNCATED), 0), 0
            if isinstance(row.turn, str):
                now = int(row.turn)
                turns = [now, now, 1] if turns is None else [turns[0], now, turns[2] + (now != turns[1])]
            if row.fault in faults:
                faults[row.fault] += 1
            illegal += row.illegal
            cost += COSTS[row.edit] + (CUT_OFF if row.fault == TRUNCATED and row.edit != "D" else 0)
            audit.append(row.edit)
            if row.edit != "D":
                digest.update(f"{chr(10) if lines else ''}{row.role}:{row.text}".encode())
                lines += 1
        yield pd.DataFrame(rows, columns=columns)
    if started:
        yield pd.DataFrame([told()], columns=columns)


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result, which must come as it was returned.

    gaps (missing turn numbers), counts of each fault and of illegal roles, the cost of
    the edits, audit (their letters in order) and the digest of the repaired conversation.
    """
    kind = edits.schema["conversation"].dataType
    told = edits.withColumns({c: F.col(c).cast("string") for c in ("conversation", "turn")}).mapInPandas(
        _summed, "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
    return told.withColumn("conversation", F.col("conversation").cast(kind))
