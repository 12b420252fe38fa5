"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system message and then pairs of a user and
an assistant message. Messages can be kept, given another role, deleted, or
inserted without text. Depth-first branch and bound finds the edits: an explicit
stack holds open edit sequences, a lower bound of what the messages ahead must
cost cuts them off against the best complete one, and for every place and last
role a dominance table keeps only the best way there. When the stack is empty, the
best sequence is proved optimal. Of equally cheap ones, the alphabetically first wins.

Spark brings the messages of a conversation together in order, and they stream
through one at a time. The search goes through blocks of messages. As soon as all
ways that are still open begin with the same edits, these are final and their
messages are passed on, so that memory does not grow with the conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small
from batchguard.llm.common import WORD

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
# What a message with each fault costs at least, whichever edit it gets.
LEAST_COST = {BLANK: 4, DUPLICATE: 4, TRUNCATED: 3, SOUND: 0}

# The initial of the last role so far, and the role that a new message gets after it.
START = ""
NEXT = {START: "user", "s": "user", "u": "assistant", "a": "user"}
# Which initials may follow; a conversation may end after an assistant, or be empty.
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
ENDS = (START, "a")

# Messages that one search covers.
BLOCK = 64
# No way to a block's end is of use if it costs this much more than the cheapest:
# at most two insertions and a deletion lead from the cheapest to the same place.
SLACK = 10

REPAIRED = ("conv_id long, turn long, role_before string, fault string, edit string, cost int, "
            "role string, text string")


def search(messages: list[tuple[str, str]], ways: dict, last: bool) -> dict:
    """The best way through ``messages`` (initial and fault each) to every last role.

    ``ways`` holds the cost and the edits so far by last role, and so does the
    result. With ``last`` set, the conversation ends here, and only the best way is left.
    """
    n, rest = len(messages), [0]
    for _, fault in reversed(messages):
        rest.append(rest[-1] + LEAST_COST[fault])
    rest.reverse()
    best, incumbent = {}, None
    stack = sorted(((cost, edits, 0, role) for role, (cost, edits) in ways.items()), reverse=True)
    while stack:
        cost, edits, i, role = stack.pop()
        if (i, role) in best and best[i, role] <= (cost, edits):
            continue
        if incumbent:
            bound = cost + rest[i]
            if bound > incumbent[0] + (0 if last else SLACK):
                continue
            if last and bound == incumbent[0] and edits > incumbent[1][:len(edits)]:
                continue
        best[i, role] = cost, edits
        if i == n and (not last or role in ENDS) and (incumbent is None or (cost, edits) < incumbent):
            incumbent = cost, edits
        steps = [(INSERT, i, NEXT[role][0], 0)]
        if i < n:
            initial, fault = messages[i]
            steps.append((DELETE, i + 1, role, 0))
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                steps.append((REROLE, i + 1, NEXT[role][0], extra))
                if initial and initial in FOLLOWS[role]:
                    steps.append((KEEP, i + 1, initial, extra))
        # The most promising step comes last and is followed first.
        steps = [(cost + COSTS[edit] + extra, edits + edit, at, to) for edit, at, to, extra in steps]
        stack += sorted(steps, key=lambda s: (s[0] + rest[s[2]], -s[2], s[1]), reverse=True)
    if last:
        return {START: incumbent}
    return {role: way for (i, role), way in best.items() if i == n}


class Conversation:
    """One conversation on its way through the search."""

    def __init__(self, conv_id: int):
        self.conv_id, self.role = conv_id, START
        self.ways, self.open, self.searched = {START: (0, "")}, [], 0

    def add(self, message: tuple) -> Iterator[tuple]:
        """Take (turn, role, text, fault); yield the repaired messages that are now final."""
        self.open.append(message)
        if len(self.open) - self.searched >= BLOCK:
            yield from self.advance(last=False)

    def advance(self, last: bool) -> Iterator[tuple]:
        messages = [(role[:1], fault) for _, role, _, fault in self.open[self.searched:]]
        self.ways = search(messages, self.ways, last)
        final = commonprefix([edits for _, edits in self.ways.values()])
        self.ways = {role: (cost, edits[len(final):]) for role, (cost, edits) in self.ways.items()}
        done = 0
        for edit in final:
            turn, before, text, fault = (None, None, "", SOUND) if edit == INSERT else self.open[done]
            done += edit != INSERT
            cost = COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            role = {KEEP: before, DELETE: None}.get(edit, NEXT[self.role])
            if role is not None:
                self.role = role[:1]
            yield self.conv_id, turn, before, fault, edit, cost, role, None if edit == DELETE else text
        self.open = self.open[done:]
        self.searched = len(self.open)


def repair_all(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations that arrive one after the other, their messages in order."""
    names, current, before = [c.split()[0] for c in REPAIRED.split(", ")], None, None
    for batch in batches:
        out = []
        turns = [None if pd.isna(t) else int(t) for t in batch["turn"]]
        firsts = [None if pd.isna(t) else int(t) for t in batch["first_place"]]
        for conv_id, turn, place, first, role, text, fault in zip(
                batch["conv_id"], turns, batch["place"], firsts, batch["role"], batch["text"], batch["fault"]):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    out += current.advance(last=True)
                current, before = Conversation(conv_id), None
            # Copies within a turn lie side by side, and all but one of them repeat it.
            if fault != BLANK and first is not None and (place > first or before == (turn, role, text)):
                fault = DUPLICATE
            before = turn, role, text
            out += current.add((turn, role, text, fault))
        yield pd.DataFrame(out, columns=names)
    if current is not None:
        yield pd.DataFrame(list(current.advance(last=True)), columns=names)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair messages with the columns conv_id, turn, role and text (others are ignored).

    Messages are in the order of their turn (missing ones first), then of role and
    text. A missing role or text counts as one space. A message is blank
    without a word, a duplicate if its role and text occur earlier in the
    conversation, and truncated if it does not end in a full stop, an exclamation
    or a question mark; only its first fault counts. Blank and duplicate messages
    are deleted, and truncated ones cost extra unless they are.

    Returns every message and every inserted one in order, each partition holding
    whole conversations: its turn, role before, fault, edit (D, I, K or R for
    delete, insert, keep, new role), the edit's cost, and role and text afterwards
    (NULL if deleted). No messages give no rows.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    fault = (F.when(~F.col("text").rlike(WORD), BLANK)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    rows = rows.select("*", fault.alias("fault"), F.coalesce("turn", F.lit(-2 ** 63)).alias("place"),
                       F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"))
    repeated = rows.groupBy("conv_id", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("place").alias("first_place")) \
        .filter("copies > 1").drop("copies")
    rows = join_small(rows, repeated, ["conv_id", "digest"], "left").drop("digest")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text") \
        .mapInPandas(repair_all, REPAIRED)


def summarise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its repaired messages, read in order."""
    from hashlib import sha256

    conv_id, one = None, None
    for batch in batches:
        out = []
        for message in batch.itertuples(index=False):
            if message.conv_id != conv_id:
                out += [one.row(conv_id)] if one else []
                conv_id, one = message.conv_id, Summary(sha256())
            one.add(message)
        yield pd.DataFrame(out, columns=SUMMARY_COLUMNS)
    if one:
        yield pd.DataFrame([one.row(conv_id)], columns=SUMMARY_COLUMNS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
SUMMARY_COLUMNS = [c.split()[0] for c in SUMMARY.split(", ")]


class Summary:
    """Counts, edits and text hash of a conversation, kept while its messages pass by."""

    def __init__(self, digest):
        self.digest, self.joint = digest, b""
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.before, self.audit = None, []

    def add(self, m) -> None:
        self.audit.append(m.edit)
        self.cost += m.cost
        if m.edit != INSERT:
            if m.fault:
                self.faults[m.fault] += 1
            if not pd.isna(m.turn) and m.turn != self.last:
                self.first = m.turn if self.first is None else self.first
                self.last, self.turns = m.turn, self.turns + 1
            initial = m.role_before[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if m.edit != DELETE:
            self.digest.update(self.joint + f"{m.role}:{m.text}".encode())
            self.joint = b"\n"

    def row(self, conv_id: int) -> tuple:
        gaps = 0 if self.last is None else int(self.last - self.first) + 1 - self.turns
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """Faults, gaps in the turns, cost, edits and hash of the repaired text per conversation."""
    return repair_conversations(messages).mapInPandas(summarise, SUMMARY)
