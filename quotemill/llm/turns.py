"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is empty, or an optional system turn with one or more pairs of
a user and an assistant turn behind it. Turns may be kept, deleted, given the other
role, or inserted empty, each at its price, and the cheapest edits win. That is a
shortest path (Viterbi) through four states: nothing yet, behind a system turn,
behind a user turn, behind an assistant turn.

Long conversations are cut into chunks, which start at the same time:

1. Each chunk counts back from a guess of what the rest of the conversation costs
   from each state: the guess is that nothing follows.
2. The true costs come from the next chunk. If they differ from the guess only by a
   constant, the chunk's result stands; a few turns are mostly enough to forget where
   counting began. If not, a fix-up pass counts the conversation's chunks again from
   the costs that turned up, until every chunk has started from its true ones. There
   are few different cost vectors, so there are few passes.
3. With the costs behind each chunk known, the edits are traced forwards. Of equally
   cheap edits, those whose initials come first in ASCII order are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import map_batches, small_side, stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Turn numbers of one conversation that always stay in one task.
TURNS_TOGETHER = 4096
#: Turns and bytes of text in one chunk.
CHUNK_TURNS = 4096
CHUNK_BYTES = 1 << 22

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind a turn of the role that each state waits for.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it costs to end in each state, by inserting the missing turns.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: A turn's code is the place of its initial here, and 4 more if it was cut off.
INITIALS = "?sua"
MUST_GO = 8

WHITE = " \t\n\x0b\x0c\r"
NOT_WHITE = r"[^\x20\x09-\x0D]"
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

Costs = tuple[int, int, int, int]
PAIRS = ("su", "ua", "au")


def after_keeping(state: int, code: int) -> int | None:
    """The state behind a kept turn, or None where its role can't stand."""
    initial = INITIALS[code % 4]
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    due = DUE[state]
    return due if initial == ROLES[due][0] else None


@lru_cache(4096)
def costs_before(after: Costs, code: int) -> tuple[Costs, int]:
    """Costs from each state to the end, in front of a turn, from those behind it:
    their differences from the least, and the least."""
    cut_off = CUT_OFF * (code >= 4)
    found = []
    for state in range(4):
        kept = after_keeping(state, code)
        found.append(min(
            DELETE + after[state],
            REROLE + cut_off + after[DUE[state]],
            *([] if kept is None else [KEEP + cut_off + after[kept]]),
        ))
    for _ in range(2):
        found = [min(found[state], INSERT + found[DUE[state]]) for state in range(4)]
    return tuple(cost - min(found) for cost in found), min(found)


@lru_cache(4096)
def edits(after: Costs, code: int, state: int) -> tuple[str, int, int]:
    """Initials of the cheapest edits up to and with one turn, their costs and the new state."""
    before, least = costs_before(after, code)
    cut_off, initials, cost = CUT_OFF * (code >= 4), "", 0
    while True:
        left, kept = before[state] + least, after_keeping(state, code)
        if DELETE + after[state] == left:
            return initials + "D", cost + DELETE, state
        if INSERT + before[DUE[state]] == before[state]:
            initials, cost, state = initials + "I", cost + INSERT, DUE[state]
        elif kept is not None and KEEP + cut_off + after[kept] == left:
            return initials + "K", cost + KEEP + cut_off, kept
        else:
            return initials + "R", cost + REROLE + cut_off, DUE[state]


def costs_in_front(codes: bytes, after: Costs) -> list[Costs]:
    """Costs behind each turn of a chunk, and in front of its first one at the end."""
    found = [after]
    for code in reversed(codes):
        found.append(found[-1] if code == MUST_GO else costs_before(found[-1], code)[0])
    return found


class Chunk:
    """Neighbouring turns of one conversation. Repeats of a turn are one entry."""

    def __init__(self, conv_id: int, number: int):
        self.bytes = 0
        self.row = {
            "conv_id": conv_id, "chunk": number, "codes": bytearray(), "times": [], "roles": [], "texts": [],
            "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
            "first_initial": None, "last_initial": None, "first_turn": None, "last_turn": None, "turns": 0,
        }

    def add(self, turn: int | None, role: str, text: str | None, code: int, times: int, fault: str | None) -> None:
        row, initial = self.row, role[:1]
        row["codes"].append(code)
        row["times"].append(times)
        if code != MUST_GO:
            row["roles"].append(role)
            row["texts"].append(text)
            self.bytes += len(text)
        if fault:
            row[fault] += times
        if row["first_initial"] is None:
            row["first_initial"] = initial
        else:
            row["illegal"] += row["last_initial"] + initial not in PAIRS
        row["illegal"] += (times - 1) * (initial * 2 not in PAIRS)
        row["last_initial"] = initial
        if turn is not None and turn != row["last_turn"]:
            row["turns"] += 1
            row["first_turn"] = turn if row["first_turn"] is None else row["first_turn"]
            row["last_turn"] = turn

    def finished(self) -> dict:
        return self.row | {"codes": bytes(self.row["codes"])}


CHUNK_FIELDS = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("codes", pa.binary()), ("times", pa.list_(pa.int64())),
    ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
    *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal")),
    ("first_initial", pa.string()), ("last_initial", pa.string()),
    *((c, pa.int64()) for c in ("first_turn", "last_turn", "turns")),
])
CHUNK_SCHEMA = (
    "conv_id long, chunk long, codes binary, times array<long>, roles array<string>, texts array<string>, blank long, "
    "duplicate long, truncated long, illegal long, first_initial string, last_initial string, first_turn long, last_turn long, turns long"
)


def chunker(chunk_turns: int):
    """A function that gathers sorted turns into chunks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        chunk, first_use = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                same = (row["conv_id"], row["turn"], row["digest"])
                if row["text"] is not None:  # the first use of a text; its row without the text follows
                    first_use, times = same, 1
                    code = max(INITIALS.find(row["role"][:1]), 0) + 4 * row["unfinished"]
                    fault = "truncated" if row["unfinished"] else None
                else:
                    times, code = row["times"] - (same == first_use), MUST_GO
                    fault = "blank" if row["blank"] else "duplicate"
                if not times:
                    continue
                if chunk is None or row["conv_id"] != chunk.row["conv_id"] or len(chunk.row["codes"]) >= chunk_turns or chunk.bytes >= CHUNK_BYTES:
                    if chunk is not None:
                        done.append(chunk.finished())
                    chunk, number = Chunk(row["conv_id"], number), number + 1
                chunk.add(row["turn"], row["role"], row["text"], code, times, fault)
            yield pa.RecordBatch.from_pylist(done, CHUNK_FIELDS)
        if chunk is not None:
            yield pa.RecordBatch.from_pylist([chunk.finished()], CHUNK_FIELDS)

    return gather


def chunks(turns: DataFrame, turns_together: int, chunk_turns: int) -> DataFrame:
    """All conversations in their order, in chunks.

    Each text comes once, where its conversation first uses it. All uses follow
    without the text and already counted, so a text that is repeated without end
    crosses the network once from each task.
    """
    whole = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = whole.withColumn("blank", ~F.col("text").rlike(NOT_WHITE))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("digest")
    first = (
        whole.where("NOT blank").groupBy("conv_id", "role", "text")
        .agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
        .select("conv_id", "first.turn", "role", digest, "text", F.lit(1).cast("long").alias("times"), F.lit(False).alias("blank"), F.col("text").rlike(UNFINISHED).alias("unfinished"))
    )
    uses = whole.select("conv_id", "turn", "role", digest, "blank").groupBy("conv_id", "turn", "role", "digest", "blank").agg(F.count("*").alias("times"))
    uses = uses.select("conv_id", "turn", "role", "digest", F.lit(None).cast("string").alias("text"), "times", "blank", F.lit(False).alias("unfinished"))
    ordered = first.union(uses).withColumn("part", F.floor(F.col("turn") / turns_together))
    ordered = ordered.repartitionByRange("conv_id", "part").sortWithinPartitions("conv_id", "turn", "role", "digest", F.asc_nulls_last("text"))
    return stored(map_batches(ordered.drop("part"), chunker(chunk_turns), CHUNK_SCHEMA))


def count_back(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs in front of chunks (``found``) from those behind them (``given``)."""
    for part in parts:
        found = [list(costs_in_front(codes, tuple(given))[-1]) for codes, given in zip(part["codes"], part["given"])]
        yield part[["conv_id", "chunk", "given"]].assign(found=found)


def stitch(counted: pd.DataFrame) -> pd.DataFrame:
    """Follow the costs of one conversation from its end through its chunks. Where a
    chunk hasn't started from them yet, they are ``missing``, and its guess goes on."""
    known: dict[int, dict[Costs, Costs]] = {}
    for chunk, given, found in zip(counted["chunk"], counted["given"], counted["found"]):
        known.setdefault(chunk, {})[tuple(given)] = tuple(found)
    after, rows, missing = AT_END, [], set()
    for chunk in sorted(known, reverse=True):
        rows.append([chunk, list(after)])
        if after not in known[chunk]:
            missing.add(after)
        after = known[chunk].get(after, known[chunk][AT_END])
    wanted = [[list(costs) for costs in missing if costs not in known[chunk]] for chunk, _ in rows]
    return pd.DataFrame(rows, columns=["chunk", "after"]).assign(conv_id=counted["conv_id"].iloc[0], missing=wanted)


def ends_by_start(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state behind each chunk, for each state in front of it."""
    for part in parts:
        ends = []
        for codes, after in zip(part["codes"], part["after"]):
            costs, states = costs_in_front(codes, tuple(after))[-2::-1], list(range(4))
            for code, behind in zip(codes, costs):
                if code != MUST_GO:
                    states = [edits(behind, code, state)[2] for state in states]
            ends.append(states)
        yield part[["conv_id", "chunk", "after"]].assign(ends=ends)


def starts(ended: pd.DataFrame) -> pd.DataFrame:
    """The state in front of each chunk of one conversation."""
    ended, state, found = ended.sort_values("chunk"), NOTHING, []
    for ends in ended["ends"]:
        found.append(state)
        state = int(ends[state])
    return ended[["conv_id", "chunk", "after"]].assign(state=found, last=[False] * (len(found) - 1) + [True])


def guides(parts: DataFrame) -> DataFrame:
    """For every chunk of the conversations in ``parts`` (``conv_id``, ``chunk``,
    ``codes``): the costs behind it, the state in front of it, and whether it is the last."""
    given = F.array(*map(F.lit, AT_END))
    counted_schema = "conv_id long, chunk long, given array<int>, found array<int>"
    counted = stored(parts.withColumn("given", given).mapInPandas(count_back, counted_schema))
    while True:
        stitched = stored(counted.groupBy("conv_id").applyInPandas(stitch, "conv_id long, chunk long, after array<int>, missing array<array<int>>"))
        again = stitched.select("conv_id", "chunk", F.explode("missing").alias("given"))
        if again.isEmpty():
            break
        more = parts.join(again, ["conv_id", "chunk"]).mapInPandas(count_back, counted_schema)
        counted = stored(counted.union(more))
    ended = parts.join(stitched, ["conv_id", "chunk"]).mapInPandas(ends_by_start, "conv_id long, chunk long, after array<int>, ends array<int>")
    return stored(ended.groupBy("conv_id").applyInPandas(starts, "conv_id long, chunk long, after array<int>, state int, last boolean"))


REPAIRED_SCHEMA = (
    "conv_id long, chunk long, whole boolean, audit string, cost long, roles array<string>, texts array<string>, blank long, duplicate long, "
    "truncated long, illegal long, first_initial string, last_initial string, first_turn long, last_turn long, turns long"
)
KEPT_FIELDS = ("conv_id", "chunk", *CHUNK_FIELDS.names[6:])


def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair chunks along their guides; a chunk without one is a whole conversation."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            whole = row["after"] is None
            after, state = (AT_END, NOTHING) if whole else (tuple(row["after"]), row["state"])
            behind = costs_in_front(row["codes"], after)[-2::-1]
            audit, cost, roles, texts = [], 0, [], []
            given = zip(row["roles"], row["texts"])

            def insert(count: int, state: int) -> int:
                for _ in range(count):
                    state = DUE[state]
                    roles.append(ROLES[state])
                    texts.append("")
                return state

            for code, times, costs in zip(row["codes"], row["times"], behind):
                if code == MUST_GO:
                    audit.append("D" * times)
                    cost += DELETE * times
                    continue
                initials, price, new = edits(costs, code, state)
                insert(len(initials) - 1, state)
                role, text = next(given)
                if initials[-1] != "D":
                    roles.append(role if initials[-1] == "K" else ROLES[new])
                    texts.append(text)
                audit.append(initials)
                cost, state = cost + price, new
            if whole or row["last"]:
                missing = AT_END[state] // INSERT
                insert(missing, state)
                audit.append("I" * missing)
                cost += INSERT * missing
            rows.append({c: row[c] for c in KEPT_FIELDS} | {"whole": whole, "audit": "".join(audit), "cost": cost, "roles": roles, "texts": texts})
        fields = {f.name: f.type for f in CHUNK_FIELDS} | {"whole": pa.bool_(), "audit": pa.string(), "cost": pa.int64()}
        names = [c.split()[0] for c in REPAIRED_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, fields[n]) for n in names]))


def repaired_chunks(turns: DataFrame, turns_together: int = TURNS_TOGETHER, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Chunks of repaired conversations, in the order of ``chunk``: ``roles`` and
    ``texts`` of the turns, the ``audit`` of the edits, their ``cost``, and counts."""
    parts = chunks(turns, turns_together, chunk_turns)
    cut = parts.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("cut_id"))
    long = stored(parts.select("conv_id", "chunk", "codes").join(cut, F.col("conv_id") == F.col("cut_id"), "left_semi"))
    if long.isEmpty():
        guided = parts.selectExpr("*", "CAST(NULL AS array<int>) AS after", "CAST(NULL AS int) AS state", "CAST(NULL AS boolean) AS last")
    else:
        guided = parts.join(small_side(guides(long)), ["conv_id", "chunk"], "left")
    return map_batches(guided, trace, REPAIRED_SCHEMA)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk``, ``place``, ``role`` and ``text`` of the turns of all
    repaired conversations; a conversation's order is that of ``chunk`` and ``place``."""
    both = F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn")
    return repaired_chunks(turns).select("conv_id", "chunk", both).select(
        "conv_id", "chunk", "place", F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text")
    )


REPORT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT_FIELDS = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in REPORT_COLUMNS), ("audit", pa.string()), ("repaired_sha256", pa.string())
])


def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose chunks follow each other in order."""
    last, total, audit, digest, turns = None, {}, [], None, 0

    def finished() -> dict:
        span = 0 if total["first_turn"] is None else total["last_turn"] - total["first_turn"] + 1
        return {c: total[c] for c in ("conv_id", *REPORT_COLUMNS[1:])} | {
            "gaps": span - turns, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()
        }

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if last is None or row["conv_id"] != last["conv_id"]:
                if last is not None:
                    done.append(finished())
                total, audit, digest, turns, joint = dict(row), [], hashlib.sha256(), row["turns"], ""
            else:
                for c in REPORT_COLUMNS[1:]:
                    total[c] += row[c]
                total["illegal"] += last["last_initial"] + row["first_initial"] not in PAIRS
                if row["first_turn"] is not None:
                    turns += row["turns"] - (row["first_turn"] == total["last_turn"])
                    total["first_turn"] = row["first_turn"] if total["first_turn"] is None else total["first_turn"]
                    total["last_turn"] = row["last_turn"]
            audit.append(row["audit"])
            for role, text in zip(row["roles"], row["texts"]):
                digest.update(f"{joint}{role}:{text}".encode("utf-8", "replace"))
                joint = "\n"
            last = {c: row[c] for c in ("conv_id", "last_initial")}
        yield pa.RecordBatch.from_pylist(done, REPORT_FIELDS)
    if last is not None:
        yield pa.RecordBatch.from_pylist([finished()], REPORT_FIELDS)


def repairs(turns: DataFrame, turns_together: int = TURNS_TOGETHER, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """What was wrong with each conversation of ``turns`` and what its repair took.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    ``turn``, nulls first, then by role; equal ones stand together. A null role or
    text reads as one space. Returns one row per ``conv_id``:

    - ``gaps``: turn numbers missing between the first and the last one;
    - ``blank``, ``duplicate`` (role and text were there before) and ``truncated``
      (ends without ``.``, ``!`` or ``?``) turns; only a turn's first fault counts;
    - ``illegal``: neighbouring turns that can't follow each other;
    - ``cost`` and ``audit``, the initials of the edits Keep, Rerole, Delete and Insert
      in order. Blank and repeated turns are always deleted;
    - ``repaired_sha256``: digest of the repaired turns as lines ``role:text``.

    An empty table gives no rows. Other columns are not looked at. The digest needs
    each conversation's text in order, so the chunks of a long one pass through one
    task, which holds one batch at a time.
    """
    done = stored(repaired_chunks(turns, turns_together, chunk_turns))
    schema = "conv_id long, " + ", ".join(f"{c} long" for c in REPORT_COLUMNS) + ", audit string, repaired_sha256 string"
    cut = done.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return map_batches(done.where("whole"), report, schema).union(map_batches(cut, report, schema))
