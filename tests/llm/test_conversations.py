"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import heapq
import itertools
import random
import re
from hashlib import sha256

from cohortlab.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
#: What may follow in a sound conversation: system first, then user and assistant in turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(codes):
    """Cheapest edits by uniform-cost search over (turns used, last role)."""
    done, heap = {}, [(0, "", 0, "")]
    while heap:
        cost, edits, used, last = heapq.heappop(heap)
        if (used, last) in done:
            continue
        done[used, last] = cost, edits
        moves = [(5, "I", used, r) for r in NEXT[last] if r != "s"]
        if used < len(codes):
            code = codes[used]
            moves.append((2, "D", used + 1, last))
            if code != "-":
                extra = 5 if code.isupper() else 0
                moves += [(extra, "K", used + 1, r) for r in NEXT[last] if r == code.lower()]
                moves += [(extra + 1, "R", used + 1, r) for r in NEXT[last] if r != "s"]
        for more, letter, now, role in moves:
            heapq.heappush(heap, (cost + more, edits + letter, now, role))
    return min(done[len(codes), last] for last in ("", "a") if (len(codes), last) in done)


def test_edits_equal_a_search_through_all():
    short = ("".join(c) for size in range(4) for c in itertools.product("suaxSUAX-", repeat=size))
    draw = random.Random(1)
    long = ("".join(draw.choices("suaxSUAX-", k=draw.randint(4, 14))) for _ in range(300))
    for codes in itertools.chain(short, long):
        assert cheapest_edits(codes) == searched(codes), codes


def test_report_of_a_faulty_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (1, 5, "user", " \n"), (1, 6, "user", "And then"), (2, 0, "user", ""), (3, None, "user", None),
    ]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    lines = "system:Be brief.\nuser:Hello?\nassistant:Hi!"
    assert tuple(found[1])[1:] == (2, 1, 1, 1, 2, 6, "KKDKDD", sha256(lines.encode()).hexdigest())
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 1, 0, 0, 0, 2, "D", sha256(b"").hexdigest())


def test_repaired_turns_are_sound_and_match_the_digest(spark):
    draw = random.Random(4)
    roles, texts = ["system", "user", "assistant", "tool", None], ["So.", "Why?", "cut off", "", None, "é!\t"]
    rows = [(c, draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for c in range(60) for _ in range(draw.randrange(1, 9))]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", edit string, cost int").repartition(4)
    kept = {}
    for r in sorted(repaired_turns(turns).collect()):
        kept.setdefault(r.conv_id, []).append(r)
    for report in repair_report(turns).collect():
        held = kept.get(report.conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in held))
        assert "".join(r.edit for r in held) == report.audit.replace("D", "")
        assert report.repaired_sha256 == sha256("\n".join(f"{r.role}:{r.text}" for r in held).encode()).hexdigest()


def test_empty_table_missing_ids_and_long_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, i, ("user", "assistant")[i % 2], f"{i}" * 400 + ".") for i in range(20_000)]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.conv_id, report.cost, report.audit) == (None, 0, "K" * 20_000)
