import hashlib
import random

from spendlake.llm.conversation_repair import Turn, _repaired, align, repair_conversations, summarize_repairs

COLUMNS = "conv_id bigint, turn bigint, role string, text string, step string"


def brute(turns):
    """Cheapest (cost, audit) by going through all states of the grammar, one turn after the other, with whole audits."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def with_inserts(best):
        for _ in range(3):
            for (state, letter), after in follows.items():
                if state in best and letter != "s":
                    new = best[state][0] + 3, best[state][1] + "I"
                    best[after] = min(best.get(after, new), new)
        return best

    best = with_inserts({"": (0, "")})
    for t in turns:
        new = {}
        for state, (cost, audit) in best.items():
            moves = [(state, 4, "D")]
            if t.fault not in ("blank", "duplicate"):
                cut = 3 * (t.fault == "truncated")
                for (at, letter), after in follows.items():
                    if at == state and letter == t.initial:
                        moves.append((after, cut, "K"))
                    elif at == state and letter != "s":
                        moves.append((after, 3 + cut, "R"))
            for after, more, edit in moves:
                made = cost + more, audit + edit
                new[after] = min(new.get(after, made), made)
        best = with_inserts(new)
    return min(best[s] for s in ("", "a") if s in best)


def random_turns(rng, length):
    faults = [None] * 6 + ["blank", "duplicate", "truncated", "truncated"]
    return [Turn(rng.choice("uuuaaasx") if rng.random() < 0.4 else "ua"[i % 2], rng.choice(faults)) for i in range(length)]


def test_alignment_equals_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        turns = random_turns(rng, rng.randrange(12))
        assert min(align(turns, "", ("", "a")).values()) == brute(turns), turns


def test_blocks_give_what_the_whole_gives():
    rng = random.Random(7)
    for size in (1, 2, 5):
        for _ in range(150):
            # Made-up turns: a role each, and texts that are sound, blank, cut off or repeated.
            rows = [{"role": rng.choice(["user", "assistant", "assistant", "system", ""]), "text": rng.choice(["", "a.", "b", f"{i}.", f"{i}!", f"{i}"])} for i in range(rng.randrange(1, 14))]
            blocks = [rows[i : i + size] for i in range(0, len(rows), size)]
            found = list(_repaired(blocks, set()))
            assert [r for block, _, _ in found for r in block] == rows
            turns = [Turn(r["role"][:1], r["fault"]) for r in rows]
            assert "".join(edits for _, _, edits in found) == brute(turns)[1]


def test_a_long_conversation(spark):
    # Made-up chat in which every fifth turn is missing.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", "x") for i in range(3_000) if i % 5]
    edits = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    found = summarize_repairs(edits).collect()[0]
    turns = [Turn(r[2][0]) for r in rows]
    assert (found.cost, found.audit) == brute(turns) and found.gaps == 599


def test_summary_of_made_up_conversations(spark):
    # Made-up chat turns with one fault or several.
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "assistant", "Hello.", ""),
        (2, 0, "user", "Hi!", ""), (2, 0, "user", "Hi!", ""), (2, 3, "assistant", "cut", ""),
        (3, None, None, None, ""), (3, None, "user", " \n", ""),
        (None, 5, "assistant", "Alone.", ""),
        (4, 1, "user", "A" * 300_000 + ".", ""), (4, 2, "user", "So?", ""),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,), (9,), (None,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(repair_conversations(turns), ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", digest("user:Hi!", "assistant:cut")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest()),
        4: (0, 0, 0, 0, 1, 3, "KR", digest("user:" + "A" * 300_000 + ".", "assistant:So?")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone.")),
    }


def test_edits_give_the_repaired_turns(spark):
    # Made-up chat turns: the answer to the first question is missing.
    rows = [(1, 0, "user", "One?", ""), (1, 2, "user", "Two?", ""), (1, 3, "assistant", "Two.", "")]
    edits = repair_conversations(spark.createDataFrame(rows, COLUMNS)).orderBy("step").collect()
    assert [(e.edit, e.role_before, e.role, e.text) for e in edits] == [
        ("K", "user", "user", "One?"), ("I", None, "assistant", ""), ("K", "user", "user", "Two?"), ("K", "assistant", "assistant", "Two."),
    ]


def test_no_turns(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], COLUMNS))).collect() == []
