"""The prefix trie of conversations against a plain one. All chat turns are made up."""

import hashlib
import random

from kpiloom.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, a long, steps string"


def expected(turns, more=()):
    convs = {c: [] for c in more}
    for c, turn, role, text, *_ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        d = len(node)
        below = [n for n in members if n[:d] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == d)))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = sum(len(n) == d + 1 for n in below)
        out.add((min(own), d, min(members[node[:-1]]) if d else None, len(own), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns():
    """Chats that copy the beginning of an earlier one, whole copies among them, and a long one."""
    rng = random.Random(3)
    chats = [[("user", f"héllo {i}") for i in range(30)]]
    for _ in range(60):
        start = rng.choice(chats)
        chats.append(start[: rng.randint(0, 14)] + [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "", None, "più"])) for _ in range(rng.randint(0, 6))])
    chats += [chats[0][:9]] * 40
    rng.shuffle(chats)
    rows = [(i * 700 - 3000, turn if turn else None, role, text, 1, "clash") for i, chat in enumerate(chats) for turn, (role, text) in enumerate(chat)]
    return rows + [(None, 1, "user", "without id", 1, "clash")], [i * 700 - 3000 for i in range(len(chats))]


def test_trie_equals_a_plain_one(spark):
    rows, ids = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = conversations.prefix_trie(spark, turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found.count() == len(expected(rows, ids))
    assert set(map(tuple, found.collect())) == expected(rows, ids)


def test_repeated_turns_and_no_turns(spark):
    rows = [(1, 0, "user", "hi", 1, ""), (1, 0, "user", "hi", 1, ""), (2, 5, "user", "hi", 1, "")]
    assert set(map(tuple, conversations.prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.prefix_trie(spark, none).collect() == []
    alone = conversations.prefix_trie(spark, none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert set(map(tuple, alone)) == expected([], [4, 2])
