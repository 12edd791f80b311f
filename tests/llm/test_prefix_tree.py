"""The prefix tree of conversations against one built in plain Python. All turns are made up."""

import base64
import hashlib
import random
from collections import defaultdict

from lakeprep.llm.prefix_tree import build_prefix_tree, identify_turns


def turn_id(role, text):
    digest = hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).digest()
    return f"{len(text.encode())}:{base64.b64encode(digest).decode()}"


def expected(rows, silent=()):
    conversations = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, turn_id(role or "", text or ""), role or "", text or ""))
    paths = {c: tuple(t[3:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(c for c in m if paths[c] == n))).encode()).hexdigest())
        for n, m in members.items()
    )


def tree(spark, rows, silent=()):
    turns = identify_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = build_prefix_tree(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long")) if silent else build_prefix_tree(turns)
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, found.collect()))


def test_tree_equals_one_built_in_memory(spark):
    draw, rows = random.Random(3), []
    for conv in range(60):
        # up to 30 turns: several blocks of columns
        rows += [(conv * 7 - 50, i, "user" if i % 2 else "assistant", f"é{i}" + "!" * draw.choice([0, 0, 0, 0, 0, 1])) for i in range(draw.choice([1, 8, 9, 16, 17, 30]))]
    rows += [(900, None, None, None), (900, None, None, ""), (901, 5, "user", "x" * 100_000), (902, 1, "user", "a"), (902, 1, "user", "b"), (903, 1, "user", "a"), (903, 1, "user", "a")]
    silent = [1000, 1001, 900]
    assert tree(spark, rows, silent) == expected(rows, silent)


def test_many_equal_conversations_and_none(spark):
    rows = [(conv, turn, "user", str(turn)) for conv in range(3000) for turn in range(2)]
    assert tree(spark, rows) == expected(rows)
    assert tree(spark, [], [3, 1]) == expected([], [3, 1])
    assert tree(spark, []) == []
