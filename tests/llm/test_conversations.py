"""Repair and prefix trie of conversations against plain versions. All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from functools import cache

from quarry.llm import prefixes, repair

TURNS = "conv_id bigint, turn int, role string, text string, digest string, chars int"
TEXTS = ["Yes.", "No!", "cut o", "", " \t", "Why? \n", "Well. then"]


def made_up_turns(rnd, conversations, roles=("system", "user", "assistant", "tool", None, "")):
    rows = [(c, t if rnd.random() < 0.9 else None, rnd.choice(roles), rnd.choice([*TEXTS, None]), "x", 1)
            for c in range(conversations) for t in range(rnd.choice([0, 1, 2, 3, 5, 7])) if rnd.random() < 0.9]
    rows += rnd.sample(rows, 20) + [(None, 1, "user", "lost", "x", 1)]
    rnd.shuffle(rows)
    return rows


def cheapest(letters):
    """Cost and edits by trying everything, with up to two inserted turns in a row."""
    grammar = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(letters) and last in ("", "a") else []
        role = "a" if last == "u" else "u"
        if inserted < 2:
            cost, audit = rest(i, role, inserted + 1)
            found.append((cost + 3, "I" + audit))
        if i < len(letters):
            initial, fault = letters[i]
            cost, audit = rest(i + 1, last, 0)
            found.append((cost + 4, "D" + audit))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                cost, audit = rest(i + 1, role, 0)
                found.append((cost + 3 + more, "R" + audit))
                if initial and initial in grammar[last]:
                    cost, audit = rest(i + 1, initial, 0)
                    found.append((cost + more, "K" + audit))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_repairs_equal_trying_everything(spark):
    rows = made_up_turns(random.Random(1), 150)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in range(152)] + [(3,), (None,)], "conv_id bigint")
    plans = repair.repair_plans(turns, ids).cache()
    found = {r.conv_id: r for r in plans.collect()}
    left = {c: list(g) for c, g in itertools.groupby(sorted(repair.repaired_turns(turns, plans).collect()), key=lambda r: r.conv_id)}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repair.repaired_turns(turns, plans)).collect()}
    assert len(found) == 152
    for c in range(152):
        own = [(-1 if t is None else t, r if r is not None else " ", x if x is not None else " ") for i, t, r, x, *_ in rows if i == c]
        own.sort(key=lambda r: (r[0], r[1], hashlib.sha256(r[2].encode()).digest()))
        letters = []
        for i, (_, role, text) in enumerate(own):
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in [r[1:] for r in own[:i]] else None
            letters.append((role[:1], fault or (None if text.rstrip()[-1] in ".!?" else "truncated")))
        r, given = found[c], [t for t, _, _ in own if t >= 0]
        assert (r.cost, r.audit) == cheapest(tuple(letters)), (letters, r)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for _, f in letters) for k in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(given) - min(given) + 1 - len(set(given)) if given else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(letters, letters[1:]))
        repaired = left.get(c, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(x.role[0] for x in repaired))
        assert [x.position for x in repaired] == list(range(1, len(repaired) + 1))
        kept = [x for _, _, x in (t for t, e in zip(own, r.audit.replace("I", "")) if e != "D")]
        assert [x.text for x in repaired if x.text] == kept
        assert digests.get(c) == (hashlib.sha256("\n".join(f"{x.role}:{x.text}" for x in repaired).encode()).hexdigest() if repaired else None)


def test_repair_of_nothing(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair.repair_plans(turns, turns).count() == 0
    only = repair.repair_plans(turns, spark.createDataFrame([(5,)], "conv_id bigint")).first()
    assert tuple(only) == (5, 0, 0, 0, 0, 0, 0, "")


def plain_trie(rows, ids):
    talks = {c: () for c in ids}
    for c, _, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[c] += ((role or "", text or ""),)
    nodes = {}
    for c, talk in sorted(talks.items()):
        for d in range(len(talk) + 1):
            nodes.setdefault(talk[:d], []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in members if talks[c] == path)
        parent = nodes[path[:-1]][0] if path else None
        children = sum(p != () and p[:-1] == path for p in nodes)
        out.append((members[0], len(path), parent, len(members), children, sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    rnd = random.Random(2)
    rows = made_up_turns(rnd, 60, ("user", None))
    rows += [(c, t, "user", f"turn {t}", "x", 1) for c in range(100, 160) for t in range(c % 7)]
    rows += [(200, t, "user", f"turn {t}", "x", 1) for t in range(60)]
    ids = [*range(60), *range(100, 160), 200, 300]
    table = spark.createDataFrame([(c,) for c in ids] + [(None,)], "conv_id bigint")
    found = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), table).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(rows, ids)
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS), table.limit(0)).count() == 0


def test_queue_gives_rows_back_in_order_from_disk():
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 20), i, -i) for i in range(2000)]
    queue, waiting, out = prefixes.MessageQueue(room=50), [], []
    for start in (0, 1000):
        for row in rows[start : start + 1000]:
            queue.push((row[0] + start, *row[1:]))
            waiting.append((row[0] + start, *row[1:]))
        for receiver in sorted({row[:2] for row in waiting}):
            out += queue.take(receiver)
        assert out == sorted(waiting)
        waiting, out = [], []
    assert len(queue.runs) > 20 and not queue.heap
