"""Periodic runs, conversation repair and personal data against brute-force versions, on made-up rows."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np

from tilewatch.llm.conversations import cheapest_edits, repair_conversations
from tilewatch.llm.periodic import Extensions, collapse_periodic_runs, runs_of
from tilewatch.llm.personal import CERTAIN, find_personal_data, personal_spans

CLASHING = "runs string, spans string, start long, audit string, messages string"


def runs_by_comparing(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length, begin, start = i + period - start, start, None
                if length >= max(6, 4 * period):
                    found.setdefault((begin, length), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    words = []
    while rng.random() < 0.85:
        block = [rng.randrange(rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 3, 7, 40, 90]))]
        words += (block * 9)[: rng.randrange(len(block) * 9)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(rng.randrange(1, 6))]
        words = np.array(sum(texts, []), np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        text, *runs = runs_of(words, np.cumsum([0] + [len(t) for t in texts]))
        for i, t in enumerate(texts):
            assert [tuple(map(int, r)) for r in zip(*(x[text == i] for x in runs), strict=True)] == runs_by_comparing(t)


def test_extensions_match_comparison():
    rng = np.random.default_rng(4)
    words = np.r_[np.tile(rng.integers(1, 4, 45), 9), rng.integers(1, 3, 300), 0]
    a, b = rng.integers(0, len(words) - 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    want = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in zip(a, b, strict=True)]
    assert Extensions(words).of(a, b).tolist() == want


def test_collapse_defines_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(40_000))
    rows = [(1, "a b\ta b a\nb a b a b end"), (1, None), (None, ""), (2, " \n "), (3, "x x x x x"), (4, "x x x x x x"),
            (5, f"{long} {'go on ' * 5000}"), (6, "é é é é é é\xa0é")]
    docs = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in rows], f"doc_id long, text string, {CLASHING}")
    got = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in collapse_periodic_runs(docs).collect()}
    assert got == {(1, "a b end"): [(0, 10, 2)], (1, ""): [], (None, ""): [], (2, ""): [], (3, "x x x x x"): [],
                   (4, "x"): [(0, 6, 1)], (5, f"{long} go on"): [(40_000, 10_000, 2)], (6, "é é é é é é\xa0é"): []}
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def edits_by_dijkstra(roles: tuple[str, ...], faults: str) -> tuple[int, str]:
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        needed = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, needed))
        if i < len(roles):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            if faults[i] in "-t":
                kept = cost + 5 * (faults[i] == "t")
                heapq.heappush(queue, (kept + 1, audit + "R", i + 1, needed))
                if roles[i] == needed or (roles[i], last) == ("s", ""):
                    heapq.heappush(queue, (kept, audit + "K", i + 1, roles[i]))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for n in [*range(12)] * 150 + [70, 300]:
        roles = tuple(rng.choice(["u", "a", "u", "a", "s", " ", ""]) for _ in range(n))
        faults = "".join(rng.choice("----bdt") for _ in range(n))
        assert cheapest_edits(roles, faults) == edits_by_dijkstra(roles, faults)


def test_conversations_are_repaired(spark):
    # chat turns made up for this test
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "Hello."),
            (2, 0, "assistant", "Yes."), (2, None, None, "Well?"), (3, 5, "user", None), (4, 1, "user", "So."),
            (4, 1, "user", "So."), (4, 1, "assistant", "And so"), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, "", "", 0, "", "") for r in rows],
                                  f"conv_id long, turn long, role string, text string, {CLASHING}")
    got = {r.conv_id: (*r[1:7], r.audit, [tuple(m) for m in r.messages]) for r in repair_conversations(table).collect()}
    assert got == {
        1: (1, 0, 1, 0, 1, 2, "KKDK", [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: (0, 0, 0, 0, 1, 1, "RK", [("user", "Well?"), ("assistant", "Yes.")]),
        3: (0, 1, 0, 0, 0, 2, "D", []),
        4: (0, 0, 1, 1, 1, 6, "DDD", [])}
    assert repair_conversations(table.limit(0)).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()][::-1]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


CONFIRMED = {"email": bool, "ip": lambda t: max(map(int, t.split("."))) < 256, "card": is_card,
             "phone": lambda t: 9 <= sum(c.isdigit() for c in t) <= 15}


def test_certain_spans_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        letters = rng.choice(["ab@@..-1", "0123.. -", "0123456789 -+().", "12. 25+@a-"])
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        want = [(kind, m.start(), m.end()) for kind in CERTAIN for m in re.finditer(PLAIN[kind], text) if CONFIRMED[kind](m.group())]
        assert [span[:3] for span in personal_spans(text) if span[0] in CERTAIN] == want


def test_checksums_and_context_decide():
    # made-up numbers; the account numbers are published examples
    text = "Call (017) 555-7713, not 017-555-7713. IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00."
    found = [(kind, text[a:b]) for kind, a, b, _ in personal_spans(text)]
    assert found == [("iban", "DE89 3704 0044 0532 0130 00"), ("local phone", "(017) 555-7713"), ("local phone", "017-555-7713")]
    assert personal_spans("part 017-555-7713") == []


def test_personal_data_defines_odd_texts(spark):
    rows = [(1, None), (1, ""), (None, "é a@b.c"), (2, "1" * 500_000), (3, "+1(" * 100_000)]
    docs = spark.createDataFrame([(i, t, "", "", 0, "", "") for i, t in rows], f"doc_id long, text string, {CLASHING}")
    got = [(r.doc_id, [tuple(s)[:3] for s in r.spans]) for r in find_personal_data(docs).collect()]
    assert got == [(1, []), (1, []), (None, [("email", 2, 7)]), (2, []), (3, [])]
    assert find_personal_data(docs.limit(0)).count() == 0
