"""Periodic runs, conversation repair and language models against brute force.
All texts and chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from talentframe.llm import conversation_repair, language_model, periodic_runs
from talentframe.llm.common import Steps
from talentframe.llm.words import hashed_words


def runs_of(words: list, shortest: int = 6, rounds: int = 4) -> list[tuple[int, int, int]]:
    """Every stretch that equals itself q words on, for its smallest q."""
    found = []
    for q in range(1, len(words) // rounds + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            if end > start and len(run) >= max(shortest, rounds * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(r: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(r.randint(0, 4)):
        unit = [r.choice("ab" if r.random() < 0.5 else "abcd") for _ in range(r.randint(1, 9))]
        words += (unit * r.randint(1, 8))[:r.randint(1, 60)]
    return words


def test_runs_match_brute_force():
    r = random.Random(1)
    for _ in range(400):
        texts = [looping_text(r) for _ in range(r.randint(0, 5))]
        hashes, bounds = hashed_words([" ".join(t).encode() for t in texts])
        want = [(start + at, length, period) for t, at in zip(texts, bounds.tolist()) for start, length, period in runs_of(t)]
        assert [tuple(x) for x in periodic_runs.find_runs(hashes, bounds).tolist()] == want


def test_texts_keep_one_round_of_a_run(spark):
    r = random.Random(3)
    texts = [None, "", " \n", "la " * 9, "a  b\ta b a b a b c", *[" ".join(looping_text(r)) for _ in range(60)], "漢字 é " * 4000]
    # Repeated rows and ids, and columns named like those that are added.
    docs = spark.createDataFrame([(i // 2, t, 7, "x") for i, t in enumerate(texts * 2)], "doc_id long, text string, runs int, collapsed string")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(texts) * 2 and periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    for row in got:
        words = (row.text or "").split()
        found = runs_of(words) if len(words) < 1000 else [(0, 8000, 2)]
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert [tuple(x) for x in row.runs] == found
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def cheapest(codes: str) -> tuple[int, str]:
    """The cost and the first audit of all cheapest repairs, by trying every edit."""
    follow = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
    after = lambda state: 3 if state == 2 else 2

    def filled(best: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit) in list(best.items()):
                best[after(state)] = min(best.get(after(state), (999, "")), (cost + 5, audit + "I"))
        return best

    best = {0: (0, "")}
    for code in codes:
        role, fault, new = "sua-"[(ord(code) - 65) // 4], (ord(code) - 65) % 4, {}
        for state, (cost, audit) in filled(best).items():
            options = [(state, 2, "D")]
            if fault < 2:
                options += [(after(state), 1 + 5 * fault, "R")] + [("-sua".index(role), 5 * fault, "K")] * (state in follow.get(role, ()))
            for end, more, edit in options:
                new[end] = min(new.get(end, (999, "")), (cost + more, audit + edit))
        best = new
    best = filled(best)
    return min(best[state] for state in (0, 3) if state in best)


def test_edits_match_brute_force():
    r = random.Random(2)
    for _ in range(1500):
        codes = "".join(r.choice("ABCDEFGHIJKLMNOP" if r.random() < 0.3 else "EI") for _ in range(r.randint(1, 14)))
        assert "".join(conversation_repair.edits_of(codes)).translate(conversation_repair.AUDIT) == cheapest(codes)[1]


@pytest.fixture(scope="module")
def turns(spark):
    r = random.Random(5)
    rows = [(i, r.choice([None, 0, 1, 2, 3, 5, 8]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             r.choice(["Yes.", "No!", "Why", "Why? \n", "", " \t", None, "So it is.", "x" * 3000])) for i in range(60) for _ in range(i % 12)]
    rows += [(None, 0, "user", "Hi."), (99, 0, "user", "Hi."), (99, 1, "assistant", "Hello.")] + [(100, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("x")).repartition(3)


@pytest.mark.parametrize("piece", [12, 1])
def test_conversations_match_brute_force(spark, turns, piece):
    talks = defaultdict(list)
    for row in turns.collect():
        talks[row.conv_id].append((row.turn, row.role or "", row.text or ""))
    report = {r[0]: r for r in conversation_repair.repair_report(turns, Steps(spark), piece=piece).collect()}
    repaired = defaultdict(list)
    for row in conversation_repair.repair_conversations(turns, Steps(spark), piece=piece).orderBy("turn").collect():
        repaired[row.conv_id].append(f"{row.role}:{row.text}")
    assert report.keys() == talks.keys()
    for talk, said in talks.items():
        said.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        faults = [3 if not t[2].split() else 2 if t[1:] in [o[1:] for o in said[:i]] else int(t[2].split()[-1][-1] not in ".!?") for i, t in enumerate(said)]
        codes = "".join(chr(65 + 4 * {"s": 0, "u": 1, "a": 2}.get(t[1][:1], 3) + f) for t, f in zip(said, faults))
        numbers = {t[0] for t in said} - {None}
        cost, audit = cheapest(codes)
        want = (talk, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(3), faults.count(2), faults.count(1),
                sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:])), cost, audit)
        assert tuple(report[talk])[:-1] == want
        assert report[talk].repaired_sha256 == hashlib.sha256("\n".join(repaired[talk]).encode()).hexdigest()
        roles = "".join(t[0] for t in repaired[talk])
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
        assert [t for t in repaired[talk] if t.split(":", 1)[1]] == [f"{new}:{t[2]}" for t, new in kept(said, audit, repaired[talk])]


def kept(said: list[tuple], audit: str, repaired: list[str]) -> list[tuple]:
    """The turns that stay, each with the role that it has afterwards."""
    turns, new = iter(said), iter(repaired)
    pairs = [(None if edit == "I" else next(turns), None if edit == "D" else next(new).split(":")[0]) for edit in audit]
    return [(turn, role) for turn, role in pairs if turn and role]


def test_no_conversations_need_no_repair(spark, turns):
    assert conversation_repair.repair_report(turns.limit(0), Steps(spark)).count() == 0
    assert conversation_repair.repair_conversations(turns.limit(0), Steps(spark)).count() == 0


def kneser_ney(texts: list[list[str]], order: int):
    """The plain formulas, with a dictionary for each length."""
    grams = [Counter() for _ in range(order + 1)]
    for t in texts:
        said = ["<s>"] * (order - 1) + [*t, "</s>"]
        grams[order].update(tuple(said[i - order + 1:i + 1]) for i in range(order - 1, len(said)))
    for k in range(order - 1, 0, -1):
        grams[k].update(g[1:] for g in grams[k + 1])

    def off(k: int) -> list[float]:
        n = [sum(c == i for c in grams[k].values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if all(n[1:]) else 0
        return [0.0, *[min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3)]] if y else [0.0, 0.5, 1.0, 1.5]

    cut = [None, *[off(k) for k in range(1, order + 1)]]
    by_context = [defaultdict(list) for _ in range(order + 1)]
    for k in range(1, order + 1):
        for g, c in grams[k].items():
            by_context[k][g[:-1]].append(c)

    def chance(gram: tuple) -> float:
        k = len(gram)
        shorter = chance(gram[1:]) if k > 1 else 1 / (len(grams[1]) + 1)
        counts, c = by_context[k].get(gram[:-1]), grams[k][gram]
        return shorter if not counts else (c - cut[k][min(c, 3)] + sum(cut[k][min(x, 3)] for x in counts) * shorter) / sum(counts)

    return chance


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_the_plain_formulas(spark, order):
    r = random.Random(4)
    say = lambda n, words: " ".join(r.choice(words) for _ in range(n))
    words = [*"abcdefghijk", "É", "the", "The"] * 2 + ["rare" + str(i) for i in range(40)]
    texts = [None, "", "a", " b\tb ", *[say(r.randint(1, 60), words) for _ in range(80)], say(20_000, "ab")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    low = lambda t: "".join(c.lower() if c < "\x7f" else c for c in t or "").split()
    learnt = [low(t) for t in texts[:60]]
    chance, seen = kneser_ney(learnt, order), Counter(w for t in learnt for w in [*t, "</s>"])
    model = language_model.train(docs.where("doc_id < 60"), Steps(spark), order=order)
    got = language_model.score_texts(docs, model).orderBy("doc_id").collect()
    assert len(got) == len(texts) and model.tokens == sum(seen.values())
    for row, text in zip(got, texts):
        said = ["<s>"] * (order - 1) + [*low(text), "</s>"]
        spoken = said[order - 1:]
        assert (row.n_tokens, row.n_known) == (len(spoken), sum(seen[w] > 0 for w in spoken))
        assert math.isclose(row.score, sum(math.log10(chance(tuple(said[i:i + order]))) for i in range(len(spoken))), rel_tol=1e-9)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 0.5) / (model.tokens + 0.5 * (len(seen) + 1))) for w in spoken), rel_tol=1e-9)


def test_a_model_of_nothing_knows_one_word(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = language_model.train(docs.limit(0), Steps(spark))
    assert [(r.n_tokens, r.n_known, r.score) for r in language_model.score_texts(docs, model).orderBy("doc_id").collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert language_model.score_texts(docs.limit(0), model).count() == 0
