"""Periodic runs against brute force, on words made up for the tests."""

import random

from atmos.llm.periodic_runs import collapse, find_runs, periodic_runs, strongest


def brute(words, least, periods):
    """Every maximal stretch of every period, tried one by one."""
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(words[i : i + length - r] == words[i + r : i + length] for r in range(1, q))
            if j > i and length >= max(least, periods * q) and not smaller:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_trying_every_period():
    rnd, total = random.Random(6), 0
    for _ in range(1500):
        words = []
        while len(words) < rnd.randint(1, 90):
            words += [rnd.choice([b"a", b"b", b"c"][: rnd.randint(1, 3)]) for _ in range(rnd.randint(1, 9))] * rnd.randint(1, 9)
            words = words[: len(words) - rnd.randint(0, 2)]
        least, periods = rnd.choice([(24, 3), (6, 3), (4, 2), (9, 3)])
        expected = brute(words, least, periods)
        assert find_runs(words, least, periods) == expected
        total += len(expected)
    assert total > 2000


def test_very_long_run_and_ties():
    assert find_runs([b"word"] * 50_000) == [(0, 50_000, 1)]
    runs = [(4, 24, 8), (40, 30, 10), (90, 24, 8)]
    assert strongest(runs) == (4, 24, 8) and strongest([]) is None
    assert collapse([b"%d" % (i % 8) for i in range(26)], [(0, 26, 8)]) == [b"%d" % i for i in range(8)]


def test_column(spark):
    loop = "never gonna stop " * 12
    rows = [(1, "start " + loop + "end", 5), (2, None, 5), (3, "", 5), (4, "one", 5), (2, None, 5), (5, "x" * 100_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in docs.select("doc_id", periodic_runs("text").alias("f")).select("doc_id", "f.*").collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 36, 3)] and tuple(got[1]["strongest"]) == (1, 36, 3)
    assert got[1]["collapsed"] == "start never gonna stop end"
    assert got[2]["collapsed"] is None and got[3]["collapsed"] == "" and got[4]["runs"] == [] and got[5]["strongest"] is None
    assert docs.limit(0).select(periodic_runs("text")).collect() == []
