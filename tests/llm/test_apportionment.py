"""Shares of a mix against a plain count of highest quotients."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from atmos.llm.mixing import apportion


def _highest_quotients(votes, seats):
    held = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        held[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * held[i] + 1), -i))] += 1
    return held


def test_apportionment_gives_every_seat_to_the_highest_quotient(spark):
    rnd = random.Random(8)
    cases = [([int(10 ** rnd.uniform(0, rnd.choice((1, 3, 6)))) * rnd.choice((0, 1, 1, 1)) for _ in range(rnd.randint(1, 12))], rnd.randint(0, 60)) for _ in range(400)]
    cases += [([5, 5, 5], 4), ([0, 0], 3), ([7], 0), ([10**6] + [1] * 30, 40)]
    rows = [(case, i, v, seats) for case, (votes, seats) in enumerate(cases) for i, v in enumerate(votes)]
    shared = apportion(spark.createDataFrame(rows, "case int, holder int, votes long, seats_wanted long"), "votes", F.col("seats_wanted"), ["case"], [F.col("holder")])
    got = {(r["case"], r["holder"]): r["quota"] for r in shared.collect()}
    assert len(got) == len(rows)
    for case, (votes, seats) in enumerate(cases):
        assert [got[case, i] for i in range(len(votes))] == _highest_quotients(votes, seats), (votes, seats)
