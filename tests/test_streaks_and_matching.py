"""Stable plan attribution, distinct loans of any period: brute force on made-up pairs and on the test tables."""

import random

import pytest
from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.operators.matching import stable_matching
from compare import data_dir


def best_for_left(pairs):
    """Each left asks down its list; a right leaves the one it has for a better one."""
    wishes, held = {}, {}
    for (a, b), (x, y) in pairs.items():
        wishes.setdefault(a, []).append((x, b))
    free = sorted(wishes)
    wishes = {a: sorted(w) for a, w in wishes.items()}
    while free:
        a = free.pop()
        if wishes[a]:
            b = wishes[a].pop(0)[1]
            rank = lambda who: (pairs[who, b][1], who)
            if b not in held or rank(a) < rank(held[b]):
                a, held[b] = held.get(b), a
            if a is not None:
                free.append(a)
    return {(a, b) for b, a in held.items()}


@pytest.mark.parametrize("seed", range(3))
def test_matching_equals_one_request_at_a_time(spark, seed):
    rng = random.Random(seed)
    pairs = {(rng.randrange(25), rng.randrange(20)): (rng.randrange(6), rng.randrange(6)) for _ in range(160)}
    rows = spark.createDataFrame([(*who, *ranks) for who, ranks in pairs.items()], "a int, b int, x int, y int")
    assert {tuple(r) for r in stable_matching(rows, "a", "b", [F.col("x")], [F.col("y")]).collect()} == best_for_left(pairs)
    assert stable_matching(rows.where("a < 0"), "a", "b", [F.col("x")], [F.col("y")]).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plans_are_offered_to_their_next_bounce(spark, scale):
    p = jobs.pipeline(spark, data_dir(scale))
    found = jobs.stable_plan_matches(spark, data_dir(scale)).collect()
    first = {(r["transaction_id"], r["pp_guid"]) for r in p.plan_matches.collect()}
    bounce_of, plan_of = {r["pp_guid"]: r for r in found}, {r["transaction_id"]: r for r in found}
    assert len(found) == len(bounce_of) == len(plan_of) and {t for t, _ in first} <= set(plan_of)
    assert all(r["reassigned"] == ((r["transaction_id"], r["pp_guid"]) not in first) for r in found)
    for r in jobs.candidate_plan_pairs(spark, data_dir(scale)).where("transaction_id is not null").collect():
        start = r["posted_date"].toordinal() + r["time_to_payment_plan"]
        has_bounce, has_plan = bounce_of.get(r["pp_guid"]), plan_of.get(r["transaction_id"])
        plan_content = has_bounce and (-has_bounce["posted_date"].toordinal(), has_bounce["transaction_id"]) <= (-r["posted_date"].toordinal(), r["transaction_id"])
        bounce_content = has_plan and (has_plan["plan_start"].toordinal(), has_plan["pp_guid"]) <= (start, r["pp_guid"])
        assert plan_content or bounce_content, r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loans_of_any_period_are_close_to_exact_counts(spark, scale):
    p = jobs.pipeline(spark, data_dir(scale))
    rows = p.enrich(p.unflagged_transactions.where("is_nsf and loan_id is not null"), loans=False, portfolio=False)
    rows = [(r[0].replace(day=1), r[1], r[2]) for r in rows.select("posted_date", "fico_bucket", "loan_id").collect()]
    months = sorted({month for month, _, _ in rows})
    expected = {}
    for a in months:
        for b in months:
            for month, band, loan in rows:
                if a <= month <= b:
                    expected.setdefault((a, b, band), []).append(loan)
    found = {tuple(r[:3]): r for r in jobs.bounced_loans_any_period(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k]["nsf_count"] == len(loans) for k, loans in expected.items())
    near = [abs(found[k]["loans_estimate"] - len(set(loans))) <= 0.05 * len(set(loans)) for k, loans in expected.items()]
    assert sum(near) >= 0.95 * len(near)
