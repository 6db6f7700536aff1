"""Rate shifts, shrunk rates and customer-agent factors against searches over all possibilities."""
import itertools
from collections import defaultdict
from math import inf, lgamma, log

import numpy as np
import pytest

from refundlens import case_jobs
from refundlens.plans import rates


def plain_segments(refunds, tickets, cut):
    def cost(a, b):
        k, n = sum(refunds[a:b]), sum(tickets[a:b])
        return -2 * sum(x * log(x / n) for x in (k, n - k) if x)

    days, found = len(tickets), []
    for c in range(days):
        for cuts in itertools.combinations(range(1, days), c):
            edges = [0, *cuts, days]
            found.append((sum(cost(a, b) for a, b in zip(edges, edges[1:])) + cut * c, c, edges[:-1]))
    least = min(found)[0]
    return min((c, starts) for total, c, starts in found if total < least + 1e-6)[1]


@pytest.mark.parametrize("seed", range(12))
def test_segments_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    tickets = rng.integers(1, 40, 10)
    refunds = rng.binomial(tickets, np.where(np.arange(10) < rng.integers(1, 10), rng.random(), rng.random()))
    for cut in (0.0, 0.5, 3 * log(10), 100.0):
        assert rates.best_segments(refunds, tickets, cut) == plain_segments(refunds.tolist(), tickets.tolist(), cut)


def test_ties_prefer_fewer_and_earlier_cuts():
    assert rates.best_segments([1, 1, 1, 1], [2, 2, 2, 2], 0.0) == [0]
    assert rates.best_segments([0, 0, 5, 0, 0], [5, 5, 5, 5, 5], 1.0) == [0, 2, 3]
    assert rates.best_segments([3, 1, 3], [4, 4, 4], 0.0) == plain_segments([3, 1, 3], [4, 4, 4], 0.0)
    assert rates.best_segments([0], [7], 3.0) == [0]


def test_shifts_cover_all_days_of_each_code(spark, sf001):
    rows = case_jobs.reason_rate_shifts(spark, sf001).collect()
    codes = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.reason_code, r.from_day)):
        codes[r.reason_code].append(r)
    assert len(codes) == 8 and len({sum(r.tickets for r in c) for c in codes.values()}) == 1
    for periods in codes.values():
        assert periods[0].rate_change is None and all(a.to_day < b.from_day for a, b in zip(periods, periods[1:]))
        assert all(b.rate_change == pytest.approx(b.refund_rate - a.refund_rate) for a, b in zip(periods, periods[1:]))


def likelihood(m, w, counts):
    if w == inf:
        return sum(r * log(m) + (n - r) * log(1 - m) for n, r in counts)
    a, b = m * w, (1 - m) * w
    return sum(lgamma(a + r) - lgamma(a) + lgamma(b + n - r) - lgamma(b) - lgamma(w + n) + lgamma(w) for n, r in counts)


@pytest.mark.parametrize("counts", [[(50, 10), (40, 20), (3, 3), (60, 6), (5, 0)], [(10, 5), (12, 6), (14, 7)], [(9, 1), (300, 200), (2, 1)]])
def test_shrunk_rates_maximise_the_likelihood(counts):
    n, r = zip(*counts)
    mean, spread = rates.beta_binomial(n, r, [1] * len(n))
    weight = inf if spread == 0 else 1 / spread
    best = max((likelihood(m, w, counts), m, w) for m in np.linspace(0.005, 0.995, 199) for w in [*np.geomspace(0.01, 1e5, 150), inf])
    assert likelihood(mean, weight, counts) >= best[0] - 1e-6
    assert (spread == 0) == (best[2] == inf) or best[2] > 1e4


def test_teams_at_the_limits():
    assert rates.beta_binomial([5, 9], [0, 0], [3, 1]) == (0.0, 0.0)
    assert rates.beta_binomial([5, 9], [5, 9], [3, 1]) == (1.0, 0.0)
    assert rates.beta_binomial([1, 1], [0, 1], [3, 1]) == (pytest.approx(0.25), 0.0)
    mean, spread = rates.beta_binomial([50, 70], [50, 0], [1, 3])
    assert mean == pytest.approx(0.25, rel=0.01) and spread > 1e6


def test_shrunk_rates_lie_between_agent_and_team(spark, sf001):
    rows = case_jobs.agent_rate_shrinkage(spark, sf001).collect()
    assert rows and all(0 <= r.shrunk_rate <= 1 for r in rows) and len({(r.agent_id, r.team) for r in rows}) == len(rows)
    for team in {r.team for r in rows}:
        own = [r for r in rows if r.team == team]
        assert min(r.refund_rate for r in own) - 1e-9 <= min(r.shrunk_rate for r in own)
        assert max(r.shrunk_rate for r in own) <= max(r.refund_rate for r in own) + 1e-9


def test_expected_refunds_add_up_on_both_sides(spark, odd_dir):
    rows = case_jobs.customer_agent_excess(spark, odd_dir).collect()
    for key, factor in (("customer_id", "customer_factor"), ("agent_id", "agent_factor")):
        refunds, expected, factors = defaultdict(int), defaultdict(float), defaultdict(set)
        for r in rows:
            refunds[r[key]] += r.refunds
            expected[r[key]] += r.expected
            factors[r[key]].add(r[factor])
        assert all(abs(expected[k] - n) <= max(0.1, 0.01 * n) + 1e-9 for k, n in refunds.items())
        assert all(len(f) == 1 and min(f) >= 0 for f in factors.values())
    assert all(r.expected == pytest.approx(r.tickets * r.customer_factor * r.agent_factor) for r in rows)
    assert all(r.excess == pytest.approx(r.refunds - r.expected) for r in rows)
