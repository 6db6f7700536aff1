"""Refund rates read with care: days on which a reason's rate shifts, agents with few tickets,
and customer-agent pairs with more refunds than either explains."""
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions import parsing as P
from refundlens.session import written

SHIFT_COST = 3.0
SAME = 1e-6


# --- rate shifts ---------------------------------------------------------------------------------

def segment_costs(hits: np.ndarray, tries: np.ndarray, start: int) -> np.ndarray:
    """Cost of one constant rate over the days from ``start`` to each later day; inputs are running sums."""
    k, n = hits[start + 1:] - hits[start], tries[start + 1:] - tries[start]
    with np.errstate(divide="ignore", invalid="ignore"):
        fit = np.where(k > 0, k * np.log(k / n), 0.0) + np.where(k < n, (n - k) * np.log1p(-k / n), 0.0)
    return -2 * fit


def best_segments(refunds, tickets, cut: float) -> list:
    """First day of each segment, so that the segments' costs plus ``cut`` per cut are smallest.

    Among solutions less than SAME apart, fewer cuts win, then the earlier first
    differing cut.
    """
    hits, tries = (np.concatenate([[0.0], np.cumsum(np.asarray(x, float))]) for x in (refunds, tickets))
    days = len(hits) - 1
    cost = [segment_costs(hits, tries, day) for day in range(days)]
    least = np.zeros(days + 1)
    for day in reversed(range(days)):
        least[day] = (cost[day] + np.append(np.full(days - day - 1, cut), 0.0) + least[day + 1:]).min()
    # rest[c][day]: the least cost from that day on with exactly c cuts.
    rest = [np.array([c[-1] for c in cost] + [0.0])]
    while rest[-1][0] >= least[0] + SAME:
        more = np.full(days + 1, np.inf)
        for day in range(days - 1):
            more[day] = (cost[day][:-1] + cut + rest[-1][day + 1:days]).min()
        rest.append(more)
    starts, spent = [0], 0.0
    for left in reversed(rest[:-1]):
        step = spent + cost[starts[-1]][:-1] + cut
        choice = int(np.argmax(step + left[starts[-1] + 1:days] < least[0] + SAME))
        spent = step[choice]
        starts.append(starts[-1] + 1 + choice)
    return starts


def reason_rate_shifts(canon: DataFrame, codes=config.REASON_CODES, cost: float = SHIFT_COST) -> DataFrame:
    """Periods of constant refund rate per reason code, with the change against the period before.

    Tickets are summed up per day first, so that each code's search runs over one row per
    day, however many tickets there are.  A cut costs ``cost`` times the logarithm of the
    number of days.
    """
    refund = F.col("amount_norm").isNotNull()
    days = canon.where("created_date IS NOT NULL").groupBy("created_date").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.array(*[F.struct(F.lit(c).alias("reason_code"), F.count(F.when(refund & (F.col("refund_reason_code") == c), 1)).alias("refunds"))
                  for c in codes]).alias("codes"))
    per_code = days.select("created_date", "tickets", F.explode("codes").alias("c")).select("created_date", "tickets", "c.*")

    def periods(code: pd.DataFrame) -> pd.DataFrame:
        code = code.sort_values("created_date", ignore_index=True)
        starts = best_segments(code["refunds"], code["tickets"], cost * np.log(len(code)))
        ends = starts[1:] + [len(code)]
        out = pd.DataFrame({"reason_code": code["reason_code"].iloc[0], "from_day": code["created_date"].iloc[starts].to_numpy(),
                            "to_day": code["created_date"].iloc[[e - 1 for e in ends]].to_numpy(),
                            "tickets": np.add.reduceat(code["tickets"].to_numpy(), starts),
                            "refunds": np.add.reduceat(code["refunds"].to_numpy(), starts)})
        out["refund_rate"] = out["refunds"] / out["tickets"]
        out["rate_change"] = out["refund_rate"].diff()
        return out

    return per_code.groupBy("reason_code").applyInPandas(
        periods, "reason_code string, from_day date, to_day date, tickets bigint, refunds bigint, refund_rate double, rate_change double")


# --- agents with few tickets ---------------------------------------------------------------------

def beta_binomial(tickets, refunds, agents) -> tuple:
    """Likeliest mean rate of a team and how far its agents differ, as the inverse of the weight (0: not at all).

    The likelihood is a sum over j of logarithms of m + j s, 1 - m + j s and 1 + j s, with
    mean m and spread s, each times the number of agents with more than j refunds, other
    tickets and tickets.  For a given s it has one maximum in m.
    """
    tickets, refunds, agents = (np.asarray(x, np.int64) for x in (tickets, refunds, agents))

    def more_than(x):
        return np.bincount(x, agents, x.max() + 1)[::-1].cumsum()[::-1][1:]

    hit, miss, every = more_than(refunds), more_than(tickets - refunds), more_than(tickets)
    if not len(hit) or not len(miss):
        return float(len(hit) > 0), 0.0
    j, k, n = (np.arange(len(x)) for x in (hit, miss, every))

    def fit(spread):
        low, high = 0.0, 1.0
        for _ in range(50):
            m = (low + high) / 2
            if (hit / (m + j * spread)).sum() > (miss / (1 - m + k * spread)).sum():
                low = m
            else:
                high = m
        m = (low + high) / 2
        return hit @ np.log(m + j * spread) + miss @ np.log(1 - m + k * spread) - every @ np.log1p(n * spread), m

    grid = np.geomspace(1e-9, 1e9, 145)
    values = [fit(s)[0] for s in grid]
    best = int(np.argmax(values))
    same, mean = fit(0.0)
    if values[best] <= same + 1e-9 * abs(same):
        return mean, 0.0
    low, high = np.log(grid[max(0, best - 1)]), np.log(grid[min(len(grid) - 1, best + 1)])
    for _ in range(40):
        one, two = low + 0.382 * (high - low), low + 0.618 * (high - low)
        low, high = (low, two) if fit(np.exp(one))[0] > fit(np.exp(two))[0] else (one, high)
    spread = float(np.exp((low + high) / 2)) if best < len(grid) - 1 else float(grid[-1])
    return fit(spread)[1], spread


def agent_rate_shrinkage(peers: DataFrame) -> DataFrame:
    """Each agent's refund rate drawn towards the team's, the more the fewer tickets the agent attended.

    ``peers`` has the attended tickets and refunds of every agent and team.  A team's rates
    follow a beta distribution fitted to its agents; agents with equal counts are
    fitted as one row.
    """
    rows = peers.where("attended > 0").select("agent_id", "team", "attended", "refund_attended")

    def team_fit(team: pd.DataFrame) -> pd.DataFrame:
        mean, spread = beta_binomial(team["attended"], team["refund_attended"], team["agents"])
        return pd.DataFrame({"fitted_team": [team["team"].iloc[0]], "mean": [mean], "spread": [spread]})

    fits = (rows.groupBy("team", "attended", "refund_attended").agg(F.count(F.lit(1)).alias("agents"))
            .groupBy("team").applyInPandas(team_fit, "fitted_team string, mean double, spread double"))
    shrunk = (F.col("mean") + F.col("refund_attended") * F.col("spread")) / (1 + F.col("attended") * F.col("spread"))
    return (rows.join(fits, F.col("team").eqNullSafe(F.col("fitted_team")))
            .select("agent_id", "team", "attended", "refund_attended", P.ratio("refund_attended", "attended").alias("refund_rate"),
                    shrunk.alias("shrunk_rate")))


# --- customer-agent pairs ------------------------------------------------------------------------

def customer_agent_excess(canon: DataFrame, closeness: float = 0.01, slack: float = 0.1, rounds: int = 500) -> DataFrame:
    """Refunds of each customer with each agent against tickets x customer factor x agent factor.

    The factors are fitted in turns until the expected refunds add up to those of every
    customer and every agent, within ``closeness`` of them or ``slack``.  Each turn is one
    join and two sums over the pairs that have a refund on both sides; the agents' factors are
    written, so a lost executor repeats one turn at most.
    """
    pairs = written(canon.where("is_attended AND agent_id IS NOT NULL").groupBy("customer_id", "agent_id")
                    .agg(F.count(F.lit(1)).alias("tickets"), F.count("amount_norm").alias("refunds")), "customer-agent-pairs")
    customers = pairs.groupBy("customer_id").agg(F.sum("refunds").alias("customer_refunds")).where("customer_refunds > 0")
    agents = written(pairs.groupBy("agent_id").agg(F.sum("refunds").alias("agent_refunds")).where("agent_refunds > 0")
                     .withColumns({"factor": F.lit(1.0), "factor_before": F.lit(1.0)}), "agent-factors")
    linked = written(pairs.join(customers, "customer_id").join(agents.select("agent_id"), "agent_id")
                     .select("customer_id", "agent_id", "tickets", "customer_refunds"), "linked-pairs")
    for turn in range(rounds):
        sums = (linked.join(agents, "agent_id").groupBy("customer_id", "customer_refunds")
                .agg(F.sum(F.col("tickets") * F.col("factor")).alias("now"), F.sum(F.col("tickets") * F.col("factor_before")).alias("before")))
        sums = written(sums, "customer-sums")
        # With the factors of the turn before, customers are off by what the agents' factors changed since.
        miss = F.abs(F.col("now") / F.col("before") - 1) * F.col("customer_refunds")
        if turn and not sums.where(miss > F.greatest(F.lit(slack), closeness * F.col("customer_refunds"))).limit(1).count():
            break
        factor = sums.select("customer_id", (F.col("customer_refunds") / F.col("now")).alias("customer_factor"))
        reached = linked.join(factor, "customer_id").groupBy("agent_id").agg(F.sum(F.col("tickets") * F.col("customer_factor")).alias("reached"))
        agents = written(agents.join(reached, "agent_id").select(
            "agent_id", "agent_refunds", (F.col("agent_refunds") / F.col("reached")).alias("factor"), F.col("factor").alias("factor_before")), "agent-factors")
    else:
        raise RuntimeError(f"the factors did not settle within {rounds} turns")
    factors = sums.select("customer_id", (F.col("customer_refunds") / F.col("before")).alias("customer_factor"))
    zero = F.lit(0.0)
    return (pairs.join(factors, "customer_id", "left").join(agents.select("agent_id", F.col("factor").alias("agent_factor")), "agent_id", "left")
            .withColumns({"customer_factor": F.coalesce("customer_factor", zero), "agent_factor": F.coalesce("agent_factor", zero)})
            .withColumn("expected", F.col("tickets") * F.col("customer_factor") * F.col("agent_factor"))
            .select("customer_id", "agent_id", "tickets", "refunds", "customer_factor", "agent_factor", "expected",
                    (F.col("refunds") - F.col("expected")).alias("excess")))
