"""Detect round trips: cycles of two to four payments that return money to the original payer.

Enumerating all paths would cross join a high-degree member's incoming and outgoing payments, so
each cycle is built outward from its lowest-degree member (after Chiba and Nishizeki, 1985). The
payment between its two highest-degree members is never joined pairwise: a range lookup on amount
and time finds the one that closes the cycle earliest. Two half-cycles are joined only when those
two members are not adjacent.

A *chain* is a path of consecutive legs in a cycle, from ``first`` to ``last``. A chain *wraps* if
it crosses from the cycle's end to its start, in which case it records the ``opening`` leg and the
``closed`` time. A leg holds its ``amount`` in cents and its timestamp ``at`` in microseconds. Every
chain join has a time bucket (``period``) in its key, and joins against individual payments also
have an amount bucket (``band``).
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import to_micros
from payloom.operators.joins import many_to_many_join, salted_join
from payloom.operators.ranges import find_earliest_end
from payloom.operators.skew import find_hot_keys
from payloom.plans.payments import ACCEPTED_AT_COLUMN, Payments
from payloom.sources.scratch import materialize

_MAX_LEGS = 4

# Amount buckets are logarithmic, each about 13% wide.
_BANDS_PER_LOG_UNIT = 8

_BUCKET_KEYS = ("payer", "payee", "period", "band")


@dataclass(frozen=True)
class RoundTripRule:
    """Criteria for a round trip, which opens with at least ``min_amount`` and ends within ``span``.

    Each subsequent payment must be later than the previous one and carry between ``min_share`` and
    100% of its amount. Leg arguments are names of struct columns that each hold one payment.
    """

    min_amount: int = 1_000
    min_share: Decimal = Decimal("0.9")
    span: timedelta = timedelta(hours=72)

    def least_after(self, leg: str, steps: int = 1) -> Column:
        """Return the minimum amount allowed ``steps`` payments after ``leg``."""
        return F.ceil(F.col(f"{leg}.amount") * self.min_share**steps).cast("long")

    def most_before(self, leg: str, steps: int = 1) -> Column:
        """Return the maximum amount allowed ``steps`` payments before ``leg``."""
        return F.expr(f"{leg}.amount div {self.min_share**steps}")

    def follows(self, leg: str, prev_leg: str, steps: int = 1) -> Column:
        """Check whether ``leg`` can follow ``prev_leg`` within ``steps`` payments."""
        within_span = F.expr(f"{leg}.at - {prev_leg}.at").between(
            1, to_micros(self.span)
        )
        bounds = self.least_after(prev_leg, steps), F.col(f"{prev_leg}.amount")
        return within_span & F.col(f"{leg}.amount").between(*bounds)

    def opens(self, leg: str) -> Column:
        """Check whether ``leg`` meets the minimum amount to open a round trip."""
        return F.col(f"{leg}.amount") >= 100 * self.min_amount

    def closes(self, last_leg: str, first_leg: str) -> Column:
        """Check whether a round trip can start with ``first_leg`` and end with ``last_leg``."""
        return self.opens(first_leg) & self.follows(
            last_leg, first_leg, steps=_MAX_LEGS - 1
        )

    def period(self, ts: str) -> Column:
        """Return the index of the ``span``-wide time bucket that contains ``ts``."""
        return F.expr(
            f"({ts} - pmod({ts}, {to_micros(self.span)})) div {to_micros(self.span)}"
        )


DEFAULT_RULE = RoundTripRule()


def _amount_band(amount: Column | str) -> Column:
    return F.floor(_BANDS_PER_LOG_UNIT * F.log(amount))


def _explode_range(start: Column, stop: Column) -> Column:
    return F.explode(F.sequence(start, stop))


def _with_bucket_keys(chains: DataFrame, rule: RoundTripRule) -> DataFrame:
    """Add the join keys: each chain's endpoints and its first leg's time and amount buckets."""
    endpoints = F.col("first.payer"), F.col("last.payee")
    key_exprs = (*endpoints, rule.period("first.at"), _amount_band("first.amount"))
    return chains.withColumns(dict(zip(_BUCKET_KEYS, key_exprs)))


def _build_single_leg_chains(payments: Payments, rule: RoundTripRule) -> DataFrame:
    """Build a single-leg chain for each payment that could be part of a round trip.

    A payment qualifies if it is large enough and both members send and receive such payments.
    Members are encoded as (payment count, id) structs so that they compare by degree.
    """
    legs = materialize(
        payments.between_members(ACCEPTED_AT_COLUMN).filter(
            F.col("amount") >= rule.min_amount * rule.min_share ** (_MAX_LEGS - 1)
        )
    )
    members = (
        legs.unpivot([], ["debtor_id", "creditor_id"], "side", "id")
        .groupBy("id")
        .agg(
            F.count("*").alias("load"),
            F.count_if(F.col("side") == "debtor_id").alias("sent"),
        )
        .filter("sent > 0 AND sent < load")
        .select("id", F.struct("load", "id"))
    )
    ranked = legs
    for id_col, role in (("debtor_id", "payer"), ("creditor_id", "payee")):
        hot_keys = find_hot_keys(legs, id_col)
        ranked = salted_join(
            ranked, members.toDF(id_col, role), [id_col], hot_left=hot_keys
        )
    fields_sql = (
        f"bigint(100 * amount) AS amount, unix_micros({ACCEPTED_AT_COLUMN}) AS at"
    )
    leg_structs = materialize(
        ranked.selectExpr(f"struct(src_txn_id, payer, payee, {fields_sql}) AS leg")
    )
    return leg_structs.selectExpr(
        "leg AS first",
        "leg AS last",
        "leg AS opening",
        "bigint(NULL) AS closed",
        "1 AS legs",
    )


def _extend_chains(
    chains: DataFrame, legs: DataFrame, rule: RoundTripRule, onward: bool
) -> DataFrame:
    """Extend chains by one leg from their lower-degree endpoint to a new, higher-degree member.

    The endpoint is joined to its distinct neighbors first, and only then to individual payments.
    """
    end_leg, join_col, neighbor_col = (
        ("last", "payer", "payee") if onward else ("first", "payee", "payer")
    )
    endpoint, other_endpoint = (
        ("last.payee", "first.payer") if onward else ("first.payer", "last.payee")
    )
    candidate_legs = (
        _with_bucket_keys(legs, rule)
        .filter(f"{neighbor_col} > {join_col}")
        .selectExpr(*_BUCKET_KEYS, "first AS leg")
    )
    period = rule.period(f"{end_leg}.at")
    steps = _MAX_LEGS - 1
    extendable = chains.filter(f"{endpoint} < {other_endpoint}").select(
        "*",
        F.col(endpoint).alias(join_col),
        _explode_range(period - 1, period + 1).alias("period"),
    )
    neighbors = candidate_legs.select(join_col, neighbor_col, "period").distinct()
    bands = _explode_range(
        _amount_band(rule.least_after(end_leg, steps)),
        _amount_band(rule.most_before(end_leg, steps)),
    )
    candidate_paths = materialize(
        salted_join(
            extendable,
            neighbors,
            [join_col, "period"],
            hot_left=find_hot_keys(extendable, join_col, "period"),
        ).filter(f"{neighbor_col} <> {other_endpoint}")
    ).withColumn("band", bands)

    prev_leg, next_leg = ("last", "leg") if onward else ("leg", "first")
    wraps = F.isnull("closed") & rule.closes(prev_leg, next_leg)
    first_leg, last_leg = ("first", "leg") if onward else ("leg", "last")
    opening = F.when(wraps, F.col(next_leg)).when(F.isnull("closed"), F.col(first_leg))
    return materialize(
        many_to_many_join(
            candidate_paths, candidate_legs, _BUCKET_KEYS, left_id=end_leg
        )
        .filter(rule.follows(next_leg, prev_leg) | wraps)
        .select(
            F.col(first_leg).alias("first"),
            F.col(last_leg).alias("last"),
            opening.otherwise(F.col("opening")).alias("opening"),
            F.when(wraps, F.col(f"{prev_leg}.at"))
            .otherwise(F.col("closed"))
            .alias("closed"),
            (F.col("legs") + 1).alias("legs"),
        )
    )


def _close_with_one_leg(chains: DataFrame, rule: RoundTripRule) -> DataFrame:
    """Find the cycles formed by a chain and a single payment between its endpoints."""
    # Case 1: the chain contains the opening leg, so look up the earliest leg that completes it.
    is_unwrapped = F.isnull("closed")
    min_amount = rule.least_after("last")
    max_amount = F.col("last.amount")
    leg_probes = chains.withColumns(
        {
            "wanted": F.lit(1),
            "least": F.when(is_unwrapped, min_amount).otherwise(
                F.greatest(min_amount, "first.amount")
            ),
            "most": F.when(is_unwrapped, max_amount).otherwise(
                F.least(max_amount, rule.most_before("first"))
            ),
        }
    )
    # Case 2: the single leg is the opening leg, so look up the chain that ends earliest.
    chain_probes = leg_probes.filter("legs = 1").withColumn(
        "wanted", _explode_range(F.lit(2), F.lit(_MAX_LEGS - 1))
    )
    period = rule.period("after")
    probes = (
        leg_probes.union(chain_probes)
        .filter(rule.opens("opening") & F.expr("least <= most"))
        .selectExpr(
            "last.payee AS payer",
            "first.payer AS payee",
            "last.at AS after",
            "first.at AS next_at",
            "legs + wanted AS legs",
            "* EXCEPT (first, last, legs)",
        )
        .withColumn("period", _explode_range(period, period + 1))
        .withColumn("band", _explode_range(_amount_band("least"), _amount_band("most")))
    )
    candidates = _with_bucket_keys(chains.filter(is_unwrapped), rule).selectExpr(
        *_BUCKET_KEYS, "legs AS wanted", "first.amount", "first.at", "last.at AS end"
    )
    join_keys = [*_BUCKET_KEYS, "wanted"]
    candidate_keys = candidates.select(*join_keys).distinct()
    matched_probes = salted_join(
        probes,
        candidate_keys,
        join_keys,
        "semi",
        hot_left=find_hot_keys(probes, *join_keys),
    )
    return (
        find_earliest_end(materialize(matched_probes), candidates, join_keys)
        .filter("closed IS NULL OR end < next_at")
        .selectExpr("opening", "legs", "coalesce(closed, end) AS closed")
    )


def _close_with_two_legs(two_leg_chains: DataFrame, rule: RoundTripRule) -> DataFrame:
    """Find the four-leg cycles whose two highest-degree members are not adjacent."""
    period = rule.period("last.at")
    outbound = (
        two_leg_chains.filter(rule.opens("opening"))
        .selectExpr("*", "last.payee AS payer", "first.payer AS payee")
        .withColumn("period", _explode_range(period, period + 1))
        .withColumn(
            "band",
            _explode_range(
                _amount_band(rule.least_after("last")), _amount_band("last.amount")
            ),
        )
    )
    inbound = _with_bucket_keys(two_leg_chains.filter("closed IS NULL"), rule)
    inbound = inbound.selectExpr(*_BUCKET_KEYS, "first AS third", "last AS fourth")
    return (
        many_to_many_join(outbound, inbound, _BUCKET_KEYS, left_id="first")
        .filter(F.expr("first.payee <> third.payee") & rule.follows("third", "last"))
        .filter(F.isnull("closed") | rule.follows("first", "fourth"))
        .selectExpr(
            "opening", f"{_MAX_LEGS} AS legs", "coalesce(closed, fourth.at) AS closed"
        )
    )


def find_round_trips(
    payments: Payments, rule: RoundTripRule = DEFAULT_RULE
) -> DataFrame:
    """Return each payment that opens a simple cycle, with its fewest legs and earliest close."""
    legs = _build_single_leg_chains(payments, rule)
    two_leg_chains = _extend_chains(legs, legs, rule, onward=True)
    chains = legs.union(two_leg_chains)
    for onward in (True, False):
        chains = chains.union(_extend_chains(two_leg_chains, legs, rule, onward))
    return (
        _close_with_one_leg(chains, rule)
        .union(_close_with_two_legs(two_leg_chains, rule))
        .filter(F.col("closed") - F.col("opening.at") <= to_micros(rule.span))
        .groupBy("opening.src_txn_id", F.col("opening.payer.id").alias("debtor_id"))
        .agg(
            F.min("legs").alias("legs"),
            F.timestamp_micros(F.min("closed")).alias("closed_at"),
        )
    )


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments of 1,000 or more that return to the payer almost in full within three days."""
    return find_round_trips(Payments.from_folder(spark, data_dir))
