"""Test graph jobs on synthetic graphs and against brute-force reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import chain, combinations, pairwise

import pytest

from payloom.operators import components
from payloom.operators.ranges import find_earliest_end
from payloom.plans.network.cycles import round_trips
from payloom.plans.network.exposure import member_risk_propagation, propagate_risk
from payloom.plans.network.funding import source_of_funds
from payloom.plans.network.groups import communities, payment_communities
from payloom.plans.payments import Payments
from tests.support import (
    assert_matches_sql_spec,
    assert_rows_equal,
    at,
    query_with_shared_ctes,
    collect_dicts,
    feed,
    make_df,
    settings,
    shuffles_by_step,
    write_feeds,
)


def make_payments(spark, edges):
    reports = [{"debtor_id": payer, "creditor_id": payee} for payer, payee in edges]
    return Payments.from_reports(feed(spark, "payment_reports", reports))


@pytest.mark.parametrize("edges_in_memory", [5, 10_000])
def test_connected_components_span_long_chains_and_high_degree_links(
    spark, monkeypatch, edges_in_memory
):
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    chain_members = random.Random(0).sample(range(200), 200)
    edges = [
        (member, f"c{pair}") for pair in pairwise(chain_members) for member in pair
    ]
    edges += [(member, "shared") for member in range(300, 600)] + [
        (700, None),
        (701, "own"),
    ] * 2
    expected = [(member, 0, 200, 199) for member in chain_members]
    expected += [(member, 300, 300, 1) for member in range(300, 600)]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_memory)}
    ):
        components_df = components.group_linked_members(
            make_df(spark, edges, "member long, link string")
        )
    assert_rows_equal(components_df, [*expected, (700, 700, 1, 0), (701, 701, 1, 1)])


def test_risk_matches_twenty_personalized_pagerank_iterations(
    spark, either_size, awkward_dir
):
    flows = query_with_shared_ctes(
        awkward_dir,
        """SELECT debtor_id, creditor_id, CAST(cents AS DOUBLE), fraud_check_action
           FROM valued WHERE debtor_id <> creditor_id""",
    )
    members = {member for flow in flows for member in flow[:2]}
    suspects = {payee for _, payee, _, action in flows if action == "BLOCK"}
    outflow = Counter()
    for payer, _, amount, _ in flows:
        outflow[payer] += amount

    risk = Counter(dict.fromkeys(suspects, 1 / len(suspects)))
    for _ in range(20):
        previous_risk, risk = risk, Counter()
        for payer, payee, amount, _ in flows:
            risk[payee] += 0.85 * previous_risk[payer] * amount / outflow[payer]
        risk.update(dict.fromkeys(suspects, (1 - risk.total()) / len(suspects)))

    result = member_risk_propagation(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (member, member in suspects) for member in members
    )
    assert [row.risk for row in result] == pytest.approx(
        [risk[row.member_id] for row in result]
    )


def test_risk_is_zero_without_suspects(spark):
    risks = propagate_risk(make_payments(spark, [("a", "b")]))
    assert_rows_equal(risks, [("a", False, 0.0), ("b", False, 0.0)])


def test_synthetic_communities_are_detected_despite_hub_and_noise(spark, either_size):
    rng = random.Random(0)
    groups = [
        [f"r{group_id:02d}m{i}" for i in range(rng.randint(5, 10))]
        for group_id in range(30)
    ]
    all_members = [member for group in groups for member in group]
    internal_edges = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.7
    ]
    noise_edges = [("payroll", member) for member in all_members] + [
        rng.sample(all_members, 2) for _ in groups
    ]
    result = collect_dicts(
        communities(make_payments(spark, internal_edges * 3 + noise_edges))
    )

    members_by_community = defaultdict(set)
    for row in result:
        members_by_community[row["community_id"]].add(row["member_id"])
    assert (
        sorted(
            sorted(members - {"payroll"}) for members in members_by_community.values()
        )
        == groups
    )
    for row in result:
        members = members_by_community[row["community_id"]]
        assert (row["community_id"], row["community_size"]) == (
            min(members),
            len(members),
        )
        assert row["internal_share"] > 0.7 or "payroll" in members


def test_community_detection_shuffles_individual_edges_once_per_iteration(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "payloom.operators.communities.NEIGHBOURS_PER_ROW", 2, raising=False
    )
    edges = [*combinations("abcdef", 2), *combinations("uvwxyz", 2)]
    with shuffles_by_step() as steps:
        result_df = communities(make_payments(spark, edges)).select(
            "member_id", "community_id"
        )
    assert_rows_equal(
        result_df,
        [(member, clique[0]) for clique in ("abcdef", "uvwxyz") for member in clique],
    )
    assert {step["weight"] for step in steps if "is_own" in step} == {1}


def test_community_detection_does_not_split_isolated_groups_or_cycles(spark):
    rng, edges, groups = random.Random(0), [], []
    for group_id, size in enumerate((2_000, 200, 200, 200, 30, 30, 12, 12)):
        groups.append(
            members := [f"g{group_id}m{member:04d}" for member in range(size)]
        )
        if size <= 30:
            edges += pairwise([*members, members[0]])
        else:
            edges += [
                (payer, payee) for payer in members for payee in rng.sample(members, 4)
            ]
    members_by_community = defaultdict(list)
    for row in communities(make_payments(spark, edges)).orderBy("member_id").collect():
        members_by_community[row.community_id].append(row.member_id)
    assert list(members_by_community.values()) == groups


def test_each_member_gets_one_community_with_correct_internal_share(spark, awkward_dir):
    result = payment_communities(spark, awkward_dir).collect()
    edges = query_with_shared_ctes(
        awkward_dir,
        "SELECT debtor_id, creditor_id FROM valued WHERE debtor_id <> creditor_id",
    )
    assert sorted(row.member_id for row in result) == sorted({*chain(*edges)})

    membership = {row.member_id: row.community_id for row in result}
    total_degree = Counter(membership[member] for member in chain(*edges))
    internal_counts = Counter(
        membership[payer]
        for payer, payee in edges
        if membership[payer] == membership[payee]
    )
    for _, community, _, share in result:
        assert share == pytest.approx(
            2 * internal_counts[community] / total_degree[community]
        )


@pytest.mark.parametrize("members", [5, 25])
def test_round_trips_in_dense_graph_match_exhaustive_search(spark, tmp_path, members):
    rng = random.Random(members)
    reports = [
        {
            "debtor_id": f"m{int(members ** rng.random())}",
            "creditor_id": f"m{int(members ** rng.random())}",
            "amount": rng.choice((1000.0, 1000.0, 1000.0, 900.0, 899.99, 810.0, 729.0)),
            "acceptance_date_time": at(hours=6 * rng.randrange(20)),
        }
        for _ in range(members * 30)
    ]
    folder = write_feeds(tmp_path, payment_reports=reports)
    trips = round_trips(spark, folder)
    assert_matches_sql_spec(trips, "round_trips", folder)
    assert {row.legs for row in trips.collect()} >= ({2, 3, 4} if members > 5 else {2})


def test_range_lookup_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    candidates = [(rng.choice("aab"), *rng.choices(range(40), k=3)) for _ in range(150)]
    probes = [
        (probe_id, rng.choice("abc"), *rng.choices(range(40), k=3))
        for probe_id in range(400)
    ]
    result_df = find_earliest_end(
        make_df(
            spark, probes, "id long, key string, least long, most long, after long"
        ),
        make_df(spark, candidates, "key string, amount long, at long, end long"),
        ["key"],
    )
    matching_ends = {
        probe_id: [
            end
            for candidate_key, amount, start, end in candidates
            if candidate_key == key and low <= amount <= high and start > after
        ]
        for probe_id, key, low, high, after in probes
    }
    assert_rows_equal(
        result_df.groupBy("id").min("end"),
        [(probe_id, min(ends)) for probe_id, ends in matching_ends.items() if ends],
    )


def make_payment(payer, payee, amount, **time_offset):
    parties = {"debtor_id": payer, "creditor_id": payee}
    return parties | {"amount": amount, "acceptance_date_time": at(**time_offset)}


@pytest.mark.parametrize("step", [0, 0.01], ids=["equal", "varied"])
def test_round_trips_avoid_join_explosion_for_high_volume_member_pair(
    spark, tmp_path, step
):
    reports = [
        make_payment(payer, payee, 5_000 - i * step, seconds=2 * i + delay)
        for i in range(32_000)
        for delay, (payer, payee) in enumerate(("ab", "ba"))
    ]
    trips = round_trips(spark, write_feeds(tmp_path, payment_reports=reports))
    expected = [
        (f"p{i}", "ba"[i % 2], 2, at(seconds=i)) for i in range(1, len(reports))
    ]
    assert_rows_equal(trips, expected)


def test_round_trips_avoid_join_explosion_between_two_hubs(spark, tmp_path):
    count = 10_000
    reports = [make_payment("big", "small", 2_000.0, seconds=i) for i in range(count)]
    reports += [
        make_payment("small", f"m{i}", 1_900.0, hours=4, seconds=i)
        for i in range(count)
    ]
    reports += [
        make_payment(f"m{i}", "big", 1_800.0, hours=8, seconds=i) for i in range(count)
    ]
    reports += [make_payment("m0", "big", 1_000.0)]
    trips = round_trips(spark, write_feeds(tmp_path, payment_reports=reports))
    assert_rows_equal(
        trips, [(f"p{i + 1}", "big", 3, at(hours=8)) for i in range(count)]
    )


def test_source_of_funds_matches_fifo_allocation(spark, either_size, awkward_dir):
    movements = query_with_shared_ctes(
        awkward_dir,
        """SELECT * FROM (
               SELECT accepted_us, false, src_txn_id, debtor_account, cents
               FROM valued WHERE proper_debtor
               UNION ALL
               SELECT accepted_us, true, src_txn_id, creditor_account, cents
               FROM valued WHERE proper_creditor
           ) WHERE accepted_us IS NOT NULL""",
    )
    queues, expected = defaultdict(deque), []
    for accepted_us, is_receipt, txn_id, account, amount in sorted(movements):
        queue = queues[account]
        if is_receipt:
            queue.append((txn_id, amount, accepted_us))
            continue
        while amount and queue:
            receipt_id, remaining, receipt_us = queue.popleft()
            allocated = min(amount, remaining)
            expected.append(
                (
                    txn_id,
                    account,
                    receipt_id,
                    allocated,
                    (accepted_us - receipt_us) // 1_000_000,
                )
            )
            amount -= allocated
            if remaining > allocated:
                queue.appendleft((receipt_id, remaining - allocated, receipt_us))
        if amount:
            expected.append((txn_id, account, None, amount, None))
    assert_rows_equal(source_of_funds(spark, awkward_dir), expected)


def test_round_trip_is_detected_when_members_have_equal_degree(spark, tmp_path):
    reports = [
        {
            "debtor_id": payer,
            "creditor_id": payee,
            "amount": 1000.0,
            "acceptance_date_time": at(days=day),
        }
        for day, (payer, payee) in enumerate(pairwise("abcda"))
    ]
    trips = round_trips(spark, write_feeds(tmp_path, payment_reports=reports))
    assert_rows_equal(trips, [("p1", "a", 4, at(days=3))])
