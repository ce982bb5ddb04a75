import itertools
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samplewatch.llm import mixing, queries
from samplewatch.llm.flow import STEPS_PER_EPOCH, min_cost_flow
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    table,
)

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("a", "b", "c"), ("c",)]


def compute_flow_cost(size, used_tokens):
    """Return the total cost, where each token costs the 1-based index of the first arc with spare capacity."""
    return sum(
        -(-token * STEPS_PER_EPOCH // size) for token in range(1, used_tokens + 1)
    )


def is_flow_feasible(usage, quotas):
    """Check Hall's condition: no subset of patterns supplies more than the combined quota of its sources."""
    subsets = (
        subset
        for count in range(len(usage))
        for subset in itertools.combinations(usage, count + 1)
    )
    return all(
        sum(map(usage.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
        for subset in subsets
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 4), max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 8))),
)
def test_min_cost_flow_finds_max_flow_at_min_cost(sizes, quotas):
    def score_usage(usage):
        return sum(usage.values()), -sum(
            compute_flow_cost(sizes[pattern], used) for pattern, used in usage.items()
        )

    flow = min_cost_flow(sizes, quotas, max_epochs=2)
    candidates = (
        dict(zip(sizes, usage))
        for usage in itertools.product(
            *(range(2 * size + 1) for size in sizes.values())
        )
    )
    best_score = max(
        score_usage(usage) for usage in candidates if is_flow_feasible(usage, quotas)
    )
    assert (
        score_usage(
            {pattern: sum(allocation.values()) for pattern, allocation in flow.items()}
        )
        == best_score
    )
    assert sum(map(Counter, flow.values()), Counter()) <= Counter(quotas)


def test_capped_targets_redistributes_excess_budget():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 0, "e": 7}
    targets = mixing.capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, budget=160)
    assert targets == {"a": 20, "b": 80, "c": 60, "d": 0, "e": 0}


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    tags = [["web"], ["books", "web"], ["books"], ["web", "books", "web"], None]
    rows = [(n, prose(n, 10), tags[n % 5]) for n in range(500)]
    docs = table(spark, rows, "doc_id long, text string, tags array<string>")

    def collect_draws(docs, seed):
        plan = mixing.plan_mix(
            mixing.build_inventory(docs, F.col("tags"), seed=seed),
            {"web": 600, "books": 4500},
        )
        return to_sorted_tuples(
            mixing.mix(docs, plan).select("doc_id", "drawn_for", "epoch")
        )

    draws = collect_draws(docs, seed=0)
    counts_by_pattern = Counter(
        (frozenset(tags[doc_id % 5]), source) for doc_id, source, _ in draws
    )
    assert counts_by_pattern == {
        (frozenset(["web"]), "web"): 60,
        (frozenset(["books"]), "books"): 150,
        (frozenset(["web", "books"]), "books"): 300,
    }
    assert len({(doc_id, epoch) for doc_id, _, epoch in draws}) == len(draws)
    assert (
        draws
        == collect_draws(docs.repartition(5), seed=0)
        != collect_draws(docs, seed=1)
    )


def test_source_report_shows_shortfall_for_competing_sources(spark):
    docs = table(spark, [(n, "one two") for n in range(10)], "doc_id long, text string")
    plan = mixing.plan_mix(
        mixing.build_inventory(docs, F.lit(["a", "b"])), {"a": 26, "b": 30}
    )
    assert to_sorted_tuples(mixing.source_report(plan)) == [
        ("a", 20, 26, 26),
        ("b", 20, 30, 14),
    ]
    assert Counter(row.drawn_for for row in mixing.mix(docs, plan).collect()) == {
        "a": 13,
        "b": 7,
    }


def test_build_inventory_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="combinations"):
        mixing.build_inventory(
            make_edge_case_documents(spark), F.array("source"), max_patterns=2
        )


def test_edge_case_rows(spark):
    plan = queries.plan_standard_mix(make_edge_case_documents(spark))
    rows = mixing.document_allocations(plan).collect()
    expected_sizes = [
        (row[0], len((row[1] or "").encode().split())) for row in make_edge_case_rows()
    ]
    assert list(plan.targets) == ["a", "b", None]
    assert to_sorted_tuples((row.doc_id, row.size) for row in rows) == to_sorted_tuples(
        expected_sizes
    )
    assert all(row.taken == 2 * row.size for row in rows if row.sources != ["b"])
    assert len({row.taken for row in rows if row.doc_id == 7}) == 1


def test_empty_input(spark):
    assert not mixing.document_allocations(
        queries.plan_standard_mix(table(spark, [], DOCUMENTS_SCHEMA))
    ).collect()


def test_report_meets_every_target_within_half_a_document(spark, data_dir):
    texts = dict(read_input_rows(spark, data_dir, "documents", "doc_id", "text"))
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == len(
            texts.pop(row.doc_id).encode().split()
        ) and row.taken in (0, row.size, 2 * row.size)
        by_source[row.source, row.source_size, row.target].append(row)
    assert not texts

    rates = []
    for weight, ((_, size, target), rows) in zip(
        itertools.cycle([5, 2, 1]), sorted(by_source.items())
    ):
        assert size == sum(row.size for row in rows) and target <= 2 * size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        rates += [target / weight] * (target < 2 * size)
    assert rates == pytest.approx(rates[:1] * len(rates))
    assert sum(target for _, _, target in by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in by_source)
    )
