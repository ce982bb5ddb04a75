import random
from itertools import combinations, pairwise, product

import pytest

from samplewatch.operators import renames
from samplewatch.operators.components import connected_components
from samplewatch.operators.renames import renamed_site_groups
from tests.builders import make_df, collect_sorted_rows, sample, make_samples_df


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_site_groups(spark, readings):
    """Run `renamed_site_groups` on samples built from a mapping of site name to reading IDs."""
    rows = [
        sample(reading_id, 1.0, site)
        for site, reading_ids in readings.items()
        for reading_id in reading_ids
    ]
    return collect_sorted_rows(
        renamed_site_groups(make_samples_df(spark, rows)),
        "site_name",
        "group_name",
        "group_size",
    )


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(8)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *(rng.sample(range(200, 400), 2) for _ in range(110)),
    ]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for node, group in find_connected_components(edges).items()
    )


@pytest.mark.parametrize("few", [0, 4, 12])
def test_site_groups_match_all_pairs_comparison(spark, monkeypatch, few):
    monkeypatch.setattr(renames, "FEW_HOLDERS", few)
    rng = random.Random(6)
    readings = {
        f"site {n}": set(rng.sample(range(40), rng.choice((2, 3, 4, 5, 6))))
        for n in range(120)
    }
    edges = [
        (src, dst)
        for src, dst in combinations(readings, 2)
        if len(readings[src] & readings[dst]) >= 3
    ]
    expected = sorted(
        (site, min(group), len(group))
        for site, group in find_connected_components(edges).items()
    )
    assert len({row[1] for row in expected}) > 3
    assert compute_site_groups(spark, readings) == expected


def test_readings_shared_by_thousands_of_sites(spark):
    duplicate_sites = {f"copy {n:05}": {0, 1, 2} for n in range(5000)}
    partial_matches = {f"stranger {n}": {0, 1, 10 + n} for n in range(5000)}
    assert compute_site_groups(
        spark, duplicate_sites | partial_matches | {"twin": {0, 1, 10}}
    ) == [
        *((site, "copy 00000", 5000) for site in duplicate_sites),
        ("stranger 0", "stranger 0", 2),
        ("twin", "stranger 0", 2),
    ]


def test_zero_values_and_cross_county_matches_do_not_link_sites(spark):
    zero_rows = [
        sample(day_offset, 0.0, site) for day_offset in range(3) for site in "ab"
    ]
    cross_county_rows = [
        sample(day_offset, 5.0, site, county=site)
        for day_offset in range(3)
        for site in "cd"
    ]
    assert renamed_site_groups(
        make_samples_df(spark, zero_rows + cross_county_rows)
    ).isEmpty()


def test_candidate_count_grows_at_most_linearly_with_site_count(spark, monkeypatch):
    counts, confirm = [], renames._confirmed

    def count_and_confirm(candidates_df, *args):
        counts.append(candidates_df.count())
        return confirm(candidates_df, *args)

    def count_candidates(num_sites):
        # Distinct parabolas intersect at most twice, so every reading is shared by many sites but no two sites are linked.
        coefficients = random.Random(1).sample(
            list(product(range(13), repeat=3)), num_sites
        )
        readings = {
            f"{a} {b} {c}": {13 * x + (a * x * x + b * x + c) % 13 for x in range(13)}
            for a, b, c in coefficients
        }
        counts.clear()
        assert not compute_site_groups(spark, readings)
        return sum(counts)

    monkeypatch.setattr(renames, "_confirmed", count_and_confirm)
    assert count_candidates(1600) <= 4 * count_candidates(400)
