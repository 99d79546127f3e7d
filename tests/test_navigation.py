"""Test the graph, Markov chain and journey jobs against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickloom.analyses.attribution import (
    markov_section_attribution,
    compute_markov_attribution,
)
from clickloom.analyses.journeys import find_top_journeys
from clickloom.analyses.navigation import (
    click_depth,
    compute_click_depths,
    page_importance,
)
from clickloom.operators.graphs import connected_components
from clickloom.operators.timeline import sliced
from clickloom.sources.inputs import read_events
from tests.compare import (
    assert_matches_reference_sql,
    to_multiset,
    collect_rows,
    run_reference_sql,
)
from tests.rows import SITE_URL, event, make_flat_events


def count_transitions(session_paths):
    return Counter(
        (src, dst)
        for (paths,) in session_paths
        for src, dst in pairwise(paths)
        if src != dst
    )


def get_distinct_paths(session_paths):
    return {path for (paths,) in session_paths for path in paths}


def make_visit_events(paths, user="u"):
    return [
        event(user=user, at=i, page_location=SITE_URL + path)
        for i, path in enumerate(paths)
    ]


def test_page_importance_matches_exact_pagerank(spark, data_dir):
    session_paths = run_reference_sql(data_dir, "session_paths")
    path_index = {path: i for i, path in enumerate(get_distinct_paths(session_paths))}
    num_pages = len(path_index)
    counts = np.zeros((num_pages, num_pages))
    for (src, dst), count in count_transitions(session_paths).items():
        counts[path_index[src], path_index[dst]] = count
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / num_pages
    )
    pagerank = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_matrix.T,
        np.full(num_pages, 0.15 / num_pages),
    )

    pages = page_importance(spark, data_dir).collect()
    assert sorted(page.page_path for page in pages) == sorted(path_index)
    assert sum(page.score for page in pages) == pytest.approx(1)
    for path, in_degree, score in pages:
        assert in_degree == counts[:, path_index[path]].sum()
        assert score == pytest.approx(pagerank[path_index[path]], rel=1e-3)


def test_click_depth_matches_breadth_first_search(spark, data_dir):
    session_paths = run_reference_sql(data_dir, "session_web_paths")
    edges = sorted(count_transitions(session_paths), reverse=True)
    visited = frontier = {"/": (0, None)}
    while frontier:
        frontier = {
            dst: (visited[src][0] + 1, src)
            for src, dst in edges
            if src in frontier and dst not in visited
        }
        visited = visited | frontier
    expected = [
        (path, *visited.get(path, (None, None)))
        for path in get_distinct_paths(session_paths)
    ]
    assert collect_rows(click_depth(spark, data_dir)) == to_multiset(expected)


def test_click_depth_is_unbounded_and_null_for_unreachable_pages(spark):
    chain = ["/", *(f"/guide/{n}" for n in range(1, 22))]
    events = make_flat_events(
        spark, make_visit_events(chain) + make_visit_events(["/island", "/"], user="v")
    )
    expected = zip(chain, range(len(chain)), [None, *chain])
    assert collect_rows(compute_click_depths(events)) == to_multiset(
        [*expected, ("/island", None, None)]
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((1_000, leaf) for leaf in range(1_001, 3_000)),
        (-1, -2),
        (-3, -3),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "source int, target int")
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    expected = [{-3}, {-1, -2}, set(range(400)), set(range(1_000, 3_000))]
    assert sorted(components.values(), key=len) == expected


def test_removal_effect_is_share_of_conversions_lost_without_section(spark, data_dir):
    transitions = defaultdict(Counter)
    for sections, converted in run_reference_sql(data_dir, "sections_until_purchase"):
        for src, dst in pairwise(["Start", *sections, "Won" if converted else "Lost"]):
            transitions[src][dst] += 1

    def compute_conversion_probs(removed_section=None):
        probs = Counter()
        for _ in range(3_000):
            probs = Counter(
                {
                    src: sum(count * probs[dst] for dst, count in dst_counts.items())
                    / dst_counts.total()
                    for src, dst_counts in transitions.items()
                    if src != removed_section
                },
                Won=1,
            )
        return probs

    baseline_probs = compute_conversion_probs()
    removal_effects = {
        section: 1
        - compute_conversion_probs(section)["Start"] / baseline_probs["Start"]
        for section in transitions.keys() - {"Start"}
    }
    actual = {
        section: metrics
        for section, *metrics in markov_section_attribution(spark, data_dir).collect()
    }
    assert actual == {
        section: pytest.approx(
            [baseline_probs[section], effect, effect / sum(removal_effects.values())]
        )
        for section, effect in removal_effects.items()
    }


def test_attribution_share_is_null_when_no_section_converts(spark):
    non_converting_rows = make_visit_events(["/cart/", "/search/", "/cart/"])
    assert collect_rows(
        compute_markov_attribution(make_flat_events(spark, non_converting_rows))
    ) == to_multiset([("cart", 0.0, None, None), ("search", 0.0, None, None)])
    rows_with_direct_purchase = [*non_converting_rows, event("purchase", user="v")]
    assert collect_rows(
        compute_markov_attribution(make_flat_events(spark, rows_with_direct_purchase))
    ) == to_multiset([("cart", 0.0, 0.0, None), ("search", 0.0, 0.0, None)])


def test_top_journeys_match_reference_sql_with_low_long_journey_threshold(
    spark, data_dir
):
    journeys = find_top_journeys(read_events(spark, data_dir), long_journey=2)
    assert_matches_reference_sql(journeys, "top_session_journeys", data_dir)


def test_frequent_long_journey_outranks_short_journeys(spark):
    paths = {
        "a": ["/cart/"],
        "b": ["/search/", "/cart/"] * 2,
        "c": ["/cart/", "/search/"] * 3,
    }
    rows = [
        row
        for i, journey_id in enumerate("aabbbc")
        for row in make_visit_events(paths[journey_id], user=str(i))
    ]
    journeys = find_top_journeys(make_flat_events(spark, rows), limit=1, long_journey=2)
    assert collect_rows(journeys) == to_multiset([(1, "search>cart>search>cart", 3, 0)])


def test_long_journey_outside_top_n_is_not_materialized(spark, monkeypatch):
    materialized_users = []

    def sliced_spy(steps, keys):
        materialized_users.extend(
            row[0] for row in steps.select(*keys).distinct().collect()
        )
        return sliced(steps, keys)

    monkeypatch.setattr("clickloom.analyses.journeys.sliced", sliced_spy)
    paths = {
        "a": ["/cart/"],
        "b": ["/cart/", "/search/"] * 2,
        "c": ["/search/", "/cart/"] * 50,
    }
    rows = [
        row
        for user, user_paths in paths.items()
        for row in make_visit_events(user_paths, user=user)
    ]
    journeys = find_top_journeys(make_flat_events(spark, rows), limit=2, long_journey=2)
    assert collect_rows(journeys) == to_multiset(
        [(1, "cart", 1, 0), (2, "cart>search>cart>search", 1, 0)]
    )
    assert materialized_users == ["b"]
