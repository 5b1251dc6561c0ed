"""Tests for fuzzy matching, checked against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from fieldtally.functions.text import WHITESPACE
from fieldtally.operators.components import component_roots
from fieldtally.operators.spelling import cluster_team_names
from fieldtally.queries.follow_up import team_name_clusters, unknown_code_suggestions
from fieldtally.schemas import REGISTRY, SUBMISSION_ROWS
from fieldtally.sources.tables import table_path
from tests.builders import (
    append_input_file,
    make_file_rows,
    make_df,
    make_indicator_rows,
)
from tests.comparing import assert_same_rows

TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def count_column_values(data_dir: str, table: str, column: str) -> Counter:
    return Counter(
        pq.read_table(table_path(data_dir, table))[column].drop_null().to_pylist()
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write short random strings from a small alphabet, so ties, transitive matches and empty normalized values are common."""
    rng = random.Random(2)

    def random_text() -> str:
        return "".join(rng.choices("aAbcdéÉ🌱 _-\xa0", k=rng.randrange(8)))

    input_dir = tmp_path_factory.mktemp("crowded")
    rows = [
        {"team": random_text(), "indicator_code": random_text()} for _ in range(250)
    ]
    rows += [
        {"team": text, "indicator_code": text} for text in (None, "x" * 300, "x" * 301)
    ]
    append_input_file(
        input_dir, "submission_rows", make_file_rows(*rows), SUBMISSION_ROWS
    )
    append_input_file(
        input_dir,
        "indicator_registry",
        make_indicator_rows({random_text(): 1.0 for _ in range(25)}),
        REGISTRY,
    )
    return str(input_dir)


@pytest.mark.parametrize("tables", ["data_dir", "crowded_dir"])
def test_code_suggestions_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    known_codes = count_column_values(input_dir, "indicator_registry", "indicator_code")
    expected = []
    for code, row_count in count_column_values(
        input_dir, "submission_rows", "indicator_code"
    ).items():
        if code not in known_codes and (
            normalized := code.strip(WHITESPACE).translate(TO_UPPER)
        ):
            distances = {
                candidate: edit_distance(
                    normalized, candidate.strip(WHITESPACE).translate(TO_UPPER)
                )
                for candidate in known_codes
            }
            min_distance = min(distances.values())
            nearest = [
                candidate
                for candidate in known_codes
                if distances[candidate] == min_distance
            ]
            expected.append(
                (
                    code,
                    row_count,
                    *(
                        (min(nearest), min_distance, len(nearest))
                        if min_distance <= 2
                        else (None, None, 0)
                    ),
                )
            )
    assert_same_rows(unknown_code_suggestions(spark, input_dir), expected)


@pytest.mark.parametrize("tables", ["data_dir", "crowded_dir"])
def test_team_clusters_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    row_counts = count_column_values(input_dir, "submission_rows", "team")
    teams = [team for team in row_counts if team.strip(WHITESPACE)]
    normalized = {
        team: re.sub(f"[{WHITESPACE}_-]", "", team.translate(TO_UPPER))
        for team in teams
    }
    clusters = reference_components(
        normalized,
        [
            (a, b)
            for a, b in combinations(normalized, 2)
            if edit_distance(normalized[a], normalized[b]) <= 1
        ],
    )
    expected = [
        (
            team,
            row_counts[team],
            min(cluster, key=lambda spelling: (-row_counts[spelling], spelling)),
            len(cluster),
        )
        for team, cluster in clusters.items()
    ]
    assert_same_rows(team_name_clusters(spark, input_dir), expected)


def test_very_long_team_value_forms_singleton_cluster(spark):
    long_text = "".join(random.Random(0).choices(string.ascii_lowercase, k=500_000))
    df = make_df(
        spark,
        make_file_rows(
            {"team": long_text}, {"team": "Hill"}, {"team": "Hill"}, {"team": "Hil"}
        ),
    )
    assert_same_rows(
        cluster_team_names(df),
        [(long_text, 1, long_text, 1), ("Hill", 2, "Hill", 2), ("Hil", 1, "Hill", 2)],
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(599, leaf) for leaf in range(300, 600)],
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    expected = [
        (node, min(component))
        for node, component in reference_components(range(900), edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        component_roots(spark.createDataFrame(edges, "one int, other int")), expected
    )
