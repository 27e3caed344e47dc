import heapq
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemill.graph import travel_times
from ridemill.graph.flow_rank import solve_fixed_point, compute_zone_pagerank
from ridemill.graph.service_areas import find_top_destinations, assign_service_areas
from ridemill.graph.travel_times import compute_shortest_paths, build_travel_time_edges
from ridemill.schemas import ROUTE
from ridemill.sources import dataset
from tests.rows import create_fact_df, fact_trip, values


def build_transition_matrix(routes: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    zones, zone_indices = np.unique(routes, return_inverse=True)
    adjacency = np.zeros((len(zones), len(zones)))
    np.add.at(adjacency, tuple(zone_indices.reshape(-1, 2).T), 1)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    return zones, 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T


def solve_exact_pagerank(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        np.eye(len(matrix)) - matrix, np.full(len(matrix), 0.15 / len(matrix))
    )


def assert_exact_pagerank(fact_df) -> None:
    zones, matrix = build_transition_matrix(values(fact_df, *ROUTE))
    scores = dict(values(compute_zone_pagerank(fact_df), "location_id", "score"))
    assert scores == pytest.approx(
        dict(zip(zones, solve_exact_pagerank(matrix))), abs=1e-10
    )


def test_pagerank_matches_exact_solution(spark, either_dir):
    assert_exact_pagerank(dataset.fact(spark, either_dir))


def test_pagerank_handles_cycles_dangling_nodes_and_extreme_ids(spark):
    routes = [(-32768, 1), (1, 2), (2, 1), (2, 1), (3, 3), (3, 32767)]
    assert_exact_pagerank(
        create_fact_df(spark, [fact_trip(route=route) for route in routes])
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(-1, 2)), min_size=1, max_size=200
    )
)
def test_fixed_point_solver_converges_on_random_graphs(zone_offsets):
    _, matrix = build_transition_matrix(
        [(zone, zone + offset) for zone, offset in zone_offsets]
    )
    size = len(matrix)
    scores = solve_fixed_point(
        lambda x: matrix @ x + 0.15 / size, np.full(size, 1 / size), 1e-11
    )
    assert scores == pytest.approx(solve_exact_pagerank(matrix), abs=1e-10)


def assert_exact_chains(fact_df) -> None:
    route_durations = defaultdict(list)
    edges = defaultdict(dict)
    for origin, destination, minutes in values(
        fact_df, *ROUTE, "trip_duration_minutes"
    ):
        if minutes > 0 and origin != destination:
            route_durations[origin, destination].append(minutes)
    for (origin, destination), durations in route_durations.items():
        if len(durations) >= 3:
            edges[origin][destination] = sorted(durations)[(len(durations) - 1) // 2]

    expected = []
    for origin in list(edges):
        queue, visited = [(0, 0, origin)], {}
        while queue:
            minutes, hops, zone = heapq.heappop(queue)
            if zone not in visited:
                visited[zone] = (minutes, hops, edges[origin].get(zone))
                for neighbor, weight in edges[zone].items():
                    heapq.heappush(queue, (minutes + weight, hops + 1, neighbor))
        expected += [
            (origin, zone, *best) for zone, best in visited.items() if zone != origin
        ]
    assert sorted(
        values(compute_shortest_paths(build_travel_time_edges(fact_df)))
    ) == sorted(expected)


def test_shortest_paths_match_dijkstra(spark, either_dir):
    assert_exact_chains(dataset.fact(spark, either_dir))


@pytest.mark.usefixtures("either_join")
def test_shortest_paths_handle_long_paths_and_break_ties_by_hop_count(spark):
    edges = {(zone, zone + 1): 0.1 for zone in range(-3, 6)} | {
        (0, 3): 0.3,
        (1, 6): 9,
        (6, 4): 1,
    }
    edges |= {(2, 2): 1, (5, 1): 0, (20, 21): 99999999.99, (21, 22): 99999999.99}
    trips = [
        fact_trip(route=route, trip_duration_minutes=m) for route, m in edges.items()
    ] * 3
    assert_exact_chains(create_fact_df(spark, trips + [fact_trip(route=(6, 20))] * 2))


def test_long_path_graph_converges_in_few_iterations(spark):
    trips = [fact_trip(route=(zone, zone + 1)) for zone in range(200)] * 3
    step_fn = travel_times.extend_improved_chains
    with mock.patch.object(travel_times, step_fn.__name__, wraps=step_fn) as step_spy:
        assert_exact_chains(create_fact_df(spark, trips))
    assert step_spy.call_count <= 20


@pytest.mark.usefixtures("either_join")
def test_service_areas_handle_long_paths_cycles_and_isolated_zones(spark):
    path = [(zone, zone + 1) for zone in range(-10, 50)]
    cycle = [(101, 102), (102, 103), (103, 101), (100, 103)]
    routes = [*path, *cycle, *cycle, (101, 0), (200, 200)]
    fact_df = create_fact_df(spark, [fact_trip(route=route) for route in routes])
    assert sorted(values(assign_service_areas(find_top_destinations(fact_df)))) == [
        *((zone, destination, -10, 61) for zone, destination in [*path, (50, None)]),
        *((zone, destination, 100, 4) for zone, destination in sorted(cycle)),
        (200, None, 200, 1),
    ]
