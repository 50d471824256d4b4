"""Shared assertions for the similar-item lists of jobs trained on user behavior."""

from collections import Counter

from tests import brute_force
from tests.support import run_sql


def load_histories(data_dir: str, events_sql: str, segment: str) -> list[list[str]]:
    statement = f"""SELECT list(item ORDER BY event_time, item) FROM ({events_sql})
                    WHERE segment = '{segment}' GROUP BY user_id"""
    return [row[0] for row in run_sql(data_dir, statement).fetchall()]


def trained_items(histories: list[list[str]]) -> list[str]:
    counts = Counter(item for history in histories for item in history)
    return sorted(
        (item for item in counts if counts[item] >= 5), key=lambda i: (-counts[i], i)
    )


def assert_similar_items_quality(
    neighbor_lists: dict[str, list[str]], histories: list[list[str]]
) -> None:
    items = set(trained_items(histories))
    for item, neighbors in neighbor_lists.items():
        assert len(set(neighbors)) == len(neighbors) == min(10, len(items) - 1)
        assert set(neighbors) <= items - {item}
    if len(items) > 40:
        pairs = [
            (item, other)
            for item, neighbors in neighbor_lists.items()
            for other in neighbors
        ]
        min_lift = 2 if len(items) > 300 else 1.25
        assert (
            brute_force.compute_cooccurrence_lift(pairs, histories, items) >= min_lift
        )


def assert_daily_output_quality(rows: list, data_dir: str, events_sql: str) -> None:
    for segment in ("app", "game"):
        histories = load_histories(data_dir, events_sql, segment)
        raw_lists = [
            (row["items"], row.simitems) for row in rows if row.segment == segment
        ]
        assert sorted(item for item, _ in raw_lists) == sorted(trained_items(histories))
        parsed = {item: text.split(",") if text else [] for item, text in raw_lists}
        assert_similar_items_quality(parsed, histories)


def build_neighbor_lists(model: list, count: int) -> dict[str, list[str]]:
    vectors = {row.item: row.vector for row in model}
    entries = brute_force.nearest(vectors, vectors, count)
    return {
        item: [entry[2] for entry in entries if entry[0] == item] for item in vectors
    }
