"""Brute-force reference implementations of the library's algorithms, using lists and dicts."""

import math
import re
from collections import defaultdict

import numpy as np

Vectors = dict[int, np.ndarray]

_PADDING = "".join(map(chr, range(33)))


def vectors_of(rows) -> Vectors:
    """Map each row's id (first field) to its feature vector (last field)."""
    return {row[0]: np.array(row[-1], float) for row in rows}


def parse_line(line: str, field_types: str) -> tuple | str:
    """Parse a comma-separated line and return its values or a rejection reason.

    ``field_types`` has one letter per field: id, text, rating, or timestamp in seconds.
    """
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < len(field_types):
        return "too_few_fields"
    values = []
    for field_type, field in zip(field_types, fields):
        if field_type == "t":
            values.append(field.strip(_PADDING))
        elif field_type == "r":
            field = field.strip(_PADDING)
            is_decimal = re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field, re.ASCII
            )
            if not is_decimal or math.isinf(float(field)):
                return "bad_rating"
            values.append(float(field))
        else:
            limit = 2**63 if field_type == "i" else 2**31
            if (
                not re.fullmatch(r"[+-]?\d+", field, re.ASCII)
                or not -limit <= int(field) < limit
            ):
                return "bad_id" if field_type == "i" else "bad_ts"
            values.append(int(field))
    return tuple(values)


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    return math.fsum(a * b) / math.hypot(*a) / math.hypot(*b)


def top_k(
    scores: dict[int, float], k: int, rounded: bool = False
) -> list[tuple[int, int, float]]:
    """Return (rank, id, score) for the top ``k`` scores, breaking ties by ascending id."""
    sort_scores = {
        id_: round(score, 9) if rounded else score for id_, score in scores.items()
    }
    ranked_ids = sorted(scores, key=lambda id_: (-sort_scores[id_], id_))
    return [
        (rank, id_, scores[id_]) for rank, id_ in enumerate(ranked_ids[:k], start=1)
    ]


def top_k_per_query(
    queries: Vectors,
    candidates: Vectors,
    k: int = 20,
    excluded=(),
    rounded: bool = False,
) -> list[tuple]:
    """Return each query's top ``k`` candidates by dot product, keeping only positive scores."""
    rows, excluded = [], set(excluded)
    for query_id, query_vector in queries.items():
        scores = {
            candidate_id: math.fsum(query_vector * candidate_vector)
            for candidate_id, candidate_vector in candidates.items()
            if (query_id, candidate_id) not in excluded
        }
        positive = {
            id_: s for id_, s in scores.items() if (round(s, 9) if rounded else s) > 0
        }
        rows += [(query_id, *entry) for entry in top_k(positive, k, rounded)]
    return rows


def similar_pairs(
    vectors: Vectors, threshold: float = 0.6
) -> dict[tuple[int, int], float]:
    """Return the cosine similarity of every ordered pair that exceeds ``threshold``."""
    ids = [id_ for id_, vector in vectors.items() if vector.any()]
    matrix = np.array([vectors[id_] / np.linalg.norm(vectors[id_]) for id_ in ids])
    similarities = matrix @ matrix.T
    index_pairs = zip(*np.nonzero(similarities > threshold))
    return {(ids[i], ids[j]): similarities[i, j] for i, j in index_pairs if i != j}


def fit_side(
    ratings, fixed_factors: Vectors, reg: float, by_item: bool = False
) -> Vectors:
    """Run one alternating least squares (ALS) half-step over individual ratings."""
    observations_by_id = defaultdict(list)
    for user, item, rating, _ in ratings:
        entity_id, fixed_id = (item, user) if by_item else (user, item)
        if rating is not None and fixed_id in fixed_factors:
            observations_by_id[entity_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, observations in observations_by_id.items():
        design, target = map(np.array, zip(*observations))
        penalty = reg * len(observations) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return factors


def retrain(ratings, items: Vectors, iterations: int = 5, reg: float = 0.01):
    """Warm-start ALS from ``items`` and return the user and item factors."""
    known_item_ratings = [row for row in ratings if row[1] in items]
    for _ in range(iterations):
        users = fit_side(known_item_ratings, items, reg)
        items = fit_side(known_item_ratings, users, reg, by_item=True)
    return users, items


def top_k_similar_sets(
    sets: dict[int, set], k: int, threshold: float = 0.0
) -> list[tuple]:
    """Return each set's top ``k`` cosine neighbours as (id, rank, other id, overlap, score)."""
    rows = []
    for set_id, elements in sets.items():
        scores = {
            other_id: len(elements & other_set)
            / math.sqrt(len(elements) * len(other_set))
            for other_id, other_set in sets.items()
            if other_id != set_id
        }
        candidates = {
            other_id: score for other_id, score in scores.items() if score > threshold
        }
        for rank, other_id, score in top_k(candidates, k, rounded=True):
            rows.append((set_id, rank, other_id, len(elements & sets[other_id]), score))
    return rows
