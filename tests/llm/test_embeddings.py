import numpy as np
import pytest

from duewatch.llm import queries
from duewatch.llm.embeddings import Codes, find_near_duplicate_vectors
from tests.llm.support import connected_components, with_clashing_columns
from tests.support import row_multiset, make_df, rows

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def brute_force_clusters(vec_ids: list[int], vectors: np.ndarray) -> set[tuple]:
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = connected_components(
        vec_ids, [(vec_ids[i], vec_ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return {
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(vec_ids, adjacency.sum(axis=1).tolist())
    }


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_similarity_bound_has_no_false_negatives_and_prunes_distant_pairs(dims):
    rng = np.random.default_rng(dims)
    vectors = np.repeat(rng.standard_t(2, (30, dims)), 10, axis=0)
    vectors += (
        0.23 * vectors.std(axis=1, keepdims=True) * rng.normal(size=vectors.shape)
    )
    quantized = Codes.of(vectors)
    is_candidate = np.zeros((300, 300), bool)
    for pairs in quantized.possible_pairs(quantized, 0.95):
        is_candidate[pairs] = True
    assert quantized.codes.dtype == np.int8
    assert is_candidate[cosine_similarity_matrix(vectors) >= 0.95].all()
    assert not is_candidate[cosine_similarity_matrix(vectors) < 0.6].any()


def test_result_matches_brute_force_across_many_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))[np.minimum(rng.integers(90, size=600), 59)]
    vectors = centroids + 0.24 * rng.normal(size=centroids.shape)
    vectors = np.concatenate(
        [vectors, vectors[:40], np.repeat(vectors[:1], 100, axis=0)]
    )
    vec_ids = (rng.permutation(len(vectors)) - 50).tolist()
    df = make_df(spark, SCHEMA, zip(vec_ids, vectors.tolist()))
    assert set(
        rows(find_near_duplicate_vectors(df, tile_bytes=900))
    ) == brute_force_clusters(vec_ids, vectors)


def test_handles_edge_case_vectors_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    values = list(enumerate(2 * invalid_vectors))
    values += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-320, 0.0]),
    ]
    values += [(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (None, [1.0, 0.0])]
    df = with_clashing_columns(
        make_df(spark, SCHEMA, values), "key", "node", "n_links", "tile"
    )
    assert row_multiset(find_near_duplicate_vectors(df)) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (*range(12), 23, 24, None)},
        (20, 3, 20, True): 2,
        (21, 3, 20, False): 1,
        (22, 3, 20, False): 1,
    }


def test_empty_input(spark):
    assert rows(find_near_duplicate_vectors(make_df(spark, SCHEMA, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    df = queries.read_table(spark, input_dir, "embeddings")
    vec_ids, vectors = zip(*rows(df, "vec_id", "embedding"))
    actual = set(rows(queries.embedding_dedup(spark, input_dir)))
    assert actual == brute_force_clusters(list(vec_ids), np.array(vectors))
