"""Check that corpus queries expressible in SQL return the same rows as their reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duewatch.llm import queries
from duewatch.sql_text import load_statement
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import rows


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Write the smallest sample tables, adding edge-case texts and noisy copies of the vectors."""
    source_dir = data_dir / "sf0.001"
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        pq.read_table(source_dir / "documents.parquet")["text"].to_pylist()
        + 2 * EDGE_CASE_TEXTS
    )
    vectors = np.array(
        3 * pq.read_table(source_dir / "embeddings.parquet")["embedding"].to_pylist()
    )
    vectors += (
        0.23 * vectors.std() * np.random.default_rng(0).normal(size=vectors.shape)
    )
    vectors = pa.array(
        [*vectors, None, [0.0], [0.0], [None], [np.inf]], pa.list_(pa.float32())
    )
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "name", ["substring_dedup", "minhash_dedup", "embedding_dedup"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, str(folder))
    with duckdb.connect() as connection:
        for file in folder.iterdir():
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        expected = connection.execute(load_statement(name))
        assert result.columns == [column[0] for column in expected.description]
        assert sorted(rows(result)) == sorted(expected.fetchall())
