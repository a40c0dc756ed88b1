"""Small synthetic corpora and reference implementations of logic shared by the operators."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  blanks   and\ttabs\n\nand lines \n",
    "it's they'll 'quoted' don't 12,345.6 a.b,c!! (x)",
    "no break   wide　space   next\u0085line \x1c\x1f nul\x00byte",
    "Grüße, café. 日本語のテキスト 🙂🙂 é İ ▁marked▁",
    "a<|endoftext|>b  <|endoftext|> \n<|endoftext|><|endoftext|",
    "<unk> <unk>\U000f0000 \U000f0000<unk><unk> <s> <0x41>",
]


def make_documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", values)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal column names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "dotted.name")})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parents[larger] = smaller
    return {node: find_root(node) for node in parents}
