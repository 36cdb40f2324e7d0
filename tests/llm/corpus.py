"""Test DataFrame builders and helpers. All texts, pages and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, lit

from spindlecast.sources.tables import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "ÄÖÜ İstanbul ΟΔΟΣ straße e\N{COMBINING ACUTE ACCENT} 漢字かな \N{GRINNING FACE}",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} \x1c \x85 nul\0byte \N{COMBINING ACUTE ACCENT}",
    "it's 1,024.5 <b>#$%&*|</b> x<|endoftext|>y <|ENDOFTEXT|> they'll!?",
    "same line\r\nsame line\r\nsame line\n\n \n \nsame line",
    "x" * 5000,
)


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def pages(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    """Create a pages DataFrame from `(url, html)` tuples, with sequential IDs from 0."""
    return create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns but whose type differs."""
    return df.withColumns({name: array(lit("extra")) for name in (*names, "odd.name")})


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0] or 0))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
