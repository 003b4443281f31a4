"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that operators use for temporary columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "bytes",
        "size",
        "id",
        "node",
        "rank",
        "group",
        "part",
        "place",
        "digest",
    ),
    *("aside", "copy", "_metadata", "a.b", "c`d"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "One two",
    "It's  what we'll do,\n\n  isn't it?  ",
    "trailing blanks  ",
    "Ünïcödé ÉTÉ İ ǅ J̌ ΟΔΟΣ 漢字かな 🙂🙂 é ́x",
    "no break    wide　 \x85 \x1c\x1f x",
    "nul\x00byte \x00",
    "3.14159 1,000,000 x2y 'quoted' ''s",
    "<s> <0x41> <|endoftext|>a<|startoftext|> ▁",
]

_SYLLABLES = (
    "th",
    "an",
    "er",
    "ing",
    "ou",
    "st",
    "é",
    "ble",
    "on",
    "ü",
    "re",
    "ti",
    "mo",
    "ka",
)


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, long_text_words),
                generate_prose(1, 80),
                generate_prose(2, 80),
            ]
        )
    )
    edge_case_ids = [rows[-2][0], None, None]
    return [
        *rows,
        rows[-1],
        *(
            (doc_id, generate_prose(seed, 80))
            for seed, doc_id in enumerate(edge_case_ids, 3)
        ),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def track_grouped_row_counts(monkeypatch, module) -> list[int]:
    """Patch the module's `map_groups` and return a list that records each call's input row count."""
    counts = []
    original_map_groups = module.map_groups

    def map_groups_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        counts.append(df.count())
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return counts


def components(n_nodes: int, edges) -> list[int]:
    """Return the minimum node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
