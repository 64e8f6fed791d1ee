"""Small synthetic test corpora and pure-Python reference implementations of logic shared by the operators."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "size",
    "word",
    "term",
    "row",
    "document",
    "share",
    "key",
    "spans",
    "epoch",
    "_key",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two THREE \x1c four",
    "İSTANBUL Kelvin ÉCOLE école 😀 😀",
    "x" * 70_000,
    "line\nline\n\n \n \nline\r\nline",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text, lower=False):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random text in which short words repeat often and long words rarely do."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def make_documents_df(spark, texts, ids=None, sources=None, partitions=3):
    """Create a documents DataFrame from ``texts`` with the given number of partitions."""
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        [None] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('kept', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def compute_reference_components(ids, edges):
    """Map each id to the minimum id in its connected component, propagating labels until convergence."""
    component_ids, changed = {n: n for n in ids}, True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids
