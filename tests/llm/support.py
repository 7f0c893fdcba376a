"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def words(n, seed):
    """Generate ``n`` random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7)) for _ in range(n)]


def make_text(n, seed):
    return " ".join(words(n, seed))


def table(name, rows):
    """Build an Arrow table from tuples in schema order. Missing trailing columns are null."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows))


def make_documents_df(spark, texts):
    """Create a documents DataFrame with a single source, IDs starting at 0 and three partitions."""
    return make_df(
        spark, "documents", [(i, t, "host") for i, t in enumerate(texts)]
    ).repartition(3)


def collect_sorted(df, column=None):
    """Collect rows sorted by the first column, nulls last. Return only ``column`` if given."""
    sorted_rows = sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
    return [row[column] for row in sorted_rows] if column else sorted_rows


def write_corpus(data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        return pa.table(conn.sql(sql))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n\r",
    "one",
    "ONE",
    "Ünï çödé 😀 𠀀 joined \x00 \x1c\x85 İ",
    "a\x0bb\x0cc\rd e",
    "x" * 70_000,
    "again and again " * 40,
    "same line\n\nsame line\n \n \nsame line \n" + make_text(30, "lines"),
    "# * $ % & | < > " + make_text(25, "symbols"),
    "\n".join(make_text(50, line) for line in range(200)),
]
