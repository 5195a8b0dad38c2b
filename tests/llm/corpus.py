"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  padded   words\tand\r\nline ends \n\n",
    "Ünï çödé no-break   em　 \u0085  \n 漢字かな 😀😀 é \x00 \x1c \x1f\x1f x",
    "it's they'll I'M 12345 3.14 <|endoftext|> --- ''s",
    "again " * 80,
    "x" * 5000,
]


def split_words(text):
    return WORD.findall(text or "")


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_prose(seed, n_sentences=12):
    rng = random.Random(seed)

    def make_word():
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))

    return " ".join(
        " ".join(make_word() for _ in range(rng.randint(5, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def read_sample_rows(sample_dir, table="documents"):
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def read_sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}


def collect_by_id(df, *columns):
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[column] for column in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def brute_force_components(nodes, edges):
    """Map each node to its connected component (identified by its smallest node) and its degree."""
    parent = {node: node for node in nodes}
    degree = dict.fromkeys(nodes, 0)

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: (find(node), degree[node]) for node in nodes}
