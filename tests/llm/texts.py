"""Synthetic documents and brute-force reference helpers for the corpus tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row node block size score kept shard slot rank count copies line lines number owner version "
    "fingerprint component component_id text_hash n_words n_lines held_out id piece length"
).split()


class TextGenerator:
    """Seeded text generator that mixes synthetic words with a few frequent stop words."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        syllables = [a + b for a in "bdfgklmnprstvzñ" for b in "aeioué"]
        self.rare = [
            "".join(self.random.choices(syllables, k=3)) for _ in range(20_000)
        ]

    def words(self, num_words):
        stop_words = ["the", "of", "and", "a", "to"]
        vocabs = (
            stop_words if self.random.random() < 0.3 else self.rare
            for _ in range(num_words)
        )
        return [self.random.choice(vocab) for vocab in vocabs]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(self.rare)
        return " ".join(words)


def make_edge_case_documents():
    """Return rows with nulls, blanks, unusual whitespace, duplicate rows/IDs and very long text."""
    text_gen = TextGenerator(99)
    duplicate_row = (9005, text_gen.text(30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f "),
        (9003, "One"),
        (9004, "  ÉCOLE İstanbul 日本語 😀\x1f\x00x\tA\vb\fc\r\nd\n\n"),
        duplicate_row,
        duplicate_row,
        (9006, text_gen.text(20)),
        (9006, text_gen.text(25)),
        (None, text_gen.text(15)),
        (None, None),
        (-3, "\n".join(text_gen.text(300) for _ in range(100))),
    ]


def tokenize_words(text, lower=True):
    text = text or ""
    return re.findall("[^ \t-\r]+", lower_ascii(text) if lower else text)


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(arrow_table("documents", rows)).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        table = arrow_table(name, rows)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir, table_name):
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return list(zip(*table.to_pydict().values()))


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
