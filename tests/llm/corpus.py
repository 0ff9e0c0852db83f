"""Small synthetic text corpora for the tests."""

import random
import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "two words",
    "TWO\tWords",
    "?!.",
    "\x00nul\x00 byte",
    "Ünï çödé İstanbul ẞ 日本語のテキスト。😀 no break line",
    "é" * 300,
    "ab " * 400,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "key",
    "row",
    "count",
    "start",
    "end",
    "size",
    "rank",
    "score",
    "spans",
    "removed",
    "shard",
    "a.b",
]


class TextGenerator:
    """Generates random words, sentences and texts, deterministically for a given seed."""

    def __init__(self, seed: int, vocabulary: int = 3000) -> None:
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel
            for consonant in "bdfgklmnprstvz"
            for vowel in ("a", "e", "o", "u", "é", "ei")
        ]
        word_syllables = (
            self.random.choices(syllables, k=self.random.randint(1, 4))
            for _ in range(vocabulary)
        )
        self.vocabulary = list(map("".join, word_syllables))

    def words(self, num_words: int) -> list[str]:
        """Sample words from a Zipf-like distribution, where frequency decreases with vocabulary rank."""
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random.random()) - 1]
            for _ in range(num_words)
        ]

    def sentence(self, num_words: int | None = None) -> str:
        return (
            " ".join(self.words(num_words or self.random.randint(4, 16))).capitalize()
            + "."
        )

    def line(self, num_sentences: int) -> str:
        return " ".join(self.sentence() for _ in range(num_sentences))

    def text(self, num_lines: int = 4) -> str:
        return "\n".join(self.line(self.random.randint(1, 4)) for _ in range(num_lines))

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with random word substitutions, deletions or insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            num_deleted, num_inserted = self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[index : index + num_deleted] = self.words(num_inserted)
        return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(num_partitions)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def tokenize_normalized(text: str | None) -> list[str]:
    """Split into runs of letters, digits and combining marks, lowercased where that preserves UTF-8 length."""

    def normalize_char(char: str) -> str:
        if unicodedata.category(char)[0] not in "LMN":
            return " "
        return (
            char.lower() if len(char.lower().encode()) == len(char.encode()) else char
        )

    return re.findall("[^ ]+", "".join(map(normalize_char, text or "")))


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]
