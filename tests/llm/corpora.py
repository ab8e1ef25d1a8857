"""Small synthetic corpora and table-reading helpers for the brute-force reference implementations."""

import random
import string

import pyarrow.parquet as pq

from tests.support import make_df

# Includes extra columns whose names deliberately collide with the operators' internal columns.
DOCS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, "
    "block string, row string, words string, repeats string, keep string, place string, _key string"
)

LONG_TEXT = " ".join(f"w{i * i % 9973}" + "\n" * (i % 97 == 0) for i in range(20_000))
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-5, None),
    (9001, ""),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (9004, "twice the very same row", "en"),
    (9004, "twice the very same row", "en"),
    (9005, "one id with"),
    (9005, "two different texts"),
    (9006, "Ünïcödé İ ΣΟΦΟΣ 漢字\u00a0😀 e\u0301 \x00 nul"),
    (9007, LONG_TEXT, "en", 1, *["clash"] * 7),
    (2**62, LONG_TEXT + " and a little more"),
]

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_docs_df(spark, rows):
    return make_df(spark, DOCS_SCHEMA, rows)


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, in ascending ID order."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_by_id(df, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def lower_words(text: str) -> list[bytes]:
    return text.translate(ASCII_LOWER).encode().split()


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"{rng.choice(['ka', 'Lo', 'mé'])}{rng.randrange(vocab_size)}"
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = words.copy()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words
