"""Small test corpora. All text, names, addresses and credentials in these tests are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from dwellflow.llm.tokens import tokenizer_path
from dwellflow.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ka lo mi ren tus ba dor fi gan hu jel nov pra sti ul vey wo zam".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\v\f\r", "en", None),
    (None, generate_text(1, 70), "en", "b"),
    (4, "One", "fr", "b"),
    (5, generate_text(2, 80), "en", "a"),
    (5, generate_text(2, 80), "en", "a"),
    (5, generate_text(3, 60), "fr", "c"),
    (-(2**63), "Émile\xa0a 😀 漢字 \0 <|endoftext|> it's\n\n  so.", "fr", "c"),
    (2**63 - 1, generate_text(4, 160_000), "en", "b"),
    (6, "z" * 5000, "en", ""),
]


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from row tuples or plain texts, which use their list index as `doc_id`."""
    full_rows = [
        row if isinstance(row, tuple) else (index, row, "en", "web")
        for index, row in enumerate(rows)
    ]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "key n_rows verdict verdict_key ban counted counts edits edits_key spans kept host score start length offset "
        "ids queue rank part stretch before count node tag component_id label windows point term terms item_id a.b"
    )
    return docs.selectExpr(
        "*", *[f"'theirs' AS `{name}`" for name in column_names.split()]
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )


def reference_token_ids(
    file_name: str, texts: list[str | None], end_id: int
) -> list[bytes]:
    """Encode each full text directly with `tokenizers` and serialize the IDs in the operators' storage format."""
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
