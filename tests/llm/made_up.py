"""Small test corpora with edge-case rows. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.runtime import create_small_df

COMMON_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ka ro mi ten sul bé dor an wi eck os pra".split()

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = "block kept score cell content digest shard length ids verdict scored label row id n_bytes".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\nthree",
    "one two three",
    "É é\u00a0b\u2003 \u3000c ▁ \0 nul\x1f\x85 \U0001f377\U00020bb7 <|endoftext|> it's  'll \n\n x ",
    "a" * 3_000,
    "line\n\nline\r\nline\n \n \nother #*$%&|<>",
    "文字没有空格" * 200,
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    rng, words = random.Random(seed), []
    for position in range(n_words):
        is_common = rng.random() < 0.3
        word = (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text. The seed selects all caps, symbol runs, a navigation menu or repeated words."""
    words = generate_prose(seed).split()
    variants = [
        [word.upper() + "!!" for word in words],
        [word + "###" for word in words],
        [word + " |" for word in words if len(word) > 4],
        [word for word in words[:15] for _ in range(8)],
    ]
    return " ".join(variants[seed % len(variants)])


def assign_doc_ids(texts: list) -> dict[int, str | None]:
    """Key the texts by shuffled, non-contiguous ids that include negative values and exceed 32 bits."""
    ids = [2**33 * i - 2**34 for i in range(len(texts))]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, texts))


def documents(spark, texts: dict | list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ids and texts, with a null language and colliding column names."""
    df = create_small_df(
        spark,
        texts.items() if isinstance(texts, dict) else texts,
        "doc_id long, text string",
    )
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "odd.name": F.lit(1),
        **dict.fromkeys(CLASHING_COLUMNS, F.lit("x")),
    }
    return df.withColumns(extra_columns).coalesce(3)


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
