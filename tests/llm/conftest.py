import os

import duckdb
import pytest
from tokenizers import Tokenizer

from tabwright.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a reference encoder that tokenizes a full text with ``tokenizers`` and appends the EOS token ID (2)."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="session")
def sql_by_id():
    """Return a function that runs DuckDB SQL over DataFrames passed by name and keys the rows by their first column."""

    def run_query(sql: str, **tables) -> dict:
        with duckdb.connect() as conn:
            for name, df in tables.items():
                conn.register(name, df.toArrow())
            return {row[0]: tuple(row[1:]) for row in conn.sql(sql).fetchall()}

    return run_query
