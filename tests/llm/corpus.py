"""Small test corpora. All texts here are synthetic, including the malformed and offensive ones."""

import os
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_dataframe

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  two   Words \n",
    "a\x00b \x00",
    "É é İ ΑΣ straße é ́x a b    c 　 d e\x85f",
    "it's 'll don't I'M 12,345.6 x=1;y!=2 ≠",
    "😀 日本語のテキスト。한국어 \U0010fffd",
    "a  <|endoftext|> b<|startoftext|>'s <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "same line\nsame line\n\n \nsame line \nsame line",
    "x" * 700 + " " * 40 + "=" * 300,
    "ha " * 60,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark,
    texts,
    ids=None,
    clashing=("row", "score", "label", "size", "key", "count", "a.b"),
):
    """Build a three-partition documents DataFrame with extra columns that collide with operators' internal names."""
    docs = make_dataframe(
        spark,
        "doc_id long, text string",
        zip(range(len(texts)) if ids is None else ids, texts),
    ).coalesce(3)
    return docs.selectExpr("*", *(f"'clash' AS `{name}`" for name in clashing))


def make_labels_df(spark, values):
    return make_dataframe(spark, "doc_id long, label int", enumerate(values))
