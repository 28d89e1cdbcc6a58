"""Small corpora for the tests. All texts, including the offensive ones, are synthetic."""

import os
import random
import re
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderlake.llm.encoding import DEFAULT_TOKENIZER
from tests.support import make_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score clauses match kept label count n_tokens n_words length position epoch weight node "
    "root bucket limits rule action item shard chunk trains content fingerprint copies"
).split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed, num_words=120):
    """Generate sentences of random pseudo-words. Different seeds give unrelated texts."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmprsz" for v in "aeiou"][:24]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([2, 2, 3])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 16 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark, texts, lang="en", source="web"):
    return make_df(
        spark, [(i, text, lang, source) for i, text in enumerate(texts)], DOCUMENTS_DDL
    )


def edge_case_rows():
    """Return rows covering nulls in each column, duplicates, and empty, blank or very long text."""
    return [
        (900, None, "en", "web"),
        (901, "", None, "web"),
        (902, " \t\n\x0b\x0c\r", "en", None),
        (903, generate_text("long", 30_000), "en", "web"),
        (904, generate_text("twice"), None, None),
        (904, generate_text("twice"), None, None),
        (None, generate_text("nameless"), "en", "web"),
        (905, "É\u00a0é İ \x00 \x1c 😀 <|endoftext|>", "en", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def split_words(text, lowercase=True):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER) if lowercase else text
    )


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
