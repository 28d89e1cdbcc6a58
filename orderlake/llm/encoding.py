"""Batch text encoding that produces the same token IDs as a ``tokenizers`` tokenizer file."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orderlake.llm.runtime import map_texts
from orderlake.llm.text_arrays import sizes_to_bounds, from_binary, to_binary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of the whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]

# tiktoken slows down sharply on unbroken runs much longer than this many bytes.
_MAX_PLAIN_WORD_LENGTH = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file, whose size is bounded by its vocabulary.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def token_counts(
    docs: DataFrame, *keys: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's ``keys`` and ``n_tokens``, the token count of ``text`` (0 if null)."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, bounds = encoder_for(definition.value).encode(batch["text"])
        return batch.append_column("n_tokens", pa.array(np.diff(bounds))).drop_columns(
            "text"
        )

    fields = [f"`{name}` {dtype}" for name, dtype in docs.select(*keys).dtypes]
    return map_texts(
        docs.select(*keys, "text"), count_tokens, ", ".join([*fields, "n_tokens long"])
    )


class Encoder:
    """Encodes batches of texts without adding special tokens.

    Byte-level BPE never merges across the space that starts a word. For these tokenizers, each
    distinct word in a batch is encoded once using tiktoken with the same vocabulary, which is over
    ten times faster. Anything other than a plain word, and all other tokenizer types, fall back to
    ``tokenizers``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in self._added)]
        ] = False
        self._merger = None
        if ranks := _byte_level_ranks(config):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 32-bit token IDs and each text's offsets. Nulls count as empty."""
        texts = texts.fill_null("")
        if self._merger is None:
            ids, sizes = self._encode_each(texts)
            return ids, sizes_to_bounds(sizes)
        content, text_bounds = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == 0x20)
        is_boundary[spaces[self._starts_word[content[spaces + 1]]]] = True
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary(content, word_bounds).dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        bounds = sizes_to_bounds(sizes[codes])
        indices = np.repeat(starts[codes] - bounds[:-1], sizes[codes]) + np.arange(
            bounds[-1]
        )
        return ids[indices], bounds[np.searchsorted(word_bounds, text_bounds)]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with each word's start offset and token count."""
        content, bounds = from_binary(words, np.uint8)
        content = np.append(content, 0)
        lengths = np.diff(bounds)
        plain = (content[bounds[:-1]] == 0x20) & self._starts_word[
            content[bounds[:-1] + 1]
        ]
        plain &= (lengths > 1) & (lengths <= _MAX_PLAIN_WORD_LENGTH)
        for token in self._added:
            plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        try:
            joined = from_binary(words.filter(plain), np.uint8)[0].tobytes().decode()
        except UnicodeDecodeError:
            joined, plain = "", np.zeros_like(plain)

        plain_ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        byte_bounds = sizes_to_bounds(self._token_bytes[plain_ids])
        plain_bounds = np.searchsorted(byte_bounds, sizes_to_bounds(lengths[plain]))
        other_ids, other_sizes = self._encode_each(words.filter(~plain))
        starts, sizes = np.empty((2, len(words)), np.int64)
        starts[plain], sizes[plain] = plain_bounds[:-1], np.diff(plain_bounds)
        starts[~plain], sizes[~plain] = (
            len(plain_ids) + sizes_to_bounds(other_sizes)[:-1],
            other_sizes,
        )
        return np.concatenate([plain_ids, other_ids]), starts, sizes

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            tokens = self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            ids += tokens.ids
            sizes.append(len(tokens))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a JSON tokenizer definition, cached per Python worker."""
    return Encoder(definition)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for standard byte-level BPE with IDs in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        return None
    # The vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onward.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or merged != sorted(
        set(merged), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
