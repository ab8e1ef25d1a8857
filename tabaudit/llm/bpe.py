"""Byte-pair encoding and decoding of DataFrames, matching the output of the ``tokenizers`` library.

No shuffle is needed. Each task splits its texts at boundaries that no token can span, and encodes each distinct
fragment once. Fragments are normalised and pre-tokenized as configured in the tokenizer file; the merges are
applied by the streaming transducer in :mod:`tabaudit.llm.transducers`.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tabaudit.llm.arrays import (
    as_binary,
    as_lists,
    limit_batch_size,
    is_space,
    lengths_to_offsets,
    release_memory,
    text_bytes,
)
from tabaudit.llm.corpus import or_empty
from tabaudit.llm.transducers import MergeTransducer, decode_stream
from tabaudit.sources.tables import load

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"

BATCH_BYTES = 2 << 20
CACHE_BYTES = 32 << 20
CHUNK_TOKENS = 1 << 16

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(n): byte for n, byte in enumerate(NON_PRINTABLE_BYTES, 0x100)
}
# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# ASCII and Latin-1 letters. Unicode normalisation never combines them, and pre-tokenization never splits a run of them.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD = re.compile(f" [{LETTERS}]+")
# Within a task, special tokens are represented as single-character words starting at this code point.
FIRST_SPECIAL = 0x200
# Compatibility check: pre-tokenizing this text whole and in fragments must give the same result.
PROBE_TEXT = "It's 1,234  cafés.\n\n Don't stop,\tplease...\u00a0 now. "


class _PreTokenizer:
    """Normalises text and splits it into words of byte-level symbols, before BPE merges are applied."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token: chr(code) for code, token in enumerate(special_tokens, FIRST_SPECIAL)
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._plain = {
            ord(letter): "".join(self._split(f" 0{letter}")).partition("0")[2]
            for letter in LETTERS
        }
        self._plain[ord(" ")] = self._split(" a")[0].removesuffix("a")
        probe = f"{PROBE_TEXT} {LETTERS} {''.join(special_tokens)}"
        if [
            *chain(
                *map(self.words_of, _split_fragments(pa.array([probe]))[0].to_pylist())
            )
        ] != self._split(probe):
            raise ValueError(
                "this tokenizer splits words in a way that is not supported"
            )

    def words_of(self, fragment: bytes) -> list[str]:
        """Split a fragment into words, using a per-letter translation table as a fast path for plain words."""
        text = fragment.decode(errors="replace")
        return (
            [text.translate(self._plain)]
            if PLAIN_WORD.fullmatch(text)
            else self._split(text)
        )

    def _split(self, text: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                words.append(self._special[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file, with an optional end-of-word suffix.

    The path defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory. Only the process that
    builds the job reads the file. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, path: str | None = None):
        content = Path(
            path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        ).read_text("utf-8")
        config = json.loads(content)
        _require_supported(config)
        model = config["model"]
        ids = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self._rules = _PreTokenizer(Tokenizer.from_str(content), list(special_ids))
        self._word_end = model.get("end_of_word_suffix") or ""
        if any(
            symbol + suffix not in ids
            for symbol in CHAR_TO_BYTE
            for suffix in ("", self._word_end)
        ):
            raise ValueError("the vocabulary lacks a token for some byte")
        self._symbols, self._last_symbols = (
            np.array(
                [ids.get(chr(code) + suffix, -1) for code in range(FIRST_SPECIAL)]
                + [*special_ids.values()],
                np.int32,
            )
            for suffix in ("", self._word_end)
        )
        self._tokens = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        self._special = set(special_ids)
        self._has_decoder = config["decoder"] is not None

    def ids_of(self, fragments: pa.Array) -> pa.Array:
        """Encode each UTF-8 fragment as a list of token ids. Special tokens in the text map to their own ids."""
        words, fragment_offsets = [], [0]
        for fragment in fragments.to_numpy(zero_copy_only=False):
            words += self._rules.words_of(fragment)
            fragment_offsets.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._symbols[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols[code_points[last_indices]]
        tokens, offsets = self.transducer.transduce(symbols, offsets)
        return as_lists(tokens, offsets[fragment_offsets])

    def spellings(self, readable: bool) -> tuple[pa.Array, int]:
        """Return the decoded bytes for each token id, and the length in bytes of their leading separator."""
        tokens = [self._tokens[token_id] for token_id in range(len(self._tokens))]
        if not (readable or self._has_decoder):
            return pa.array([f" {token}".encode() for token in tokens]), 1
        raw = (
            (
                token.encode()
                if token in self._special
                else bytes(map(CHAR_TO_BYTE.get, token))
            )
            for token in tokens
        )
        if readable and self._word_end:
            raw = (token.replace(self._word_end.encode(), b" ") for token in raw)
        return pa.array(raw, pa.binary()), 0


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's ``text`` without truncation, returning ``doc_id`` and the token ``ids``.

    Each input row produces one output row, even if its id is null or duplicated. Null or empty text has no
    tokens. Other columns are ignored, and empty input returns no rows.
    """
    return _select_texts(docs).mapInArrow(
        lambda batches: _encode(batches, vocabulary), "doc_id long, ids array<int>"
    )


def decode(
    tokens: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` with the ``decoded`` text, skipping null and unknown token ids.

    If the tokenizer file has no decoder, token strings are joined with spaces, as in ``tokenizers``. Set
    ``readable`` to decode them to the underlying characters instead, with a space for each end-of-word suffix.
    """
    ids_df = tokens.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ifnull(ids, array()) AS array<int>) AS ids"
    )
    schema = "doc_id long, ids array<int>, decoded string"
    return ids_df.mapInArrow(
        lambda batches: _decode(batches, vocabulary, readable), schema
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through one Python worker."""
    schema = "doc_id long, ids array<int>, decoded string"
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode(_encode(batches, vocabulary), vocabulary, readable),
        schema,
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            token["normalized"] and config["normalizer"],
        ]
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"]) and (
        not decoder or decoder["type"] == "ByteLevel"
    )
    if model.get("type") != "BPE" or any(options) or not is_byte_level:
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long").alias("doc_id"), or_empty("text"))


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins or a full stop or comma follows a-z; return fragments and text offsets."""
    data, offsets = text_bytes(texts)
    is_whitespace = is_space(data)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
        UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode batches, caching token ids per fragment. The cache is cleared when it exceeds ``CACHE_BYTES``."""
    cached_fragments, cached_ids = empty_cache = pa.array([], pa.binary()), pa.array(
        [], pa.list_(pa.int32())
    )
    release_memory()
    for batch in limit_batch_size(batches, "text", BATCH_BYTES):
        fragments, offsets = _split_fragments(batch["text"])
        dict_encoded = pa.concat_arrays(
            [cached_fragments, fragments]
        ).dictionary_encode()
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                vocabulary.ids_of(dict_encoded.dictionary[len(cached_fragments) :]),
            ]
        )
        ids = cached_ids.take(dict_encoded.indices[len(cached_fragments) :])
        cached_fragments = dict_encoded.dictionary
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": as_lists(ids.values, ids.offsets.to_numpy()[offsets]),
            }
        )
        if cached_fragments.nbytes + cached_ids.nbytes > CACHE_BYTES:
            cached_fragments, cached_ids = empty_cache
        release_memory()


def _decode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, readable: bool
) -> Iterator[pa.RecordBatch]:
    token_bytes, separator_bytes = vocabulary.spellings(readable)

    def decode_ids(ids: np.ndarray) -> str:
        chunks = (
            ids[start : start + CHUNK_TOKENS]
            for start in range(0, len(ids), CHUNK_TOKENS)
        )
        valid_chunks = (
            pa.array(chunk[(chunk >= 0) & (chunk < len(token_bytes))])
            for chunk in chunks
        )
        return "".join(decode_stream(valid_chunks, token_bytes, separator_bytes))

    for batch in limit_batch_size(batches, "ids", CHUNK_TOKENS):
        ids, ends = batch["ids"].flatten().fill_null(-1).to_numpy(), np.cumsum(
            pc.list_value_length(batch["ids"])
        )
        yield batch.append_column(
            "decoded", pa.array(map(decode_ids, np.split(ids, ends[:-1])), pa.string())
        )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    return round_trip(load(spark, sf_dir, "documents"), Vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
