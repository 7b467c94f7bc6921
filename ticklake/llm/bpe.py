"""Byte-level BPE encoding and decoding of full texts using a tokenization automaton.

The merges are compiled once. Each task pre-tokenizes its texts into words and runs the automaton
on every uncached word. Decoding concatenates the transition labels. No shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from ticklake.llm.arrays import blocks
from ticklake.llm.frames import with_struct_fields
from ticklake.llm.handover import prepare_text_for_udf
from ticklake.llm.token_automaton import TokenAutomaton

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross a word boundary.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A word always ends at Unicode whitespace, and a run of letters ends at a period or comma.
# Python's re module finds these boundaries quickly, and each chunk is then encoded independently.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK_PATTERN = re.compile(
    rf" ?[^\W\d_]++(?=[ .,])|\n(?=[^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

# Process batches in blocks to keep temporary arrays small.
_BLOCK_ROWS, _BLOCK_BYTES = 256, 2**20

_MAX_CACHED_CHUNKS = 2**19
_MAX_CACHED_CHUNK_LENGTH = 64

# Tokenizer files store these bytes as is and map the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


@dataclass(frozen=True)
class Tokenizer:
    """A compiled BPE automaton with the vocabulary ids of its tokens and of the added tokens."""

    automaton: TokenAutomaton
    ids: list[int]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Compile a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        automaton = TokenAutomaton(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges]
        )
        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        return cls(
            automaton, [vocabulary[label] for label in automaton.labels], added_tokens
        )

    def labels(self) -> pa.Array:
        """Return token bytes indexed by id. Unused ids and a trailing sentinel entry are empty."""
        bytes_by_id = dict(zip(self.ids, self.automaton.labels, strict=True))
        bytes_by_id |= {
            token_id: content.encode() for content, token_id in self.added.items()
        }
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )


class _Encoder(dict[str, bytes]):
    """Encodes texts as lists of token ids, with a bounded cache for short chunks."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Use the tokenizers regex engine so letters are classified by that library's Unicode version.
        self._splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "isolated")
        longest_first = sorted(tokenizer.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (
            b for texts in batches for b in blocks(texts, _BLOCK_ROWS, _BLOCK_BYTES)
        ):
            split_texts = map(self._added.split, block.to_pylist())
            packed_ids = [
                b"".join(map(self._encode_part, parts)) for parts in split_texts
            ]
            offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), np.int32)
            )

    def _encode_part(self, part: str) -> bytes:
        if part in self._tokenizer.added:
            return array("i", [self._tokenizer.added[part]]).tobytes()
        return b"".join(map(self.__getitem__, _CHUNK_PATTERN.findall(part)))

    def __missing__(self, chunk: str) -> bytes:
        is_word = chunk.removeprefix(" ").isalpha()
        if is_word or len(words := self._splitter.pre_tokenize_str(chunk)) == 1:
            ids = self._tokenizer.ids
            tokens = self._tokenizer.automaton.encode(chunk.encode())
            packed_ids = array("i", [ids[token] for token in tokens]).tobytes()
        else:
            packed_ids = b"".join([self[word] for word, _ in words])
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = packed_ids
        return packed_ids


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(name) for name in unsupported_options)
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer, is supported."
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` and add the result as ``token_ids``.

    No truncation or padding is applied and no special tokens are inserted, but special tokens
    already in the text are mapped to their ids. Null or empty text yields an empty array. Rows are
    encoded independently, so duplicates are preserved. When merges of equal rank overlap, the
    leftmost is applied.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Encoder(tokenizer).encode(batches)

    return docs.withColumn("token_ids", encode_texts(prepare_text_for_udf(docs)))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add the text as ``decoded``.

    Null and unknown ids are skipped, a null or empty array yields an empty string, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    labels = tokenizer.labels()

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for start in range(0, len(sequences), _BLOCK_ROWS):
                yield _decode_sequences(sequences.slice(start, _BLOCK_ROWS), labels)

    return df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single UDF, avoiding extra transfers between the JVM and Python."""
    labels = tokenizer.labels()

    @arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _Encoder(tokenizer).encode(batches):
            fields = ids, _decode_sequences(ids, labels)
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    return with_struct_fields(docs, encode_and_decode(prepare_text_for_udf(docs)))


def _decode_sequences(sequences: pa.Array, labels: pa.Array) -> pa.Array:
    unknown_id = len(labels) - 1
    ids = sequences.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = labels.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    end_offsets = np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
    token_lists = pa.ListArray.from_arrays(np.append(0, end_offsets), token_bytes)
    text_bytes = pc.binary_join(token_lists, pa.scalar(b"", labels.type))
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )
