"""Text tokenisation using a published byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from quotelake.llm.texts import make_text_udf

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation pattern that these vocabularies apply before BPE merges.
_PRETOKENISE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging is slow on very long runs, so texts are encoded in chunks. Chunks end at word boundaries, which leaves
# the tokens unchanged; only runs longer than 16,384 characters are split elsewhere.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:(?<=\S)(?=[ \n])|\Z)|.{16384}", re.DOTALL)


class Tokeniser:
    """BPE tokeniser loaded from a tiktoken rank file, by default in ``TOKENIZER_DIR``. Executors don't need the file.

    Null texts produce no tokens, and special-token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str | None = None):
        if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        self._ranks = Path(
            vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()

    def ids(self, text: Column | str) -> Column:
        return make_text_udf(self._ids_of_slice, "array<int>")(text)

    def count(self, text: Column | str) -> Column:
        return make_text_udf(self._counts_of_slice, "bigint")(text)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENISE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _stretches(self, text: bytes) -> Iterator[list[int]]:
        return map(
            self._encoding.encode_ordinary,
            _CHUNK_PATTERN.findall(text.decode(errors="replace")),
        )

    def _ids_of_slice(self, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [list(chain.from_iterable(self._stretches(text))) for text in texts],
            pa.list_(pa.int32()),
        )

    def _counts_of_slice(self, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [sum(map(len, self._stretches(text))) for text in texts], pa.int64()
        )
