from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    hash_ngrams,
    iter_text_batches,
)
from tests.llm.corpus import plain_words, spaced_words

texts = st.lists(
    st.text("aAzZ09_-@[`{ \t\n\v\x00\x1c\x7f\x85\xa0éÉ𝔸", max_size=40), max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "split"), [(ALPHANUMERIC, plain_words), (NON_SPACE, spaced_words)]
)
@settings(deadline=None, derandomize=True)
@given(texts=texts)
def test_words_and_hashes_match_regex_tokenisation(alphabet, split, texts):
    words = Words([text.encode() for text in texts], alphabet)
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.spell(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hashes_depend_on_every_byte_and_on_word_order():
    variants = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(Words(variants, NON_SPACE).hashes())) == 100
    ab_hash, ba_hash, second_ab_hash = hash_ngrams(
        Words([b"a b a b"], NON_SPACE).hashes(), 2
    )
    assert ab_hash == second_ab_hash != ba_hash


def test_batching_does_not_split_texts():
    rows = [None, "x" * 300_000, "", "é" * 100_000, "y" * 100_000, "z"]
    batches = list(iter_text_batches(pa.array(rows)))
    assert len(batches) == 3 and [text for batch in batches for text in batch] == [
        (row or "").encode() for row in rows
    ]
