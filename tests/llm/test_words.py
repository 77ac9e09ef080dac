import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm.blocks import EarlierOwnerQuery, SharedHashQuery
from chatledger.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words
from chatledger.llm.workers import slices
from tests.llm.corpus import blank_words, plain_words

TEXTS = st.lists(st.none() | st.text("aZ9 \t\n\x0b\x1c_-é \U0001f600\x00"), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_split_matches_reference_regexes(texts):
    cases = [(NON_WHITESPACE, False, blank_words), (ALPHANUMERIC, True, plain_words)]
    for word_bytes, lowercase, reference_split in cases:
        words = Words.split(pa.array(texts, pa.string()), word_bytes, lowercase)
        actual = [
            word.decode() for word in words.spelled(np.arange(len(words))).to_pylist()
        ]
        assert actual == [word for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * position + char + "a" * (length - position)
        for length in range(80)
        for position in range(length + 1)
        for char in "ab\x00"
    }
    words = Words.split(pa.array([" ".join(variants)] * 2), NON_WHITESPACE)
    assert len(set(words.hashes.tolist())) == len(variants)


def test_slices_preserve_value_boundaries_and_order():
    texts = ["a" * 7, None, "", "b" * 40, "c", "d" * 9]
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts), 10)]
    assert chunks == [texts[:3], texts[3:5], texts[5:]]


def test_shared_hash_requires_distinct_owners():
    query = SharedHashQuery(np.uint64([7, 5, 7, 5, 9]), np.array([1, 1, 1, 2, 3]))
    response = np.array([False, False, True])
    assert query.resolve(response).tolist() == [False, True, False, True, True]


def test_secondary_hash_resolves_collisions():
    query = EarlierOwnerQuery(
        np.uint64([7, 7, 7]), np.uint64([1, 2, 1]), np.array([5, 6, 4])
    )
    assert query.resolve(np.zeros(2, bool)).tolist() == [True, False, False]
