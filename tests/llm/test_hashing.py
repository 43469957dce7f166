import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tillsight.llm.hashing import group_hashes, chunk_texts, word_hashes

TEXTS = st.lists(st.text("aAbé \t\n\x0b\x00\x1c ", max_size=40), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = word_hashes(pa.array([text.encode() for text in texts]))
    words_per_text = [split_words(text, lower=True) for text in texts]
    assert counts.tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(sum(words_per_text, []), hashes.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_contain_each_text_exactly_once(texts, size):
    assert [
        text
        for chunk in chunk_texts(pa.array(texts), size)
        for text in chunk.to_pylist()
    ] == texts


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_group_hashes_distinguishes_low_bit_differences(values):
    hashes = np.array(values, np.uint64)
    sort_order, first_indices, counts = group_hashes(hashes)
    assert (
        hashes[sort_order].tolist()
        == np.repeat(hashes[first_indices], counts).tolist()
        == sorted(values)
    )
    assert len(first_indices) == len(set(values))
