from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from medalake.llm.words import hash_words, normalize_word_spacing, split_words

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x00\x08\x0e\x1f\x85\xa0aé",
    "abcdefg",
    "abcdefgh",
    "x" * 23,
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
    )
)
def test_word_tokenizers_split_only_on_ascii_whitespace(texts):
    expected = [text.encode().split() for text in texts]
    words = [word for doc_words in expected for word in doc_words]
    array = pa.array(["left out", *texts])[1:]
    encoded, hashed, (normalized, offsets) = (
        split_words(array),
        hash_words(array),
        normalize_word_spacing(array),
    )
    assert (
        encoded.counts.tolist()
        == hashed.counts.tolist()
        == [len(doc_words) for doc_words in expected]
    )
    assert [
        word.encode() for word in encoded.vocabulary.take(encoded.codes).to_pylist()
    ] == words
    assert (
        len(set(zip(words, hashed.codes))) == len(set(hashed.codes)) == len(set(words))
    )
    assert [normalized[start:stop] for start, stop in pairwise(offsets)] == [
        w + b" " for w in words
    ]
