"""Suffix order, common prefixes and groups against plain comparisons."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickdepth.llm.suffixes import _words, common_prefixes, repeated_windows, sorted_suffixes

DEPTH = 12
TEXTS = st.one_of(
    st.binary(min_size=1, max_size=80),
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"a" * 20, b"abcabcabcabcabc"]), min_size=1, max_size=30).map(b"".join),
)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_suffix_order(text):
    data = np.frombuffer(text, np.uint8)
    words = _words(data)
    found = sorted_suffixes(data, words, DEPTH)
    assert sorted(found) == list(range(len(text)))
    prefixes = [text[place : place + DEPTH].ljust(DEPTH, b"\0") for place in found]
    assert prefixes == sorted(prefixes)
    shared = [
        len(os.path.commonprefix([text[a : a + DEPTH], text[b : b + DEPTH]])) for a, b in zip(found, found[1:], strict=False)
    ]
    assert common_prefixes(found, words, DEPTH).tolist() == [0, *shared]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_equal_strings_form_one_group(text):
    data = np.frombuffer(text, np.uint8)
    whole = np.arange(len(text)) + 5 <= len(text)
    places, groups = repeated_windows(data, whole, 5)
    strings = {}
    for place, group in zip(places.tolist(), groups.tolist(), strict=True):
        strings.setdefault(group, set()).add(text[place : place + 5])
    assert sorted(places) == np.flatnonzero(whole).tolist()
    assert all(len(one) == 1 for one in strings.values())
    assert len(strings) == len({text[place : place + 5] for place in places})
