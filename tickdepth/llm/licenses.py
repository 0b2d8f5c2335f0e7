"""Licence scans: find licence phrases and passages of licence notices in whole texts.

The words of all phrases and notices form a suffix automaton.  Reading a text
through it gives the longest licence run ending at every word; long runs of the
same notice that follow each other closely are chained into one covered span.
Related licences share most of their words, so a span only counts if it has the
words that tell its licence apart, and of overlapping spans the best covered stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickdepth.llm.automaton import SuffixAutomaton
from tickdepth.llm.license_texts import full_texts
from tickdepth.llm.text import plain_words, text_bytes

#: Phrases that name a licence by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU = [
    ("gpl", "General", ("1", "2", "3")),
    ("lgpl", "Library General", ("2",)),
    ("lgpl", "Lesser General", ("2", "2.1", "3")),
    ("agpl", "Affero General", ("3",)),
]
_CREATIVE_COMMONS = {
    "cc-by": ("Attribution",),
    "cc-by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "cc-by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "cc-by-nc": ("Attribution-NonCommercial",),
    "cc-by-nc-sa": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "cc-by-nc-nd": (
        "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
        "Attribution-NonCommercial-No Derivative Works",
    ),
}
_EDITIONS = ("2.0 Generic", "2.5 Generic", "3.0 Unported", "4.0 International")

#: Notices and full texts of common licences, with the label of the licence.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use "
    "this file except in compliance with the License": "mpl-1.1",
    "GNU Affero General Public License Version 3, 19 November 2007": "agpl-3",
    **{
        notice.format(name=f"GNU {name} Public License", version=version): f"{family}-{version}"
        for family, name, versions in _GNU
        for version in versions
        for notice in (
            "This work is licensed under the {name}, version {version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation, either version {version} of the License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "version {version} as published by the Free Software Foundation",
        )
    },
    **{
        f"This work is licensed under the Creative Commons {name} {edition} License": label
        for label, names in _CREATIVE_COMMONS.items()
        for name in names
        for edition in _EDITIONS
    },
    **full_texts(),
}

_ANY_TERM = "(?! (?:non ?commercial|share ?alike|no ?deriv))"
_NC, _SA, _ND = " non ?commercial", " share ?alike", r" no ?deriv\w*(?: works)?"

#: Expressions over plain words that a notice of a licence must all match, where related licences exist.
MARKS = {
    "apache-2": ("apache license (?:version )?2",),
    "mpl-1.1": (r"mozilla public license (?:v|version) 1 1\b",),
    "mpl-2": (r"mozilla public license (?:v|version) 2\b",),
    "gpl-1": ("gnu general public license", r"version 1\b"),
    "gpl-2": ("gnu general public license", r"version 2\b(?! 1)"),
    "gpl-3": ("gnu general public license", r"version 3\b"),
    "lgpl-2": ("gnu (?:library|lesser) general public license", r"version 2\b(?! 1)"),
    "lgpl-2.1": ("gnu lesser general public license", r"version 2 1\b"),
    "lgpl-3": ("gnu lesser general public license", r"version 3\b"),
    "agpl-3": ("gnu affero general public license", r"version 3\b"),
    "cc-by": (f"commons attribution{_ANY_TERM}",),
    "cc-by-sa": (f"commons attribution{_SA}{_ANY_TERM}",),
    "cc-by-nd": (f"commons attribution{_ND}{_ANY_TERM}",),
    "cc-by-nc": (f"commons attribution{_NC}{_ANY_TERM}",),
    "cc-by-nc-sa": (f"commons attribution{_NC}{_SA}{_ANY_TERM}",),
    "cc-by-nc-nd": (f"commons attribution{_NC}{_ND}{_ANY_TERM}",),
}


class _Texts:
    """Labels and words of phrases and notices, and the suffix automaton over all of them."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], long_match: int):
        self.phrases = [(label, plain_words(phrase.encode())) for phrase, label in phrases.items()]
        self.notices = [(label, plain_words(notice.encode())) for notice, label in notices.items()]
        self.long_match = long_match
        self.automaton = SuffixAutomaton(
            [(("phrase", i), words) for i, (_, words) in enumerate(self.phrases)]
            + [(("notice", i), words) for i, (_, words) in enumerate(self.notices)]
        )
        self._places: dict[int, dict[tuple, list[int]]] = {}

    def covered(self, notice: int, words: list[bytes]) -> int:
        """How many words of a notice occur in ``words`` in the notice's order, in runs of ``long_match`` or more.

        Each word of the notice counts once, so a repeated fragment covers no more than a single one.
        """
        own, size = self.notices[notice][1], self.long_match
        places = self._places.get(notice)
        if places is None:
            places = self._places[notice] = {}
            for place in range(len(own) - size + 1):
                places.setdefault(tuple(own[place : place + size]), []).append(place)
        total = position = reached = 0
        while position <= len(words) - size:
            found = places.get(tuple(words[position : position + size]), ())
            following = bisect_left(found, reached)
            if following == len(found):
                position += 1
                continue
            begun = reached = found[following]
            while reached < len(own) and position < len(words) and own[reached] == words[position]:
                reached += 1
                position += 1
            total += reached - begun
        return total


def _best_covered(spans: list[dict]) -> list[dict]:
    """The spans without those that overlap a better covered one, or a longer one covered as well."""
    kept = []
    for span in sorted(spans, key=lambda span: (-span["coverage"], span["first"] - span["last"])):
        if all(span["last"] < other["first"] or other["last"] < span["first"] for other in kept):
            kept.append(span)
    return sorted(kept, key=lambda span: span["first"])


def licence_scan(
    text: str | Column,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    long_match: int = 5,
    max_gap: int = 5,
    min_coverage: float = 0.6,
) -> Column:
    """Licences found in a text column.

    The result is a struct: ``n_words``; ``places``, one struct of ``first``
    (start word, from 0) and ``label`` for every occurrence of a phrase;
    ``spans``, one struct of ``first``, ``last``, ``label`` and ``coverage`` for
    every chain of matches of at least ``long_match`` words of a notice, at most
    ``max_gap`` words apart, that covers ``min_coverage`` of the notice's words in
    their order, each counted once, has its licence's ``MARKS`` and overlaps no
    better covered one; and ``score``, 1 where a phrase occurs and else the best coverage of a
    notice.  Null and empty texts have no words and score 0.
    """
    place = pa.struct([("first", pa.int64()), ("label", pa.string())])
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("coverage", pa.float64())])
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("spans", pa.list_(span)), ("score", pa.float64())])

    @F.arrow_udf(
        "struct<n_words:bigint,places:array<struct<first:bigint,label:string>>,"
        "spans:array<struct<first:bigint,last:bigint,label:string,coverage:double>>,score:double>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Texts(phrases, notices, long_match)
        automaton = known.automaton
        shortest = min([long_match, *(len(words) for _, words in known.phrases)])

        def read(value: bytes | None) -> dict:
            words = plain_words(value)
            places, chains, best = [], {}, 0.0
            for position, length, state in automaton.matches(words, shortest):
                for (source, i), whole in automaton.completed(state, length):
                    if source == "phrase":
                        places.append({"first": position - whole + 1, "label": known.phrases[i][0]})
                counted: set = set()
                while length >= long_match:  # shorter endings of the match can be in more notices
                    for source, i in automaton.owners[state] - counted:
                        if source == "phrase":
                            continue
                        first, chain = position - length + 1, chains.setdefault(i, [])
                        if chain and first <= chain[-1][1] + max_gap + 1:
                            opened, last, covered = chain[-1]
                            chain[-1] = (min(opened, first), position, covered + position - max(last, first - 1))
                        else:
                            chain.append((first, position, length))
                    counted |= automaton.owners[state]
                    state = automaton.link[state]
                    length = automaton.length[state]
            # The words that a chain matched are at least those of the notice that it covers.
            bounds = sorted(
                ((matched / len(known.notices[i][1]), i, first, last) for i, chain in chains.items() for first, last, matched in chain),
                reverse=True,
            )
            spans = []
            for bound, i, first, last in bounds:
                if bound < min_coverage and bound <= best:
                    break
                label, notice = known.notices[i]
                coverage = known.covered(i, words[first : last + 1]) / len(notice)
                best = max(best, coverage)
                if coverage < min_coverage:
                    continue
                near = b" ".join(words[first : last + 1 + max_gap]).decode("utf-8", "replace")
                if all(re.search(mark, near) for mark in MARKS.get(label, ())):
                    spans.append({"first": first, "last": last, "label": label, "coverage": coverage})
            spans = _best_covered(spans)
            return {"n_words": len(words), "places": places, "spans": spans, "score": 1.0 if places else best}

        for texts in batches:
            yield pa.array([read(value.as_py()) for value in texts], kind)

    return scan.asNondeterministic()(text_bytes(text))
