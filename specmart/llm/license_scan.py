"""License notices found by matching texts against marked-up templates.

A template is a notice in which `[[...]]` encloses optional wording and
`{{n}}` stands for up to n replaceable words (names, years).  It is compiled
into an automaton over words: a state per mandatory or optional word, jumps over
optional regions and loops for replaceable ones.  A text carries the license
where the automaton reaches its end, so all mandatory wording must match
exactly and in order.

Beside the templates, short phrases name a license directly.  A phrase is found
wherever its words stand consecutively.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  Defined results: a null or empty text has no words, no label and score 0.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from specmart.llm.common import in_slices, read_documents, text_or_empty

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Public license notices with their optional and replaceable parts marked; a license
# with several usual notices has a template for each.
TEMPLATES = {
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of
        this software and associated documentation files [[the software]] to deal in the software
        without restriction including without limitation the rights to use copy modify merge
        publish distribute sublicense and or sell copies of the software""",
    "apache-2": """licensed under the apache license version 2 0 [[the license]]
        [[you may not use this file except in compliance with the license]]""",
    "isc": """permission to use copy modify and [[or]] distribute this software for any purpose with or
        without fee is hereby granted [[provided that the above copyright notice and this permission
        notice appear in all copies]]""",
    "bsd": """redistribution and use in source and binary forms with or without modification are
        permitted provided that the following conditions are met""",
    "gpl-3": (
        """licensed under the [[terms of the]] gnu general public license [[as published by the
        free software foundation]] [[either]] version 3""",
        """redistribute it and or modify it under the terms of the gnu general public license
        [[as published by the free software foundation]] [[either]] version 3""",
    ),
    "gpl-2": (
        """licensed under the [[terms of the]] gnu general public license [[as published by the
        free software foundation]] [[either]] version 2""",
        """redistribute it and or modify it under the terms of the gnu general public license
        [[as published by the free software foundation]] [[either]] version 2""",
    ),
    "mpl-2": """this source code form is subject to the terms of the mozilla public license v 2 0""",
    "cc-by": """licensed under a creative commons attribution {{2}} international license""",
    "all-rights-reserved": """copyright [[c]] {{6}} all rights reserved""",
}

# Bytes that belong to words stay (A-Z in lower case), every other byte parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


class TemplateAutomaton:
    """Word automaton of one template: per state the words read and jumps taken."""

    def __init__(self, template: str):
        self.reads: list[tuple[bytes | None, int]] = []  # word (None: any) and next state
        self.jumps: dict[int, list[int]] = {}
        optional_from: int | None = None
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            here = len(self.reads)
            if part == "[[":
                optional_from = here
            elif part == "]]":
                self.jumps.setdefault(optional_from, []).append(here)
            elif part.startswith("{{"):
                n = int(part[2:-2])
                for k in range(n):
                    self.jumps.setdefault(here + k, []).append(here + n)
                    self.reads.append((None, here + k + 1))
            else:
                self.reads.append((part.encode(), here + 1))
        self.end = len(self.reads)
        # The mandatory words before the first marked region find the starts.
        opening = re.split(r"\[\[|\{\{", template)[0].split()
        self.opening = b" " + " ".join(opening).encode() + b" "

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.jumps.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def accepts(self, text: bytes) -> bool:
        """Whether all mandatory wording matches from some start.

        ``text`` holds words with one space before and after each.
        """
        at = text.find(self.opening)
        while at >= 0:
            states, place = self._closure({0}), at + 1
            while states and self.end not in states:
                stop = text.find(b" ", place)
                if stop < 0:
                    break
                word = text[place:stop]
                states = self._closure(
                    {self.reads[s][1] for s in states if self.reads[s][0] in (None, word)}
                )
                place = stop + 1
            if self.end in states:
                return True
            at = text.find(self.opening, at + 1)
        return False


@cache
def automata() -> dict[str, list[TemplateAutomaton]]:
    each = {label: (t,) if isinstance(t, str) else t for label, t in TEMPLATES.items()}
    return {label: [TemplateAutomaton(template) for template in templates] for label, templates in each.items()}


def normal_words(text: str) -> tuple[bytes, int]:
    """The text's words with one space around each, and their number."""
    words = text.encode().translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" ", len(words)


def _places(text: bytes, phrase: str) -> list[int]:
    """Byte offsets of the spaces before each occurrence of a phrase."""
    wanted, found = b" " + phrase.encode() + b" ", []
    at = text.find(wanted)
    while at >= 0:
        found.append(at)
        at = text.find(wanted, at + 1)
    return found


def scan_text(text: str) -> tuple:
    joined, n_words = normal_words(text)
    places = {phrase: _places(joined, phrase) for phrase in PHRASES}
    starts = [at for found in places.values() for at in found]
    base = {PHRASES[phrase] for phrase, found in places.items() if found}
    matched = {label for label, each in automata().items() if any(a.accepts(joined) for a in each)}
    word_at = lambda place: joined.count(b" ", 0, place)
    labels = base | matched
    # A full template match is certain; a phrase alone may quote a license.
    score = 1.0 if matched else 0.7 if base else 0.0
    return (
        n_words,
        len(starts),
        word_at(min(starts)) if starts else None,
        word_at(max(starts)) if starts else None,
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        score,
    )


LICENSE_COLUMNS = {
    "n_words": "Int64",
    "n_base": "Int64",
    "first_word": "Int64",
    "last_word": "Int64",
    "base_labels": "object",
    "labels": "object",
    "score": "float64",
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Phrase counts, places and license labels of every whole text."""

    def scan(part: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame([scan_text(t) for t in part.text], columns=list(LICENSE_COLUMNS))
        out = out.astype(LICENSE_COLUMNS)
        out.insert(0, "doc_id", part.doc_id.to_numpy())
        return out

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInPandas(
        in_slices(scan),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of the whole corpus."""
    return scan_licenses(read_documents(spark, data_dir))
