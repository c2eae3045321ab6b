"""Licence texts in documents by matching statistics over generalised suffix automata.

The templates are short notices and the paragraphs of whole licence texts.  Each
licence text has an automaton of all its runs of words.  Fed with a document's
words, it knows at each word the longest run ending there that the text has too.
Long runs that follow each other in the same template, in its order, are chained,
and a template whose chain covers enough of it is found.  A run that counts has
only three-word sequences of the text, so an automaton is fed with the stretches
of a document that are made of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import bound_batches
from stratus.llm.text_arrays import ALPHANUMERIC, mix, slices, utf8, words

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The notices by which works commonly refer to a licence; whole texts are in the folder ``licenses``.
TEMPLATES = {
    "apache": (
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
        "on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
    "cc-by": (
        "licensed under cc by nc 4.0",
        "this work is licensed under a creative commons attribution 4.0 international license",
    ),
    "gpl": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
}

#: A shorter paragraph, such as a heading, is joined to the next one.
SHORTEST_PARAGRAPH = 12
#: A run counts from so many words on, and a template is found from this covered share or number of words on.
SHORTEST_RUN = 3
COVERED = 0.8
QUOTED = 30
#: Words between two runs of a chain, in the document and in the template.
WIDEST_GAP = 10


class Automaton:
    """Suffix automaton of several word sequences; knows where in them each state's runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.own: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.own[last].append((number, at + 1))
        # A state's runs also end wherever those of longer ones do.  With the states in the
        # order of the tree of links, these places are side by side.
        longer: list[list[int]] = [[] for _ in self.link]
        for state in range(1, len(self.link)):
            longer[self.link[state]].append(state)
        self.places: list[tuple[int, int]] = []
        self.begin, self.stop = [0] * len(self.link), [0] * len(self.link)
        todo = [0]
        while todo:
            state = todo.pop()
            if state < 0:
                self.stop[~state] = len(self.places)
            else:
                self.begin[state] = len(self.places)
                self.places += self.own[state]
                todo += [~state, *longer[state]]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.own.append([])
        return len(self.link) - 1

    def _split(self, source: int, word: int) -> int:
        """The state that ``word`` leads to from ``source``, with runs no longer than one more word."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def runs(self, sequence: list[int]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Longest runs shared with a template that count: their end, their length, and where templates have them."""
        state = length = 0
        for at, word in enumerate([*sequence, -1]):
            was = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if length < was[1] >= SHORTEST_RUN:
                yield at, was[1], self.places[self.begin[was[0]] : self.stop[was[0]]]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0


def _paragraphs(text: str) -> list[str]:
    """The paragraphs and list items of a licence text."""
    out, short = [], ""
    for paragraph in re.split(r"\n\s*\n|\n(?=\s*(?:[0-9]+\.|\(?[a-z]\)|[*-])\s)", text):
        short = f"{short} {paragraph}"
        if len(re.findall(r"\w+", short)) >= SHORTEST_PARAGRAPH:
            out.append(short)
            short = ""
    return [*out[:-1], f"{out[-1]} {short}"] if out else [short]


class _Scanner:
    def __init__(self) -> None:
        sources = [(label, list(notices)) for label, notices in TEMPLATES.items()]
        for file in sorted(files("stratus.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
            sources.append((file.name.removesuffix(".txt").split("_")[0], _paragraphs(file.read_text("utf-8"))))
        self.labels = [label for label, _ in sources]
        self.known, sequences = self._words([text for _, own in sources for text in own] + list(PHRASES))
        self.phrases = list(zip(PHRASES.values(), sequences[-len(PHRASES) :]))
        self.automata, self.sizes, triples, at = [], [], {}, 0
        for k, (_, own) in enumerate(sources):
            mine = sequences[at : at + len(own)]
            at += len(own)
            self.automata.append(Automaton(mine))
            self.sizes.append(list(map(len, mine)))
            for sequence in mine:
                for x, y, z in zip(sequence, sequence[1:], sequence[2:]):
                    key = (x * len(self.known) + y) * len(self.known) + z
                    triples[key] = triples.get(key, 0) | 1 << k
        self.triples = np.array(sorted(triples))
        self.sources = np.array([triples[key] for key in self.triples.tolist()])
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.triples)] = True

    def _slot(self, triples: np.ndarray) -> np.ndarray:
        return mix(triples.astype(np.uint64)) % np.uint64(1 << 22)

    def stretches(self, number: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``source, first, end`` of words made of three-word sequences that the source has."""
        if len(number) < 3:
            return
        at = np.flatnonzero((number[:-2] >= 0) & (number[1:-1] >= 0) & (number[2:] >= 0) & (text[:-2] == text[2:]))
        key = (number[at] * len(self.known) + number[at + 1]) * len(self.known) + number[at + 2]
        maybe = self.maybe[self._slot(key)]
        at, key = at[maybe], key[maybe]
        place = np.minimum(np.searchsorted(self.triples, key), len(self.triples) - 1)
        same = self.triples[place] == key
        at, sources = at[same], self.sources[place[same]]
        for k in range(len(self.labels)):
            own = at[sources >> k & 1 > 0]
            if len(own):
                cut = np.flatnonzero(np.diff(own) > 1)
                for a, b in zip(own[np.append(0, cut + 1)].tolist(), own[np.append(cut, len(own) - 1)].tolist()):
                    yield k, a, b + 3

    @staticmethod
    def _words(texts: list[str]) -> tuple[np.ndarray, list[list[int]]]:
        found = words(*utf8(pa.array(texts)), ALPHANUMERIC)
        known, number = np.unique(found.hash, return_inverse=True)
        return known, [number[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The template word that each hash belongs to, or -1."""
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, place, -1)

    def chains(self, source: int, stretches: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, float]]:
        """First word, end, words covered and covered share of each chain in a document's stretches."""
        found: dict[tuple[int, int], tuple[int, int, int, float]] = {}  # by template and first word
        chains: dict[int, list[tuple[int, int, int, int]]] = {}  # by template: ends in document and template, words covered, first word
        for start, sequence in stretches:
            for end, length, places in self.automata[source].runs(sequence):
                end += start
                begin = end - length
                fresh: dict[int, list[tuple[int, int, int, int]]] = {}
                for template, at in places:
                    best = end, at, length, begin
                    for doc_end, end_there, total, first in chains.get(template, ()):
                        # two runs may share words where the document leaves the template
                        shared = max(0, doc_end - begin, end_there - (at - length))
                        follows = begin + shared - doc_end <= WIDEST_GAP and at - length + shared - end_there <= WIDEST_GAP
                        if shared < length and follows and total + length - shared > best[2]:
                            best = end, at, total + length - shared, first
                    fresh.setdefault(template, []).append(best)
                    if best[2] > found.get((template, best[3]), (0, 0, 0))[2]:
                        found[template, best[3]] = best[3], end, best[2], best[2] / self.sizes[source][template]
                for template, new in fresh.items():
                    chains[template] = [c for c in chains.get(template, ()) if c[0] >= end - length - WIDEST_GAP] + new
        return list(found.values())


def _quotes(chains: list[tuple[str, int, int, int, float]], n_words: int) -> list[tuple[str, int, int, float]]:
    """Label, first word, end and covered share of the chains that cover enough, in reading order.

    Licences borrow from each other, so a chain gives way where one that covers
    more words, or as many and more of its template, takes up most of its place; equal
    ones both stay.
    """
    enough = sorted((c for c in chains if c[4] >= COVERED or c[3] >= QUOTED), key=lambda c: -c[3] - c[4])
    taken = np.zeros(n_words if enough else 0)
    out: dict[tuple[int, int, str], float] = {}
    for label, first, end, covered, share in enough:
        place = taken[first:end]
        if 2 * np.count_nonzero(place > covered + share) <= end - first:
            out[first, end, label] = max(share, out.get((first, end, label), 0.0))
            np.maximum(place, covered + share, out=place)
    return [(label, first, end, min(1.0, share)) for (first, end, label), share in sorted(out.items())]


@lru_cache(maxsize=1)
def _scanner() -> _Scanner:
    return _Scanner()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = _scanner()
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for a, b in slices(offsets):
            found = words(data, offsets[a : b + 1], ALPHANUMERIC)
            number = scanner.numbers(found.hash)
            places = []  # of phrases: text, first word, label
            for label, phrase in scanner.phrases:
                here = np.ones(max(0, len(number) - len(phrase) + 1), bool)
                for k, word in enumerate(phrase):
                    here &= number[k : k + len(here)] == word
                at = np.flatnonzero(here)
                at = at[found.text[at] == found.text[at + len(phrase) - 1]]
                places += [(int(t), int(i), label) for t, i in zip(found.text[at], at)]
            by_text: dict[int, list[tuple[int, str]]] = {}
            for text, at, label in places:
                by_text.setdefault(text, []).append((at - int(found.first[text]), label))

            stretches: dict[int, dict[int, list[tuple[int, list[int]]]]] = {}
            for source, x, y in scanner.stretches(number, found.text):
                text = int(found.text[x])
                stretches.setdefault(text, {}).setdefault(source, []).append((x - int(found.first[text]), number[x:y].tolist()))

            for text, n_words in enumerate(np.diff(found.first).tolist()):
                own = by_text.get(text, [])
                chains = [(scanner.labels[k], *chain) for k, parts in stretches.get(text, {}).items() for chain in scanner.chains(k, parts)]
                quotes = _quotes(chains, n_words)
                base = {label for _, label in own}
                rows.append((
                    n_words, len(own), min((at for at, _ in own), default=None), max((at for at, _ in own), default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | {quote[0] for quote in quotes})),
                    1.0 if own else min(1.0, max((chain[4] for chain in chains), default=0.0)), quotes,
                ))
        columns = list(zip(*rows)) or [()] * len(_KINDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, _KINDS.values()))], ["doc_id", *_KINDS]
        )


_KINDS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "quotes": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())])),
}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences that its text names or quotes.

    ``n_words`` counts runs of letters and digits.  ``n_base`` counts places of the
    phrases in :data:`PHRASES`, ``first_word`` and ``last_word`` are where the
    first and the last of them begin (null without one), ``base_labels`` their
    labels.  ``labels`` adds those of templates of which a chain of common runs
    covers at least 80% or 30 words.  ``score`` is the best covered share, and 1 with a phrase.
    ``quotes`` has the place of each such chain, from its first word to the one after
    its last, and the covered share of its template.
    A null text counts as empty; other columns of ``docs`` are ignored.
    """
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "quotes array<struct<label:string,first_word:long,end_word:long,covered:double>>",
    )
