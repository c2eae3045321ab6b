"""Language identification by bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams that are typical of it.  The
filters lie across one array: a place holds a bit for each language, so the
places of an n-gram, combined by AND, give all languages that contain it at once.
A text's n-grams are counted for each language, the counts are corrected for the
filter's share of false positives, and the largest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import bound_batches, return_memory
from stratus.llm.text_arrays import mix, slices, utf8

#: What a text without letters is in.
UNDETERMINED = "und"
#: About so many texts of each language are learned from, and so many n-grams kept.
TRAINING_TEXTS = 20_000
TYPICAL_GRAMS = 20_000
_PLACES_BITS, _HASHES, _GRAM = 19, 2, 4


def _letters(data: np.ndarray) -> np.ndarray:
    """Small ASCII and Latin letters as they are, capitals as small ones, other ASCII signs as spaces."""
    out = data.copy()
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[capital] |= 0x20
    out[(out < 97) | ((out > 122) & (out < 128))] = 32
    return out


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes with at most an end that is a space, as numbers, and the text of each."""
    # each text is set between spaces, so that its first and last letters count as such
    n = len(offsets) - 1
    padded = np.full(len(data) + 2 * n, 32, np.uint8)
    shift = 2 * np.repeat(np.arange(n), np.diff(offsets)) + 1
    padded[np.arange(len(data)) + shift] = _letters(data)
    if len(padded) < _GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    wide = padded.astype(np.uint32)
    gram = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    blank = padded == 32
    whole = ~blank[1:-2] & ~blank[2:-1]
    at = np.flatnonzero(whole)
    return gram[at], np.searchsorted(offsets + 2 * np.arange(n + 1), at, "right") - 1


@dataclass
class LanguageFilters:
    """Languages, the array of their bits (a row of 64-bit words a place) and their shares of false positives."""

    languages: list[str]
    bits: np.ndarray
    false_share: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilters:
        bits = np.zeros((1 << _PLACES_BITS, max(1, -(-len(languages) // 64))), np.uint64)
        false_share = np.zeros(len(languages))
        for i, own in enumerate(grams):
            mark = np.uint64(1 << i % 64)
            for place in cls.places(own):
                bits[place, i // 64] |= mark
            false_share[i] = ((bits[:, i // 64] & mark) > 0).mean() ** _HASHES
        return cls(languages, bits, false_share)

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        hashed = mix(grams.astype(np.uint64))
        return [((hashed >> np.uint64(_PLACES_BITS * k)) & np.uint64((1 << _PLACES_BITS) - 1)).astype(np.int64) for k in range(_HASHES)]

    def decide(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language and its share of all languages' corrected counts."""
        n = len(offsets) - 1
        if not self.languages:
            return np.zeros(n, np.int64), np.zeros(n)
        grams, text = _grams(data, offsets)
        first, second = self.places(grams)
        found = self.bits[first] & self.bits[second]
        total = np.bincount(text, minlength=n)
        counts = np.stack([
            np.bincount(text[(found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) > 0], minlength=n) for i in range(len(self.languages))
        ])
        false = self.false_share[:, None]
        counts = np.maximum(0, (counts - false * total) / (1 - false))
        every = counts.sum(axis=0)
        return counts.argmax(axis=0), counts.max(axis=0) / np.where(every > 0, every, 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        lang, (data, offsets) = codes.indices.to_numpy(zero_copy_only=False).astype(np.uint64), utf8(batch.column("text"))
        keys = [np.zeros(0, np.uint64)]
        counts = [np.zeros(0, np.int64)]
        for a, b in slices(offsets):
            grams, text = _grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            key, n = np.unique(lang[a:b][text] << np.uint64(32) | grams, return_counts=True)
            keys.append(key)
            counts.append(n)
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [codes.dictionary.take(pa.array((key >> np.uint64(32)).astype(np.int64))), pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
            ["lang", "gram", "n"],
        )


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Filters learned from the rows of ``docs`` that have a text and a language.

    Of languages with more than ``TRAINING_TEXTS`` texts a share is drawn by hash,
    so that the same rows always give the same filters.  An n-gram is typical of a
    language if it is more frequent there than on average over the languages.  The
    first language is the most frequent one.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    large = {lang: int(n) for lang, n in sizes.items() if n > TRAINING_TEXTS}
    if large:
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
        share = F.element_at(F.create_map(*(F.lit(x) for lang, n in large.items() for x in (lang, TRAINING_TEXTS / n))), F.col("lang"))
        rows = rows.where(drawn < F.coalesce(share, F.lit(1.0)))
    counts = rows.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    average = F.sum("share").over(Window.partitionBy("gram")) / max(1, len(sizes))
    by_use = Window.partitionBy("lang").orderBy(F.desc("share"), "gram")
    typical = (
        counts.withColumn("share", share).withColumn("average", average).where("share > average")
        .withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= TYPICAL_GRAMS).select("lang", "gram")
    ).toPandas()
    languages = list(sizes)
    return LanguageFilters.build(languages, [typical.gram[typical.lang == lang].to_numpy(np.int64) for lang in languages])


def language(text: Column, filters: LanguageFilters) -> Column:
    """A struct ``lang, score`` for each text.

    A null text and one without a letter are :data:`UNDETERMINED` with score 0.  A
    text whose n-grams no filter knows gets the most frequent language, also with
    score 0.  The score is the language's share of all corrected counts.
    """

    @F.arrow_udf("lang string, score double")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            data, offsets = utf8(column)
            langs, scores = [], []
            for a, b in slices(offsets):
                part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                best, score = filters.decide(part, cuts)
                small = np.concatenate([[0], np.cumsum(((part | 0x20) >= 97) & ((part | 0x20) <= 122))])[cuts]
                for i, sure in enumerate((small[1:] > small[:-1]).tolist()):
                    if filters.languages and (sure or any(map(str.isalpha, part[cuts[i] : cuts[i + 1]].tobytes().decode()))):
                        langs.append(filters.languages[best[i]])
                        scores.append(float(score[i]))
                    else:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
        return_memory()

    return identify(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``; its other columns are ignored."""
    bound_batches(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("doc_id"), language(F.col(text_col), filters).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
