"""Quality rules whose thresholds follow each language and source.

A text of code and a text of prose differ in what is normal, so no cutoff is fixed
for all.  Every document is measured once.  Quantile sketches of each measure are
built for each language and source; they merge, so that a group with few documents
takes the sketch of its language, or of the whole corpus.  A document fails a rule if
its measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import bound_batches, stored
from stratus.llm.text_arrays import SPACED, mix, slices, span_hashes, utf8, words

#: Words in a window that may repeat.
WINDOW = 5
#: Measures by which documents are judged, as expressions of the counts, with the least
#: spread that counts: differences below it are normal in any group.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02),
    "marks": ("n_marks / n_words", 0.05),
    "capitals": ("n_capitals / n_words", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.045),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
    "word_length": ("word_chars / n_words", 0.5),
}
#: A measure is too high beyond the upper quartile plus this many times the spread between the quartiles.
FENCE = 4.0
#: A group with fewer documents has no thresholds of its own.
LEAST_DOCUMENTS = 200

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_MARKS = _members(b"!?;:\"()[]{}=+~^_/\\@")
_CAPITALS = _members(bytes(range(65, 91)))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often the text ``owner`` has each hash, and whether it is the first of its kind there."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leading = np.zeros(len(keys), bool)
    leading[first] = True
    return count[which], leading


def count_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``_COUNTS`` for each text."""
    out = np.zeros((len(offsets) - 1, len(_COUNTS)), np.int64)
    factors = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    for a, b in slices(offsets):
        part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        found, texts = words(part, cuts, SPACED, fold_case=False), b - a
        n = len(found.hash)

        def inside(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])

        windows = np.zeros(max(0, n - WINDOW + 1), np.uint64)
        for k in range(WINDOW if len(windows) else 0):
            windows += found.hash[k : k + len(windows)] * factors[k]
        whole = np.flatnonzero(found.text[: len(windows)] == found.text[WINDOW - 1 :])  # not over the end of a text
        again = whole[_repeats(found.text[whole], mix(windows[whole]))[0] > 1]
        cover = np.zeros(n + 1, np.int64)
        cover[again] += 1
        cover[again + WINDOW] -= 1

        breaks = np.flatnonzero(part == 10)
        begin = np.unique(np.concatenate([cuts[:-1][np.diff(cuts) > 0], breaks + 1]))
        begin = begin[begin < len(part)]
        end = np.append(begin, len(part))[1:]
        end = end - (part[end - 1] == 10)  # the line without its break
        line_words = np.diff(np.searchsorted(found.start, np.append(begin, len(part))))
        begin, end = begin[line_words > 0], end[line_words > 0]
        line_text = np.searchsorted(cuts, begin, "right") - 1
        leading = _repeats(line_text, span_hashes(part, begin, end, fold_case=False))[1]

        lead = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        out[a:b] = np.stack([
            np.diff(found.first),
            np.bincount(found.text, lead[found.end] - lead[found.start], texts),
            inside(_SYMBOLS[part]),
            np.bincount(line_text[~leading], minlength=texts),
            np.bincount(found.text[np.cumsum(cover)[:-1] > 0], minlength=texts),
            np.bincount(line_text, minlength=texts),
            inside(_MARKS[part]),
            inside(_CAPITALS[part]),
        ], axis=1)
    return out


def counted(text: Column) -> Column:
    """A struct of the counts that the rules need; null and empty texts have zeros."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.StructArray.from_arrays([pa.array(c) for c in count_texts(*utf8(column)).T], _COUNTS)

    return count(text)


def learn_thresholds(measured: DataFrame, fence: float = FENCE, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source`` and the highest accepted value of each rule, for each language and source in ``measured``.

    Sketches hold a bounded number of values whatever the size of a group.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(rule).alias(rule) for rule in RULES)
    )
    own = stored(own, "sketches")

    def merged(*keys: str) -> DataFrame:
        return own.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(rule).alias(rule) for rule in RULES)
        )

    by_language = merged("lang").alias("language")
    everything = merged().alias("everything")
    groups = own.alias("own").join(by_language, F.col("own.lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(everything))  # one row

    def threshold(rule: str) -> Column:
        sketch = F.when(F.col("own.n") >= least, F.col(f"own.{rule}")).when(
            F.col("language.n") >= least, F.col(f"language.{rule}")
        ).otherwise(F.col(f"everything.{rule}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + fence * F.greatest(high - low, F.lit(RULES[rule][1]))).alias(f"most_{rule}")

    return groups.select("own.lang", "own.source", *(threshold(rule) for rule in RULES))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts of every document of ``docs``, whether it fails the fixed rules, and whether it is kept.

    ``failed`` lists the adaptive rules that the document breaks.  The fixed rules ask
    for ten words, and for at most a fifth of them in repeated windows of five; what
    fails them is never kept and doesn't shape the thresholds.  Null and empty texts
    fail.  A null language or source is a group like others.  Each row is judged by
    itself, so equal rows of a group are judged alike; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"), counted(F.col(text_col)).alias("c")
    ).select("doc_id", "lang", "source", "c.*")
    found = found.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    measured = stored(found, "measured").withColumns(
        {rule: F.when(F.col("n_words") > 0, F.expr(share)).otherwise(0.0).cast("double") for rule, (share, _) in RULES.items()}
    )
    limits = stored(learn_thresholds(measured.where("not base_failed")), "thresholds").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    judged = measured.join(limits, reduce(and_, (F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in ("lang", "source"))), "left")
    broken = F.array_compact(F.array(*(F.when(F.col(rule) > F.col(f"most_{rule}"), F.lit(rule)) for rule in RULES)))
    return judged.withColumn("failed", broken).select(
        "doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"
    )
