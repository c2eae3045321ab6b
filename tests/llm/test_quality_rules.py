"""Quality rules against plain Python; all texts are made up for the tests."""

import random
import re

import pyarrow as pa

from stratus.llm.quality_rules import apply_quality_rules, count_texts
from stratus.llm.text_arrays import utf8

ODD = [None, "", " \n\t", "\n\n", "one", "a b c d e a b c d e", "a a a a a a", "x\nx\n\nx y\nx", "x\r\nx\nx", "Ü#ß 漢 & 漢|<>", "end\n", "w " * 40_000, "$" * 3000]


def _plain(text):
    text = text or ""
    words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "b", " ", "\n", "\t", "é", "#", "a b ", "A"], k=rng.randrange(80))) for _ in range(600)]
    assert [tuple(row[:5]) for row in count_texts(*utf8(pa.array(texts))).tolist()] == [_plain(t) for t in texts]
    assert len(count_texts(*utf8(pa.array([], pa.string())))) == 0
    assert not count_texts(*utf8(pa.array([None, ""], pa.string()))).any()


def _prose(rng, end=""):
    return " ".join(f"w{rng.randrange(4000)}{end}" for _ in range(rng.randrange(60, 200)))


def test_thresholds_follow_their_group(table):
    rng = random.Random(2)
    prose = [_prose(rng) for _ in range(400)]
    code = [_prose(rng, "&") for _ in range(400)]  # symbols are normal in this source
    junk = [_prose(rng, "###") for _ in range(20)]
    texts = prose + code + junk + ODD
    source = ["prose"] * 400 + ["code"] * 400 + ["prose"] * 20 + [None] * len(ODD)
    found = {r.doc_id: r for r in apply_quality_rules(table(texts, clash=True, source=source)).collect()}
    assert len(found) == len(texts)
    assert all(found[i].kept for i in range(800))
    assert all(not found[i].kept and "symbols" in found[i].failed for i in range(800, 820))
    for i in range(820, len(texts)):
        words, *_, repeated = _plain(texts[i])
        assert found[i].base_failed == (words < 10 or 100 * repeated > 20 * words)
        assert not (found[i].base_failed and found[i].kept)
    assert apply_quality_rules(table([])).count() == 0
