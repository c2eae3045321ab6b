"""Alignment of two tokenizers against the libraries' own ids of whole texts; all texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratus.llm.byte_bpe import Vocabulary
from stratus.llm.token_alignment import align_tokenizers, shared_cuts

SIGNS = ["a", "B", "the ", " ing", "'s", "'ll", "  ", "   ", "\n", "\r\n", " \n ", "\t", "é", "漢", "12", "-", "...", "\x1c", "<|endoftext|>", "<s>", "<0x0A>", "'", "😀", " ", "　", " ", "\u0085", "à "]


def _expected(texts):
    """Ids, groups, links and counts by comparing all token ends of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    bytes_a, rows, counts = Vocabulary(f"{folder}/byte_bpe_50k.json").bytes, [], Counter()

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        own = [[bytes_a[i] for i in ids[0]], [piece(i) for i in ids[1]]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in own):
            rows.append(([], [], "", []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in own]
        links = [(x, y) for x, e, t in zip(ids[0], ends[0], own[0]) for y, f, u in zip(ids[1], ends[1], own[1]) if e - len(t) < f and f - len(u) < e]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids[k], ends[k]) if start < e <= cut) for k in (0, 1)))
            start = cut
        rows.append((*ids, ";".join(groups), links))
        counts.update(set(links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [
        (len(x), len(y), g.count(";") + bool(g), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), g)
        for x, y, g, links in rows
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_alignment_equals_all_pairs_of_tokens(table, seed):
    rng = random.Random(seed)
    texts = [None, "", " ", "  ", "x", "same words", "same words", "it ▁ rewrites", "x" * 3000, "naïve café costs 12.50 "]
    texts += ["".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(300)]
    found = {r.doc_id: r for r in align_tokenizers(table(texts, clash=True)).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for i, row in enumerate(_expected(texts)):
        assert tuple(found[i][n] for n in names) == row, texts[i]


def test_no_texts(table):
    assert align_tokenizers(table([])).count() == 0
    assert [tuple(r)[1:] for r in align_tokenizers(table([None, ""])).collect()] == [(0,) * 6 + ("",)] * 2


def test_shared_cuts_of_random_ends():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sides, base = [[], []], 0
        first = [0]
        for _ in range(5):
            base += int(rng.integers(20, 400))
            for side in sides:
                side += sorted({base - int(x) for x in rng.integers(1, 20, 12)} | {base})
            first.append(len(sides[0]))
        a, b = map(np.array, sides)
        assert (shared_cuts(a, b, np.array(first)) == np.isin(a, b)).all()
