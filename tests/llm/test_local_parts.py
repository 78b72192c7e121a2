"""The parts of the corpus operators that run inside a task, against plain versions (all texts are made up)."""

import os
import random

import numpy as np
import xxhash

from clinicstar.llm import kneser_ney, packing, simhash, spherical_filters, toxicity
from clinicstar.llm.tree_bpe import WordBpe, join_all


def test_joined_parts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    rng = random.Random(3)
    alphabets = ["abcdeé'st ", "ab", "don't 12 !!'s ??", "é̀ä b", "각한국 어", "<|endoftext|> x", "İıΣς Ω", "\t\n x"]
    for _ in range(400):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 300)))
        cuts = sorted(rng.randint(0, len(text)) for _ in range(rng.choice([0, 1, 3, 7])))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        want = bpe.library.encode(text, add_special_tokens=False).ids
        assert join_all([(p, bpe.encode(p)) for p in parts], bpe.encode, bpe.widths).tolist() == want
        assert bpe.decode(np.array(want)) == bpe.library.decode(want, skip_special_tokens=False)


def test_simhash_is_the_majority_of_shingle_hashes():
    for text in ("", " \t", "One two", "The cat sat on the MAT the cat sat on", "é È a b c"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.simhash(text, 4) == want


def test_packed_sequences_hold_every_token_once_without_padding():
    rng = random.Random(5)
    packer, lengths, found = packing.Packer((64, 32, 16)), [rng.choice([1, 3, 20, 63, 64, 65, 500]) for _ in range(300)], []
    for doc, length in enumerate(lengths):
        found += packer.add(doc, length)
    found += packer.fill()
    sizes = [sum(n for _, _, n in s) for s in found]
    assert all(size & (size - 1) == 0 and size <= 64 for size in sizes) and sum(size < 16 for size in sizes) <= 4
    pieces = sorted(p for s in found for p in s)
    at = {}
    for doc, start, length in pieces:
        assert start == at.get(doc, 0) and length > 0
        at[doc] = start + length
    assert at == dict(enumerate(lengths))


def test_every_tier_packs_its_own_documents():
    packer = packing.Packer((64, 32, 16))
    alone = [s for doc, length in enumerate([130] + [40] * 5 + [20] * 20 + [10] * 40) for s in packer.add(doc, length)]
    found = list(packer.fill())
    assert alone == [[(0, 0, 64)], [(0, 64, 64)]]
    sizes = [sum(n for _, _, n in s) for s in found]
    assert sizes == sorted(sizes, reverse=True) and sizes.count(64) == 5 and sizes.count(32) > 10 and sizes.count(16) > 5
    # Each long window holds one long document and fills up with shorter ones.
    assert all(s[0][2] == 40 and all(n <= 20 for _, _, n in s[1:]) for s in found[:5])


def test_segments_are_the_maximal_ones():
    def plain(scores, lo, hi):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)]
        best = max(spans, default=(0, 0, 0, 0), key=lambda s: (s[0], s[1]))
        if best[0] <= 0:
            return []
        return plain(scores, lo, best[2]) + [(best[2], best[3] - 1)] + plain(scores, best[3], hi)

    rng = random.Random(7)
    for _ in range(200):
        # Random fractions leave no ties.
        scores = [rng.choice([-1, 1]) * (rng.randint(1, 9) + rng.random()) for _ in range(rng.randint(0, 12))]
        got = toxicity.maximal_segments([(i, i, s) for i, s in enumerate(scores)])
        assert [(a, b) for a, b, _ in got] == plain(scores, 0, len(scores))


def test_close_vectors_share_a_cap():
    rng = np.random.default_rng(11)
    codes = [spherical_filters.ProductCode(64, 256, seed=i) for i in range(spherical_filters.CODES)]
    a = rng.standard_normal((400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    turn = rng.standard_normal((400, 64))
    turn -= (turn * a).sum(1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    shared = [len(np.intersect1d(x, y)) > 0 for x, y in zip(
        spherical_filters.caps_of(a, codes), spherical_filters.caps_of(b, codes))]
    assert np.mean(shared) >= 0.99


def test_thresholds_leave_the_wanted_number_of_caps():
    rng = np.random.default_rng(3)
    first, second = rng.standard_normal((5, 40)), np.sort(rng.standard_normal((5, 40)), axis=1)
    sums = np.sort([(a[:, None] + b).ravel() for a, b in zip(first, second)], axis=None)
    for wanted in (1, 60, 4000):
        assert (sums > spherical_filters._sum_exceeded(first, second, wanted)).sum() in (wanted, wanted + 1)


def test_words_of_a_long_text_do_not_depend_on_blocks(monkeypatch):
    text = "It is the  Cat's 2nd life, 你好 ไทย \n" * 20 + "end" * 30 + " "
    whole = kneser_ney._words(text, kneser_ney._word_signs())
    for block in (1, 7, 50):
        monkeypatch.setattr(kneser_ney, "BLOCK", block)
        for a, b in zip(whole, kneser_ney._words(text, kneser_ney._word_signs()), strict=True):
            assert a.tolist() == b.tolist()
    assert [len(x) for x in kneser_ney._words("", kneser_ney._word_signs())] == [0, 0, 0]


def test_a_quality_model_is_unpacked_without_a_second_copy():
    import pickle
    import tracemalloc
    costs = np.arange(kneser_ney.CLASSES**kneser_ney.ORDER, dtype=np.float32) % 1000
    packed = pickle.dumps(kneser_ney.Model(costs, 2.5))
    tracemalloc.start()
    model = pickle.loads(packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.mean == 2.5 and np.array_equal(model.costs, costs)
    assert peak < 1.5 * costs.nbytes + len(packed)
