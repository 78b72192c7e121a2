"""Phrases, token alignment and language identification against plain versions (all texts are made up)."""

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicstar.llm import collocations, language_id, token_alignment
from clinicstar.llm.byte_bpe import byte_alphabet
from clinicstar.llm.token_alignment import TokenizerPair

DOCS = "doc_id long, text string, lang string, rank int, row string, word string, language int"


def table(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, 1, "x", "y", 2) for i, t, lang in rows], DOCS)


def plain_phrases(rows, least, top):
    counts, total = {}, Counter()
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if p[i:j] != p and 100 * a >= 80 * often[p[i:j]]}
        ranked = []
        for phrase in often.keys() - inner:
            a = often[phrase]
            score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(9)
    words = ["River", "stone", "É", "é", "a", "b", "the\xa0x", "\x1c", "b."]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n"] + [" "] * 9) for _ in range(rng.randint(1, 90))),
             rng.choice(["en", "fr", None, "und"])) for i in range(120)]
    rows += [(1, "", "en"), (2, None, "en"), (3, " .\t.", "de"), (4, rows[0][1], "en"), (4, rows[0][1], "en"), (5, "a River stone b, " * 200_000, "en")]  # longer than a block and a row
    docs = table(spark, rows)
    for least, top in ((30, 2000), (3, 5)):
        got = collocations.phrases(docs, min_count=least, top=top)
        assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, top)
    assert collocations.phrases(docs.limit(0)).count() == 0


def test_words_are_shuffled_without_their_hash(spark):
    words = collocations.count_words(spark.createDataFrame([("en", b"one naive one")], "lang string, text binary"))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(lang" in plan and "key#" not in plan.split("Exchange hashpartitioning")[1]
    hashes = collocations._Hashes("en", b"\xff" * (1 << collocations.FILTER_BITS - 3))
    assert {(r["word"], r["key"], r["f"]) for r in words.collect()} == {("one", hashes[b"one"], 2), ("naive", hashes[b"naive"], 1)}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as spec, open(tokenizer("piece_bpe_32k.model"), "rb") as model:
        return TokenizerPair(spec.read(), model.read())


def plain_alignment(text, pair, library):
    """Numbers of tokens, the groups and how often each pair of ids ends together."""
    if not text:
        return 0, 0, "", {}
    ids = library.encode(" " + text, add_special_tokens=False).ids, pair.pieces.encode(text)
    alphabet = byte_alphabet()
    names = [pair.pieces.id_to_piece(i) for i in ids[1]]
    tokens = ([bytes(alphabet[c] for c in library.id_to_token(i)) for i in ids[0]],
              [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names])
    if any(b"".join(t) != f" {text}".encode() for t in tokens):
        return 0, 0, "", {}
    at, size, group, groups, links = [0, 0], [0, 0], ([], []), [], Counter()
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = int(size[0] > size[1])
        group[side].append(ids[side][at[side]])
        size[side] += len(tokens[side][at[side]])
        at[side] += 1
        if size[0] == size[1]:
            groups.append("|".join(",".join(map(str, g)) for g in group))
            links[group[0][-1] << 32 | group[1][-1]] += 1
            group = ([], [])
    return len(ids[0]), len(ids[1]), ";".join(groups), dict(links)


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


ALPHABETS = ["the house ing", "don't 12 !!'s ??", "é̀ä b", "각한국 어", "<|endoftext|> x", " \n ", "日本語。テスト文", "😀 🎉a", "\t\n x"]


def test_parts_joined_in_any_order_equal_the_whole(pair, library):
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(1, 200)))
        parts = [pair.encode(*p) for p in pair.parts(text, rng.choice([3, 7, 20, 50]))]
        fragments = [f for *_, f in parts]
        while len(fragments) > 1:
            at = rng.randrange(len(fragments) - 1)
            fragments[at : at + 2] = [fragments[at] + fragments[at + 1]]
        groups, links = fragments[0].whole()
        assert (sum(a for a, *_ in parts), sum(b for _, b, _ in parts), groups, dict(Counter(links.tolist()))) == \
            plain_alignment(text, pair, library)


def test_alignment_of_documents_equals_a_plain_one(spark, pair, library):
    rng = random.Random(6)
    texts = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(1, 300))) for _ in range(30)]
    texts += [None, "", " ", "a real ▁ sign", texts[0], texts[0], " ".join(texts) * 40, "x" * 70_000]
    docs = table(spark, [(i % 36, t, None) for i, t in enumerate(texts)])
    aligned = token_alignment.align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    want = [(i % 36, *plain_alignment(t, pair, library)) for i, t in enumerate(texts)]
    total = Counter()
    for *_, links in want:
        total.update(links)
    highest = {}
    for link, n in total.items():
        highest[link & 0xFFFFFFFF] = max(n, highest.get(link & 0xFFFFFFFF, 0))
    want = sorted((i, a, b, groups, sum(links.values()),
                   sum(n for k, n in links.items() if total[k] == highest[k & 0xFFFFFFFF]),
                   sum(n * total[k] for k, n in links.items())) for i, a, b, groups, links in want)
    got = token_alignment.with_link_counts(aligned).select("doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == want
    none = token_alignment.align_documents(docs.limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    assert token_alignment.with_link_counts(none).count() == 0


def test_code_lengths_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "NODES", 40)  # used where the plan is built
    rng = random.Random(2)
    texts = ["".join(rng.choice("abca bé") for _ in range(rng.randint(1, 120))) for _ in range(20)]
    tree = language_id.train(table(spark, [(i, t, "xx") for i, t in enumerate(texts)]))["xx"]
    counts = [Counter() for _ in range(6)]
    for text in texts:
        padded = bytes(4) + text.encode()
        for end in range(5, len(padded) + 1):
            for k in range(1, 6):
                counts[k][padded[end - k : end]] += 1

    def chance(seq):
        if not seq:
            return 1 / 256
        own = counts[len(seq)]
        followed = {s: n for s, n in own.items() if s[:-1] == seq[:-1]}
        mass, kept = sum(followed.values()) + len(followed), {s: n for s, n in followed.items() if n * 40 >= own.total()}
        if seq in kept:
            return kept[seq] / mass
        return chance(seq[1:]) * ((1 - sum(kept.values()) / mass) if kept else 1)

    monkeypatch.setattr(language_id, "BLOCK", 50)
    for text in texts + ["zzz", "b" * 130]:
        padded = bytes(4) + text.encode()
        want = -sum(np.log2(chance(padded[end - 5 : end])) for end in range(5, len(padded) + 1))
        assert language_id.score_texts(pd.Series([text.encode()]), {"xx": tree})[0, 0] == pytest.approx(want)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    words = {"xa": "stone river garden the with letter".split(), "xb": "pierre fleuve jardin avec lettre été".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(12))
    known = [(i, text(lang), lang) for i in range(30) for lang in words] + [(90, None, "xa"), (91, "", "xb"), (92, "stone", None)]
    asked = [(i, text(lang), lang) for i in range(20) for lang in words]
    odd = [(50, None, None), (51, "12 !?", "xa"), (52, "", None), (53, "river " * 9000, "xa"), (53, "river " * 9000, "xa")]
    trees = language_id.train(table(spark, known))
    docs = table(spark, asked + odd).drop("language")
    got = language_id.predict(docs, trees)
    assert got.where(F.col("doc_id") < 50).where("language.lang != lang").count() == 0
    assert sorted((r["doc_id"], r["language"]["lang"]) for r in got.where("doc_id >= 50").collect()) == [
        (50, "und"), (51, "und"), (52, "und"), (53, "xa"), (53, "xa")]
    assert got.where("language.score not between 0 and 1").count() == 0
    assert language_id.predict(docs.limit(0), trees).count() == 0
    untrained = language_id.predict(docs, language_id.train(docs.limit(0)))
    assert {r[0] for r in untrained.select("language.lang").collect()} == {"und"}
    with pytest.raises(ValueError):
        language_id.predict(table(spark, asked), trees)
