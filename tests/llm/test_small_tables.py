"""Corpus operators on small tables: nulls, empty and long texts, repeated rows, clashing columns, no rows.

All texts, pages and vectors are made up for the tests.
"""

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clinicstar.llm import (kneser_ney, lexicon_fingerprints, packing, sharding, simhash, spherical_filters, toxicity,
                            tree_bpe, url_trust, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row string, part int, node long, accepted int"
WORDS = "river stone garden window letter morning silver market winter candle bridge forest harbour music paper".split()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(n))


def table(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en" if t else None, "web", 0, "x", 7, 8, 9) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 12_000)
    return [(1, prose(2, 80)), (2, None), (3, ""), (4, " \n"), (5, long), (5, long), (6, long + " end"), (6, prose(3, 9_000)),
            (7, prose(2, 80)), (7, prose(2, 80)), (8, "One two"), (None, prose(4, 50)), (9, "é̀ 각 <|endoftext|> 12")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_tokens_equal_the_library_for_every_row(docs, no_docs, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rows = tree_bpe.encode_documents(docs, path).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    want = [(i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want]
    assert sorted(map(repr, want)) == sorted(repr((r["doc_id"], r["ids"], r["decoded"])) for r in rows)
    assert tree_bpe.encode_documents(no_docs, path).count() == 0


def test_packing_holds_every_token_once(docs, no_docs, texts):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(docs.where("doc_id != 5 and doc_id != 7 and doc_id != 6"), path).collect()
    for i, t in texts:
        if i in (1, 2, 3, 4, 8, 9):
            ids = [x for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
                   for x in np.frombuffer(r["ids"], "<u4").tolist()]
            assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 0]
    ends = {}
    for r in sorted(packing.pack(docs, path).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(size & (size - 1) == 0 and size <= 1024 for size in ends.values())
    assert packing.pack(no_docs, path).count() == 0


def test_near_duplicate_groups_equal_all_pairs(docs, no_docs, texts):
    near = [(20 + i, prose(50 + i // 3, 400) + " extra" * (i % 3)) for i in range(12)]
    rows = texts[:4] + near
    prints = {i: simhash.simhash(t or "", 4) for i, t in rows}
    group = {i: i for i in prints}
    for _ in rows:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(table(docs.sparkSession, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group and len(got) == len(rows)
    assert simhash.near_duplicates(docs).count() == len(texts)
    assert simhash.near_duplicates(no_docs).count() == 0
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shards_have_gapless_slots(docs, no_docs, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode()) + 1 for _, t in texts)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_equal_texts_have_equal_fingerprints(docs, no_docs):
    found = lexicon_fingerprints.fingerprints(docs.select("doc_id", "text"), lexicon_fingerprints.lexicon(docs)).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r["doc_id"], set()).add(r["fingerprint"])
    assert len(found) == docs.count()
    assert by_id[1] == by_id[7] and by_id[2] == by_id[3] and len(by_id[5]) == 1 and len(by_id[6]) == 2
    assert lexicon_fingerprints.fingerprints(no_docs.select("doc_id", "text"), lexicon_fingerprints.lexicon(no_docs)).count() == 0


def test_texts_of_mostly_common_words_bear_edits(spark):
    # Made-up texts: 600 words that all have, and 12 that only two texts share.
    common = " ".join(f"common{i}" for i in range(600))
    rows = [(i, f"{common} " + " ".join(f"rare{i // 2}x{j}" for j in range(12))) for i in range(60)]
    known = lexicon_fingerprints.lexicon(table(spark, rows))
    both = [lexicon_fingerprints.fingerprints(spark.createDataFrame([(i, t + end) for i, t in rows], "doc_id long, text string"),
                                              known).toDF("doc_id", name) for end, name in (("", "a"), (" edited", "b"))]
    like = both[0].join(both[1], "doc_id").select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert len(like) == 60 and all(r[0] == 1 for r in like)


def test_close_vectors_are_linked_within_labels(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 24))
    rows = [(i, (centres[i % 6] + 0.25 * rng.standard_normal(24)).tolist(), "ab"[i % 2]) for i in range(60)]
    rows += [(60, rows[0][1], rows[0][2]), (61, rows[0][1], "b"), (62, rows[0][1], None), (63, None, "a"), (64, [0.0] * 24, "a"),
             (65, [float("nan")] * 24, "a"), (66, [None, 1.0], "a"), (67, [1e200, 1e200], "a"), (68, [2.0, 2.0], "a")]
    usable = {i: np.array(v) / np.abs(v).max() for i, v, lab in rows if lab and i not in (63, 64, 65, 66)}
    labels = {i: lab for i, _, lab in rows}
    close = lambda a, b: (len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93)
    links = {i: {j for j in usable if j != i and labels[i] == labels[j] and i in usable and close(usable[i], usable[j])}
             for i in labels}
    group = {i: i for i in labels}
    for _ in range(10):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in group}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = spherical_filters.near_vectors(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(links[i]), group[i], group[i] == i) for i in labels}
    assert sum(map(len, links.values())) > 20
    assert spherical_filters.near_vectors(vectors.limit(0)).count() == 0


def test_archives_keep_every_page(spark, scratch):
    page = "<p>" + "x" * 1200
    rows = [(1, "http://a.org/", page), (2, None, page), (3, "http://b.org/ü x", page), (3, "http://b.org/ü x", page),
            (1, "http://a.org/", page), (4, "c", "short"), (5, "d", "short"), (6, "e", None), (7, "f", "é" * 600), (1, "g", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.register(spark)
    warc.page_records(pages, "2026-01-01T00:00:00Z").write.format("warc").mode("append").save(scratch)
    got = spark.read.format("warc").load(scratch).collect()
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == page and i != 3
        want.append((f"<urn:page:{i}>", "revisit" if revisit else "response", "<urn:page:3>" if revisit else None,
                     len(payload), "sha1:" + hashlib.sha1(payload).hexdigest(), b"" if revisit else payload))
    assert sorted(map(repr, want)) == sorted(repr((
        r["record_id"], r["record_type"], r["refers_to"], r["payload_length"], r["payload_digest"], bytes(r["payload"])))
        for r in got)
    index = {(r["page_id"], r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in
             warc.payload_index(spark.read.format("warc").load(scratch)).where("not damaged").collect()}
    assert index == {(i, hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode()),
                      *(("revisit", 3) if h == page and i != 3 else ("response", None))) for i, _, h in rows}
    only = spark.read.format("warc").option("payload", "false").load(scratch).where("record_type = 'revisit'")
    assert only.count() == 3 and only.where("payload is not null").count() == 0


def test_archives_are_added_and_checked(spark, scratch):
    warc.register(spark)
    page = lambda i, html: spark.createDataFrame([(i, "http://a.org/", html)], "page_id long, url string, html string").coalesce(1)
    for i in (1, 2):
        warc.page_records(page(i, f"text {i}"), "2026-01-01T00:00:00Z").write.format("warc").mode("append").save(scratch)
    read = lambda: {r["page_id"]: r["damaged"] for r in warc.payload_index(spark.read.format("warc").load(scratch)).collect()}
    assert read() == {1: False, 2: False}
    # An archive whose payload was changed after its header was written, made up for the test.
    (first,) = [f"{scratch}/{name}" for name in os.listdir(scratch) if b"text 1" in gzip.open(f"{scratch}/{name}").read()]
    with gzip.open(first) as file:
        content = file.read()
    with gzip.open(first, "wb") as file:
        file.write(content.replace(b"text 1", b"text X"))
    assert read() == {1: True, 2: False}

    def fail(batches):
        for batch in batches:
            yield batch
            raise RuntimeError("made-up failure")

    records = warc.page_records(page(3, "text 3"), "2026-01-01T00:00:00Z")
    with pytest.raises(Exception, match="made-up failure"):
        records.mapInPandas(fail, records.schema).write.format("warc").mode("append").save(scratch)
    assert set(read()) == {1, 2}


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i:02}", f"h{i + 1:02}", 1) for i in range(60)], "source string, target string, n long")
    seeds = spark.createDataFrame([("h00", 1, 0), ("h60", 0, 1)], "host string, trusted long, blocked long")
    got = {r["host"]: r for r in url_trust.host_scores(links, seeds).collect()}
    for i in range(61):
        assert got[f"h{i:02}"]["trust"] == pytest.approx(0.15 * 0.85**i) == pytest.approx(got[f"h{60 - i:02}"]["distrust"])


def test_trust_spreads_over_links(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    rows = [(1, "http://good.org/", link("friend.net")), (2, "http://friend.net/a", link("pal.net")), (3, "http://pal.net/?q", None),
            (4, "http://farm.net/", link("bad.com", "bad.com")), (5, "http://Bad.COM/spam/1", ""), (6, None, None), (7, "no address", None),
            (8, "http://sub.bad.com/fine", ""), (8, "http://sub.bad.com/fine", "")]
    rules = [url_trust.Rule("org", "/", True), url_trust.Rule("bad.com", "/", False), url_trust.Rule("bad.com", "/fine", True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(pages, rules).collect()}
    assert got == {1: ("good.org", "/", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"), 3: ("pal.net", "/", None, "allow"),
                   4: ("farm.net", "/", None, "block"), 5: ("bad.com", "/spam/1", "bad.com/", "block"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("sub.bad.com", "/fine", "bad.com/fine", "allow")}
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_models_learn_from_few_or_no_labels(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(1, 1, 0), (5, 1, 0), (8, None, 1), (None, 1, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        judged = kneser_ney.fit_filter(docs, known.where("quality = 1")).judge(docs.drop("accepted")).collect()
        assert len(judged) == len(texts) and not any(r["accepted"] for r in judged if not (r["text"] or "").strip())
        scores = toxicity.with_passages(docs, toxicity.fit(docs, known)).collect()
        assert len(scores) == len(texts) and all(0 <= r["toxicity"] <= 1 for r in scores)
    assert kneser_ney.fit_filter(no_docs, labels).judge(no_docs).count() == 0
    assert toxicity.with_passages(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_unrelated_texts_with_one_long_word_in_common_all_count(spark):
    # Made-up texts; "hospital" is the only long word, and "vile" stands for a toxic one.
    rng = random.Random(6)
    short = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnp"]
    rows = [(i, " ".join(rng.sample(short, 30) + ["hospital"] + ["vile"] * (i < 30))) for i in range(120)]
    rows += [(i, rows[0][1]) for i in range(120, 130)]
    labels = spark.createDataFrame([(i, int(i < 30 or i >= 120)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, rows), labels)
    assert model.weights["vile"] > 3 and model.prior == 40 / 130


def test_ordinary_words_in_random_order_are_rejected(spark):
    # Made-up sentences in which each word has few successors; the last texts hold the same words, shuffled.
    rng = random.Random(5)
    follow = {w: rng.sample(WORDS, 3) for w in WORDS}

    def sentence(n: int) -> list[str]:
        words = [rng.choice(WORDS)]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return words

    usual = [" ".join(sentence(40)) for _ in range(260)]
    mixed = [" ".join(rng.sample(words, len(words))) for words in (sentence(40) for _ in range(20))]
    rows = table(spark, list(enumerate(usual + mixed))).drop("accepted")
    trusted = spark.createDataFrame([(i,) for i in range(200)], "doc_id long")
    accepted = {r["doc_id"] for r in kneser_ney.fit_filter(rows, trusted).judge(rows).where("accepted").collect()}
    assert len(accepted & set(range(200, 260))) >= 57 and not accepted & set(range(260, 280))


def test_pipeline_keeps_one_of_each_group_and_all_columns(spark, docs, scratch):
    spark.createDataFrame([(1, 1, 0), (5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good = corpus_pipeline.keep_good_text(spark, docs, scratch)
    assert good.columns == docs.columns and {r[0] for r in good.select("accepted").distinct().collect()} == {9}
    mild = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert mild.columns == docs.columns and mild.count() == docs.count()
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect())
    # Rows without a word are one group; 5 repeats, 6 is once a near copy of 5 and once a text of its own; 7 copies 1.
    assert [i for i, _ in found] == [0, 1, 2, 5, 6, 8, 9]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), scratch).count() == 0
    assert corpus_pipeline.pack_sequences(spark, kept, scratch).select(F.count_distinct("doc_id")).first()[0] == 6
