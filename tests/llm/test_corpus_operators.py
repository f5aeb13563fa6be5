"""Corpus operators on small rows made up here, compared with brute force or exact round trips."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import block_naming, bottom_k, host_trust, maxent_lm, mixture, text_rules, token_frames, toxicity, vector_packing, warc_store
from churnwise.llm.components import components
from churnwise.llm.token_ids import WordIds

SCHEMA = "doc_id long, text string, name string, block long, kept string, row int"  # clashing names on purpose
WORDS = [a + b for a in "ka lo mi ru té ßa no vi".split() for b in "n r s lt mp end ing ow".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 30_000)
    texts = [None, "", "  \n\t", "one", "one", long, long, long[:-1], prose(2, 80), prose(2, 80) + " more", prose(3, 80).upper(), prose(3, 80)]
    texts += [prose(4, 100), prose(4, 100).replace(" ", "  ", 3), "# * $ %" * 30]
    rows = [(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)]
    rows += [rows[5], (None, long, None, None, None, None), (3, prose(9, 60), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_groups_match_a_dictionary_of_texts(spark, docs):
    found = block_naming.exact_groups(docs).collect()
    by_text = defaultdict(list)
    for r in docs.collect():
        by_text[r["text"] or ""].append(r["doc_id"])
    assert len(found) == docs.count()
    for r in found:
        same = by_text[r["row"]["text"] or ""]
        assert (r["keep_id"], r["group_size"]) == (max((i for i in same if i is not None), default=None), len(same))
    assert sum(r["kept"] for r in found) == len(by_text)
    assert block_naming.drop_exact_copies(docs).columns == docs.columns
    assert block_naming.exact_groups(docs.limit(0)).count() == 0


def test_near_groups_match_all_pairs(docs):
    likeness = bottom_k.Likeness(words=3, percent=85)
    rows = [(r["doc_id"], frozenset(bottom_k.shingle_set((r["text"] or "").encode(), 3).tolist())) for r in docs.collect() if r["doc_id"] is not None]
    found = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in bottom_k.near_groups(docs, likeness).collect()}
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for i, (doc_id, shingles) in enumerate(rows):
        assert found[doc_id, len(shingles)] == min(d for (d, _), g in zip(rows, group) if g == group[i])
    assert bottom_k.drop_near_copies(docs, likeness).columns == docs.columns
    assert bottom_k.near_groups(docs.limit(0), likeness).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)], "a long, b long")
    assert {r["item"]: r["component"] for r in components(links).collect()} == {i: 0 if i < 100 else 100 for i in [*range(41), *range(100, 120)]}


def test_text_statistics_match_plain_python(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in text_rules.text_statistics(docs).collect():
        text = r["row"]["text"] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert tuple(r["stats"])[:5] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_learned_rules_find_the_threshold(spark, docs):
    rows = spark.range(600).select((F.col("id") % 100 / 100).alias("a"), (F.col("id") % 7 / 7.0).alias("b"))
    rules = text_rules.learn_rejections(rows.withColumn("bad", F.col("a") > 0.7), ["a", "b"])
    assert rules[0][0].feature == "a" and rules[0][0].above and 0.65 < rules[0][0].threshold < 0.75
    assert text_rules.learn_rejections(rows.limit(0).withColumn("bad", F.lit(True)), ["a", "b"]) == []
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    assert text_rules.judge_texts(docs, labels).count() == docs.count()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_equal_the_tokenizer_on_whole_texts(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    texts = ["", " ", "a  b", " a\n b \n\nc", "It's the end, isn't it? 12,5 %", "é́ \xa0x y", "tab\t x  \n", "日本 語 😀 ok.", prose(5, 50)]
    texts += ["one.\nTwo three\nfour, five\nsix", "a\nb\nc \nd e\n", "\nßa éa.\nÀb! c;\n1", "x.\n\nY z ", " a b"]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert WordIds(file).of_text(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_token_files_round_trip_and_detect_damage(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_frames.write_token_files(docs, str(tmp_path / "ids"), file, end_id=2)
    rows = token_frames.token_positions(token_frames.read_token_files(spark, str(tmp_path / "ids"))).collect()
    rows.sort(key=lambda r: r["start"])
    assert len(rows) == docs.count()
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: -1 if i is None else i)
    one = token_frames.pack_file(7, [(1, b"abcd" * 9), (2, b"efgh")], frame_bytes=8)
    assert [r[2:] for r in token_frames.unpack_file(one, {2})] == [(2, 9, b"efgh")]
    with pytest.raises(Exception):
        list(token_frames.unpack_file(b"x" * 20 + one[20:]))


def test_packing_respects_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    for rule in ("residual_norm", "dot_product"):
        capacity = vector_packing.Capacity(100, 4, 6_000 + 4_000, (1.0, 0.2, 0.2), rule)
        sequence, offset = vector_packing.best_fit(lengths, capacity)
        for s in set(sequence.tolist()):
            own = np.flatnonzero(sequence == s)
            own = own[np.argsort(offset[own])]
            assert len(own) <= 4 and lengths[own].sum() <= 100 and (lengths[own] ** 2).sum() <= 10_000
            assert (offset[own] == np.r_[0, np.cumsum(lengths[own])[:-1]]).all()


def test_archive_returns_every_record(spark, tmp_path):
    shared = b"<p>" + b"x" * 200
    rows = [(3, "http://a/", shared), (1, None, shared), (2, "http://b/\r\nX: 1", b"short"), (4, "u", b"short"), (5, "u", None), (None, "u", shared)]
    warc_store.write_archive(spark.createDataFrame(rows, "record_id long, url string, payload binary"), str(tmp_path / "a"))
    archive = warc_store.read_archive(spark, str(tmp_path / "a"))
    found = {r["record_id"]: r for r in archive.withColumn("kind", warc_store.header_field("WARC-Type")).collect()}
    assert {k: bytes(r["payload"]) for k, r in found.items()} == {k: p or b"" for k, _, p in rows}
    assert {k: r["kind"] for k, r in found.items()} == {3: "revisit", 1: "response", 2: "response", 4: "response", 5: "response", None: "revisit"}
    warc_store.export_warc(archive, str(tmp_path / "warc"))
    written = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    assert len(written) == sum(len(r["record"]) for r in found.values()) and all(bytes(r["record"]) in written for r in found.values())


def test_url_rules_and_links(spark):
    pages = [
        (1, "http://WWW.Good.org/a?x=1", '<a href="http://friend.net/">'), (2, "https://bad.com/de/x#y", ""), (3, "http://friend.net/", ""),
        (4, "http://fan.net/p", '<a href="https://bad.com/de/">'), (5, None, None), (6, "no url", ""), (7, "http://lone.net", ""), (7, "http://lone.net", ""),
    ]
    rules = spark.createDataFrame([("org/", "allow"), ("com/de/", "block"), ("org/b", "block")], "rule string, verdict string")
    found = host_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found if r["rule"]) == [
        (1, "www.good.org", "/a", "org/", "allow"), (2, "bad.com", "/de/x", "com/de/", "block")]
    assert {r["page_id"]: r["verdict"] for r in found if not r["rule"]} == {3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    assert len(found) == len(pages)


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 100), ("a", "y", 900), ("b", "z", 1000)]
    budgets = mixture.leaf_budgets(spark.createDataFrame(leaves, "p string, q string, tokens long"), ["p", "q"], {}, 0.0, 0.5, 1)
    assert {r["q"]: round(r["budget"]) for r in budgets.collect()} == {"x": 100, "y": 400, "z": 500}


def test_mixture_takes_whole_passes_and_a_prefix(spark, docs):
    many = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), (F.col("id") < 30).cast("string").alias("source"))
    mixed = mixture.mix_sources(many, {"source": F.col("source")}, exponent=0.0, epochs=1.0).groupBy("row.source").agg(F.sum("tokens").alias("n"), F.max("epoch").alias("e"))
    assert {r["source"]: (r["n"], r["e"]) for r in mixed.collect()} == {"true": (360, 4), "false": (540, 1)}
    assert mixture.mix_sources(docs, {"name": F.col("name")}).select("row.*").columns == docs.columns
    assert mixture.mix_sources(docs.limit(0), {"name": F.col("name")}).count() == 0


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark):
    # Made-up texts: "vile" stands for a toxic word.
    rows = [(i, prose(i, 40) + (" vile" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.5) == (toxic == 1) for i, _, toxic in rows[300:])
    none = toxicity.learn_toxicity(table, table.limit(0))
    assert toxicity.score_toxicity(table, none).agg(F.max("score")).first()[0] == 0


def test_language_model_counts_are_exact_and_context_helps(spark, docs):
    texts = [(i, "the cat sat on the mat and " * 20 if i % 2 else "der hund lag auf dem boden und " * 20) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    scored = maxent_lm.score_texts(table, table.filter("doc_id < 50"), maxent_lm.Shape(own_classes=8, ending_classes=4, frequent=5)).collect()
    assert len(scored) == 60 and all(r["n_known"] == r["n_tokens"] for r in scored)
    assert all(r["score"] > r["base_score"] for r in scored)
    assert maxent_lm.score_texts(docs, docs.limit(0)).count() == docs.count()


def test_language_model_learns_about_every_context_word(spark):
    """Each of 20,000 rare words decides whether yes or no follows; a model of fixed size would mix them up."""
    rng, n = np.random.default_rng(5), 20_000
    pairs = [f"w{i}x {'yes' if zlib.crc32(b'%d' % i) % 2 else 'no'}" for i in range(n)]
    texts = [(i, " ".join(pairs[j] for j in rng.permutation(n))) for i in range(17)]
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    shape = maxent_lm.Shape(own_classes=4, ending_classes=2, frequent=4, others=30_000)
    (row,) = maxent_lm.score_texts(table, table.filter("doc_id < 16"), shape).filter("doc_id = 16").collect()
    assert row["n_known"] == row["n_tokens"] == 2 * n + 1
    # Without its context, a yes or no costs log10(2); the rare words cost log10(n) in any case.
    assert -row["score"] - n * np.log10(n) < 0.7 * n * np.log10(2)
