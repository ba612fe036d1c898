"""Language, toxicity, mixing and fingerprints: held-out accuracy and small rows made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsentry.llm import language_id as L
from rowsentry.llm import mixing as M
from rowsentry.llm import spot_signatures as S
from rowsentry.llm import toxicity as T

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = [(1, None, None), (2, "", "en"), (3, "12 345 !?", "en"), (4, "x", None), (5, "the same text", "en"), (6, "the same text", "fr"),
       *((i, "more words in some language", "en") for i in range(7, 12))]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, t, l, "a", 0) for i, t, l in ODD], "doc_id long, text string, lang string, score string, words int")


def test_languages_of_held_out_texts(spark, odd):
    rows = L.document_languages(spark, FOLDER).join(spark.read.parquet(f"{FOLDER}/documents.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 250 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    got = {r.doc_id: r.lang_pred for r in L.predicted(odd).collect()}
    assert sorted(i for i, lang in got.items() if lang == "und") == [1, 2, 3] and got[5] == got[6]
    assert {r.doc_id for r in L.with_known_language(odd).collect()} <= set(range(4, 12))
    assert L.predicted(odd.limit(0)).collect() == []


def test_whole_texts_count():
    windows = L.windows_of("a" * (L.WINDOW + 3))
    assert windows.shape == (2, L.WINDOW) and L.windows_of(None).shape == (0, L.WINDOW)


def test_toxicity_of_held_out_texts(spark, odd):
    folder = FOLDER.replace("sf0.01", "sf0.1")
    rows = T.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, scores = np.array([r.toxic for r in rows]), np.array([r.score for r in rows])
    ahead = (scores[toxic == 1][:, None] > scores[toxic == 0]).mean()
    assert ahead > 0.9 and (scores[toxic == 0] < T.THRESHOLD).mean() > 0.97
    lexicon = T.Lexicon({" idi": 5.0, " clown": 4.0}, {" clown fish "}, 8.0, -6.0)
    texts = ["an 1D10T", "аn іdіоt", "a clown fish", "a clown", "idea", None]
    found = lexicon.automaton()
    assert [lexicon.rate(T.fold(t), found) > 0 for t in texts] == [True, True, False, True, False, False]
    assert all(0 <= r.score <= 1 for r in T.scores(odd, lexicon).collect())
    assert T.learn([None, "x"], [0, 0]).score(0.0) < 0.5
    assert [T.fold(t) for t in ("cl0wn5", "clown!", "year 2015")] == [" clowns ", " clown  ", " year      "]


def test_pairs_of_words_can_be_exceptions():
    """Texts made up for the test: a clown is an insult, a clown fish is not."""
    clean = [f"{w} saw clown fish today" for w in "ann bob cid dan eve fay gus hal ida jon".split()] + ["a quiet day"] * 300
    lexicon = T.learn(clean + ["what a clown you are"] * 60, [0] * len(clean) + [1] * 60)
    found = lexicon.automaton()
    rate = lambda text: lexicon.rate(T.fold(text), found)
    assert " clown fish " in lexicon.exceptions and rate("the clown fish") == 0 < rate("the clown")


def test_rates_reach_the_targets(spark, odd):
    rows = M.document_rates(spark, FOLDER).toPandas()
    total = rows["n_tokens"].sum()
    for domain, share in M.TARGETS.items():
        assert abs((rows["rate"] * rows["n_tokens"] * rows[f"p_{domain}"]).sum() / total - share) < 1e-3
    assert (rows["rate"] >= 0).all() and len(rows) == 1000
    labels = M.domain_labels(spark, FOLDER)
    truth = rows.merge(labels.toPandas(), on="doc_id")
    likely = truth[["p_clean", "p_rough", "p_toxic"]].to_numpy().argmax(1)
    assert (likely == truth["domain"].map({"clean": 0, "rough": 1, "toxic": 2})).mean() > 0.85
    assert M.rated(spark, odd, labels.limit(0), M.TARGETS).count() == len(ODD)
    assert M.mixed(spark, odd.limit(0), labels).collect() == []


def test_fingerprints(spark, tmp_path):
    texts = [(3, "The quick brown fox and the lazy dog of Größe"), (9, None), (40, "The quick brown fox and the lazy dog of Größe"), (41, "x"), (7000, "...")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in S.edited_fingerprints(spark, str(tmp_path)).collect()}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[3].fingerprint == got[40].fingerprint != got[41].fingerprint
    parts = lambda f: {f[i:i + 16] for i in range(0, len(f), 16)}
    for i in got:
        a, b = parts(got[i].fingerprint), parts(got[i].edited_fingerprint)
        assert abs(len(a & b) / len(a | b) - got[i].near_edited) < 1e-12


def test_signatures_of_anchors_and_of_long_stretches_without_one(spark):
    texts = ["The quick brown fox jumps and the lazy dog", "a1 b c d e f g h i", "Menu | Home", "?", ""]
    chains = [{"the quick brown fox ", "the lazy dog "}, {"a b c ", "d e f "}, {" menu home "}, {"?"}, {""}]
    table = spark.createDataFrame([(i, t, sorted(c)) for i, (t, c) in enumerate(zip(texts, chains))], "i int, text string, chains array<string>")
    want = F.array_sort(F.transform("chains", lambda c: F.xxhash64(c)))
    assert table.where(S.signatures(F.col("text")) != want).select("text").collect() == []


def test_next_document_of_uneven_ids_in_several_tasks(spark):
    ids = [*range(2000), 10 ** 15]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
        rows = S.with_next(docs, ["text"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert {r.doc_id: r.next_text for r in rows} == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])}
    assert max(Counter(r.task for r in rows).values()) < len(ids) * 0.7


def test_similar_texts(spark):
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(5)]
    text = lambda skip: " ".join(f"the {w}" for i, w in enumerate(words) if i not in skip)
    docs = spark.createDataFrame([(1, text([])), (2, text([3])), (3, text(range(50))), (4, text([])), (5, text(range(0, 100, 6)))], "doc_id long, text string")
    assert {(r.a, r.b): round(r.likeness, 4) for r in S.similar_texts(docs).collect()} == {(1, 2): 0.99, (1, 5): 0.83, (2, 5): round(82 / 100, 4)}


def test_digits_and_signs_are_no_letters(spark, odd):
    signs = spark.createDataFrame([(20, "1½ 20", "en"), (21, "Ⅷ ² ①", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in L.predicted(odd.select("doc_id", "text", "lang").unionByName(signs)).collect()}
    assert got[20] == got[21] == "und" and got[4] != "und"


def test_exceptions_in_a_long_text():
    """A sweep over many matches and exceptions, against a look at every match."""
    lexicon = T.Lexicon({" clo": 4.0, " clown": 5.0, " fi": 3.0}, {" clown fish ", " fish clown ", " clown "})
    text = T.fold("clown fish clown cloud fig fish clown clowns " * 3)
    matches, hidden = {}, set()
    for entry, weight in lexicon.entries.items():
        matches |= {i: max(weight, matches.get(i, 0)) for i in range(len(text)) if text.startswith(entry, i)}
    for phrase in lexicon.exceptions:
        for i in range(len(text)):
            hidden |= set(range(i, i + len(phrase) - 1)) if text.startswith(phrase, i) else set()
    want = sum(w for i, w in matches.items() if i not in hidden)
    assert want > 0 and abs(lexicon.rate(text, lexicon.automaton()) * (len(text) / 6) ** 0.5 - want) < 1e-9
    lexicon.rate(text * 20_000, lexicon.automaton())  # 3 MB: a second or two
