"""Quality, language, scores and surrogates. Personal data and secrets in these
texts are made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerostrata.llm import language, lm_scoring, quality_classifier, queries, surrogates

from .conftest import document_rows


@pytest.mark.parametrize("job", [quality_classifier.classify])
def test_classifier_on_odd_rows(docs, no_docs, spark, job, texts):
    labels = spark.createDataFrame([(0, 1), (1, 0), (3, None), (None, 1)], "doc_id long, quality int")
    rows = job(docs, labels).collect()
    assert len(rows) == len(texts) + 1 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in job(docs, labels.where("false")).collect()} != set()
    assert job(no_docs, labels).count() == 0


def test_held_out_accuracy(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).collect()}
    rows = [r for r in queries.document_quality_scores(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows) > 0
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).collect()}
    rows = [r for r in queries.document_languages(spark, sf_mid).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows) > 0


def test_language_on_odd_rows(docs, no_docs, texts):
    for row in language.identify(docs).collect():
        letters = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert row.lang_pred == ("en" if letters else "und") and 0 <= row.score <= 1
    assert language.identify(no_docs).count() == 0


def test_texts_like_the_target_score_lower(spark, no_docs):
    own = ["the cat sat on the mat and the dog ran"] * 3 + ["zu dem haus und der hund lief weit weg"] * 3 + [None, ""]
    frame = document_rows(spark, own)
    rows = lm_scoring.score_by_difference(frame, frame.where("doc_id < 2").select("doc_id")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[2] < 0 < score[5] and score[6] is None and score[7] is None
    assert lm_scoring.score_by_difference(no_docs, no_docs).count() == 0


def test_scores_tell_phrasing_apart(spark):
    """Texts of equal words, half of them in another order. All words begin and end
    alike, so that letters across a space don't tell the order."""
    words = [f"aba{w}aba" for w in "red blue green stone river cloud lamp chair table bread".split()]
    one = [" ".join(words[(k + i) % 10] for i in range(40)) for k in range(10)]
    other = [" ".join(words[(k - i) % 10] for i in range(40)) for k in range(10)]
    frame = document_rows(spark, one + other)
    rows = lm_scoring.score_by_difference(frame, frame.where("doc_id < 5").select("doc_id")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert max(score[k] for k in range(10)) < min(score[k] for k in range(10, 20))
    assert len(rows) == 20 and {r.n_tokens for r in rows} == {40}


def test_scores_do_not_depend_on_the_blocks(docs, monkeypatch):
    targets = docs.where("doc_id < 6").select("doc_id")
    scores = lambda: sorted((r.doc_id, r.n_tokens, round(r.score or 0, 9)) for r in
                            lm_scoring.score_by_difference(docs, targets).collect())
    whole = scores()
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 3000)
    for fan_out in (256, 3):
        monkeypatch.setattr(lm_scoring, "FAN_OUT", fan_out)
        assert scores() == whole and len(whole) == docs.count()


def test_scores_are_those_of_word_pair_models(spark):
    """Against both models counted in dictionaries, without the text to be scored."""
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a b a b a", "dog dog", "the end", "", "the cat sat"]
    targets, end = {0, 2, 4}, ""
    marked = [[end, *text.split(), end] for text in texts]
    vocabulary = len({word for own in marked for word in own})
    size = lambda chosen: sum(len(marked[k]) - 1 for k in chosen)
    everyone = set(range(len(texts)))

    def loss(k, chosen, scale):
        words, pairs = Counter(), Counter()
        for other in chosen - {k}:
            words.update(marked[other][1:])
            pairs.update(zip(marked[other], marked[other][1:]))
        out = 0
        for before, word in zip(marked[k], marked[k][1:-1]):
            chance = (words[word] * scale + 1) / (words.total() * scale + vocabulary)
            out -= math.log((pairs[before, word] * scale + lm_scoring.STRENGTH * chance)
                            / (words[before] * scale + lm_scoring.STRENGTH))
        return out / (len(marked[k]) - 2)

    frame = document_rows(spark, texts)
    rows = lm_scoring.score_by_difference(frame, frame.where(F.col("doc_id").isin(list(targets)))).collect()
    for row in rows:
        if texts[row.doc_id]:
            assert row.target_loss == pytest.approx(loss(row.doc_id, targets, 1))
            assert row.background_loss == pytest.approx(loss(row.doc_id, everyone, size(targets) / size(everyone)))


def test_rows_sent_grow_with_the_blocks(spark):
    """Twice the blocks send about twice the rows, not four times."""
    text = F.expr("concat_ws(' ', transform(sequence(1, 60), k -> hex(xxhash64(id, k))))")
    words = spark.range(3200).select("id", text.alias("text"), F.lit(False).alias("mark"))
    sent = []
    for blocks in (64, 128):
        rows = words.select((F.col("id") % blocks).alias("block"), "*").where(F.col("id") < 25 * blocks)
        sent.append(lm_scoring.count_sequences(rows, blocks, fan_out=8)[0].count() / blocks)
    assert sent[1] <= 1.1 * sent[0]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    texts = ["one two three", "", "Ünder " * 40, "x"]
    whole = language.counted(texts)
    monkeypatch.setattr(language, "PIECE", 60)
    cut = dict(zip(*map(list, language.counted(texts))))
    assert sum(abs(n - cut.get(gram, 0)) for gram, n in zip(*whole)) <= 4 * 5


def test_surrogates_keep_type_and_identity(spark, docs, no_docs, texts):
    made_up = ["Call +1 (976) 555-1170, or +1 976 555 1170.", "Mrs. Anna Smith met Mr. Smith",
               "joe.x@mail8.example.com and Joe.X@mail8.example.com", "card 4111 1111 1111 1111",
               "host 33.122.173.101", "password=e3b3ed3cc8548923d6", "Version 2.0, CC BY 4.0", None]
    rows = {r.doc_id: r for r in surrogates.pseudonymise(document_rows(spark, made_up), "key", count_col="found").collect()}
    assert [rows[k].found for k in range(8)] == [2, 2, 2, 1, 1, 1, 0, 0]
    digits = [re.sub(r"\D", "", part) for part in rows[0].text.split("or")]
    assert digits[0] == digits[1] != "19765551170"
    name = re.fullmatch(r"Mrs\. (\S+) (\S+) met Mr\. (\S+)", rows[1].text)
    assert name[1] in surrogates.GIVEN["given_f"] and name[2] == name[3] != "Smith"
    mails = rows[2].text.split(" and ")
    assert mails[0] == mails[1] and "@" in mails[0] and "joe" not in mails[0]
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}", rows[3].text)
    assert all(0 < int(n) < 255 for n in rows[4].text.split()[1].split("."))
    assert re.fullmatch(r"password=[0-9a-f]{18}", rows[5].text)
    assert (rows[6].text, rows[7].text) == (made_up[6], None)
    same = surrogates.pseudonymise(docs, "key")
    assert same.columns == docs.columns
    assert same.exceptAll(docs).count() == 0 and same.count() == len(texts) + 1
    assert surrogates.pseudonymise(no_docs, "key").count() == 0


def test_names_are_replaced_whole_and_wherever_they_return(spark):
    made_up = ["Mr. Juan Carlos García López", "Mrs. Anna Smith came. Smith said: ANNA SMITH's hat, not Smithson's",
               "Mr. Jean O'Brien met Mrs. Bella Stone. O'Brien left", "Smith is free here, 1.2.3.4",
               "Mr. " + " ".join(["Abel"] * 5000)]
    rows = [r.text for r in surrogates.pseudonymise(document_rows(spark, made_up), "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"Mr\. \S+ \S+ \S+ \S+", rows[0])
    assert not set(rows[0].split()) & {"Juan", "Carlos", "García", "López"}
    name = re.fullmatch(r"Mrs\. (\S+) (\S+) came\. (\S+) said: (\S+) (\S+)'s hat, not Smithson's", rows[1])
    assert name[2] == name[3] == name[5] != "Smith" and name[1] == name[4] != "Anna"
    name = re.fullmatch(r"Mr\. (\S+) (\S+) met Mrs\. (\S+) (\S+)\. (\S+) left", rows[2])
    assert name[2] == name[5] != "O'Brien" and name[3] in surrogates.GIVEN["given_f"] and name[4] != "Stone"
    assert rows[3].startswith("Smith is free here, ") and "Abel" not in rows[4]


def test_secrets_are_found_behind_every_spelling_of_their_name(spark):
    forms = ['TOKEN = "%s"', "DB_PASSWORD=%s", "Password: %s", "api-key: %s", "apikey=%s", "API_KEY = '%s'",
             '{"password": "%s"}', "{'client_secret' : '%s'}", "pwd=%s"]
    value = "abcdefghQRSTUV"  # made up; without digits, so that only the name gives it away
    made_up = document_rows(spark, [form % value for form in forms])
    rows = {r.doc_id: r for r in surrogates.pseudonymise(made_up, "key", count_col="found").collect()}
    for k, form in enumerate(forms):
        start, end = form.split("%s")
        assert rows[k].found == 1 and value not in rows[k].text, form
        assert rows[k].text.startswith(start) and rows[k].text.endswith(end)
    nested = surrogates.pseudonymise(document_rows(spark, ["token: password=12ab34cd"]), "key").first().text
    assert "ab" not in nested.split("=")[1] or "cd" not in nested.split("=")[1]


def test_entities_never_share_a_surrogate(spark):
    given = spark.range(300).selectExpr("'given_m' AS kind", "concat('name', id) AS entity")
    table = surrogates.distinct_surrogates(given, "key")
    made = table.select(surrogates.surrogate(*map(table.__getitem__, ("kind", "entity", "attempt")), "key"))
    assert table.count() == made.distinct().count() == 300
