"""Held-out accuracy tests for the language and URL classifiers, using synthetic data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, avg, col, expr, lit

from shopwire.llm import queries
from shopwire.llm.language_id import identify_languages, train_language_model
from shopwire.llm.sampling import balanced_sample
from shopwire.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.llm.corpus import create_docs_df, read_rows, with_clashing_columns

SYLLABLES = {"north": "sk ja rv øy ne ta".split(), "south": "ll ía zo qu ne ta".split()}


def generate_language_text(language: str, seed: object, num_words: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def create_labelled_texts_df(spark):
    rows = [
        (generate_language_text(language, n, 40), language)
        for language in SYLLABLES
        for n in range(200)
    ]
    rows += [
        (None, "north"),
        ("123", "digits"),
        (generate_language_text("north", 0, 9), None),
        rows[0],
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "text STRING, lang STRING")
    )


def made_up_url(n: int) -> tuple[str, bool]:
    rng = random.Random(n)
    host = rng.choice(["casino", "garden", "library"])
    page = rng.choice(["win-cash", "a", "b"])
    url = f"https://{rng.randrange(10**6)}{host}.example/{page}/{n}"
    return url, host == "casino" or page == "win-cash"


@pytest.fixture(scope="module")
def language_model(spark):
    return train_language_model(create_labelled_texts_df(spark))


@pytest.fixture(scope="module")
def url_model(spark):
    rows = [
        *map(made_up_url, range(400)),
        (None, True),
        ("https://a.example/", None),
        ("", False),
    ]
    return train_url_model(spark.createDataFrame(rows, "url STRING, blocked BOOLEAN"))


def test_identify_languages_handles_edge_case_texts(spark, language_model):
    mostly_south = f"{generate_language_text('north', 1, 30_000)} {generate_language_text('south', 1, 200_000)}"
    texts = [
        None,
        "",
        "12 ... 😀",
        generate_language_text("north", "new", 30).upper(),
        mostly_south,
        "日本語",
    ]
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    )
    result_df = identify_languages(
        docs_df.withColumn("score", lit("old")), language_model
    )
    assert result_df.columns == [*docs_df.columns, "score", "lang_pred", "rejected"]
    rows = result_df.orderBy(asc_nulls_last("doc_id")).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    accepted = [(row.doc_id, row.lang_pred) for row in rows if not row.rejected]
    assert accepted == [(3, "north"), (3, "north"), (4, "south"), (None, "north")]
    assert rows[6].lang_pred in language_model.languages == ("north", "south")


def test_training_is_independent_of_row_order(spark, language_model):
    retrained_model = train_language_model(
        create_labelled_texts_df(spark).repartition(5)
    )
    assert np.array_equal(retrained_model.embeddings, language_model.embeddings)


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(create_labelled_texts_df(spark).limit(0))
    assert identify_languages(create_docs_df(spark, []), model).collect() == []
    row = identify_languages(create_docs_df(spark, [(1, "words")]), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_held_out_language_predictions_are_accurate_and_calibrated(
    spark, large_shop_data
):
    true_languages = dict(read_rows(large_shop_data, "documents", "doc_id", "lang"))
    rows = queries.predict_document_languages(spark, large_shop_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    is_correct = [
        row.lang_pred == true_languages[row.doc_id]
        for row in held_out
        if not row.rejected
    ]
    assert len(is_correct) > 0.95 * len(held_out) and np.mean(is_correct) > 0.98

    docs_df = queries.read_corpus_table(spark, large_shop_data)
    snippets_expr = (
        "explode(transform(sequence(0, 19), n -> substr(text, 1 + 20 * n, 8))) AS text"
    )
    snippets_df = docs_df.filter("crc32(string(doc_id)) % 4 = 2").selectExpr(
        "lang", snippets_expr
    )
    scored_df = identify_languages(
        snippets_df, queries.train_corpus_language_model(docs_df)
    ).filter("score > 0")
    metrics = (avg("score"), avg(expr("int(lang = lang_pred)")))
    for _, confidence, accuracy in (
        scored_df.groupBy("rejected").agg(*metrics).collect()
    ):
        assert confidence == pytest.approx(accuracy, abs=0.1)


def test_balanced_sample_respects_limit_and_balances_labels(spark):
    examples_df = spark.range(20_000).withColumn("label", col("id") % 50 == 0)
    labels = balanced_sample(examples_df, "label", 200, seed=1)["label"].to_pylist()
    assert len(labels) <= 200 and min(labels.count(True), labels.count(False)) > 70


def test_url_model_generalizes_to_unseen_hosts(spark, url_model):
    urls_df = spark.createDataFrame(
        map(made_up_url, range(1000, 1300)), "url STRING, blocked BOOLEAN"
    )
    rows = classify_urls(urls_df, url_model).collect()
    assert np.mean([(row.verdict == BLOCK) == row.blocked for row in rows]) > 0.97


def test_parses_urls_and_applies_longest_matching_rule(spark, url_model):
    long_path = "/en/" + "x" * 300_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        ("http://example.net", "example.net", "", None),
        ("http://NET/", "net", "/", "net/"),
        (
            "x://É.Example.NET/en/a?b=://c#d",
            "É.example.net",
            "/en/a",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("http://a.example.com?/de/", "a.example.com", "", None),
        ("a\n://example.org/fr/\nb#c", "example.org", "/fr/\nb", "org/fr/"),
        (f"http://example.net{long_path}", "example.net", long_path, "example.net/en/"),
    ] * 2
    urls_df = spark.createDataFrame(
        [(url, "old") for url, *_ in cases], "url STRING, host STRING"
    )
    rows = classify_urls(
        with_clashing_columns(urls_df), url_model, queries.URL_RULES
    ).collect()
    assert [(row.url, row.host, row.path, row.rule) for row in rows] == cases
    rule_verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        assert row.verdict == rule_verdicts.get(
            row.rule, BLOCK if row.block_score > 0.5 else ALLOW
        )


def test_block_rule_wins_ties_and_untrained_model_allows(spark):
    urls_df = spark.createDataFrame([("x://a.b/cd",), ("x://c/",)], "url STRING")
    model = train_url_model(urls_df.withColumn("blocked", lit(True)).limit(0))
    rules = [Rule(ALLOW, "a.b", "/"), Rule(BLOCK, "b", "/cd")]
    rows = (
        classify_urls(urls_df, model, rules)
        .select("rule", "verdict", "block_score")
        .collect()
    )
    assert rows == [("b/cd", BLOCK, 0.5), (None, ALLOW, 0.5)]
    assert classify_urls(urls_df.limit(0), model, rules).collect() == []


def test_url_query_classifies_every_page_and_model_agrees_with_rules(spark, shop_data):
    rows = queries.classify_document_urls(spark, shop_data).collect()
    assert sorted((row.page_id,) for row in rows) == read_rows(
        shop_data, "pages", "page_id"
    )
    model_agrees = [
        (row.block_score > 0.5) == (row.verdict == BLOCK) for row in rows if row.rule
    ]
    assert np.mean(model_agrees) > 0.9
