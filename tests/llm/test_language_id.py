"""Language identification. The two languages, the pages and their addresses are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import TextGenerator
from tourlake.llm import queries, web_pages
from tourlake.llm.language_id import identify_languages, train_text_model
from tourlake.session import create_local_dataframe

TEXT_GENERATORS = {
    "de": TextGenerator(1, "sch ung ein ach ber keit pf"),
    "fr": TextGenerator(2, "eau que oi ré ment aux ille"),
}


def make_pages_df(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns({name: lit(1) for name in ("host", "votes", "lang")})


def assert_expression_results(spark, cases, *expressions):
    df = create_local_dataframe(spark, [case[:1] for case in cases], "value string")
    assert_rows_equal(
        df.select("value", *(expression(col("value")) for expression in expressions)),
        cases,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generator.text(500))
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(4)
    ]
    edge_case_rows = [(None, "no label"), ("", "no label"), ("DE", None), ("fr", "")]
    return train_text_model(
        create_local_dataframe(spark, rows + edge_case_rows, "lang string, text string")
    )


def test_parses_host_domain_and_suffix_from_url(spark):
    cases = [
        (
            "https://user@WWW.Example.co.uk:8080/a?b#c",
            "www.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        ("http://a.b.example.de./x.fr", "a.b.example.de", "example.de", "de"),
        ("example.org?q=a@b", "example.org", "example.org", "org"),
        ("/only/a/path", None, None, None),
        (None, None, None, None),
    ]
    host = web_pages.host_of
    domain = web_pages.domain_of
    suffix = web_pages.suffix_of
    assert_expression_results(
        spark, cases, host, lambda url: domain(host(url)), lambda url: suffix(host(url))
    )


def test_extracts_visible_text_and_declared_language_from_html(spark):
    cases = [
        (
            '<html lang="de-AT"><script>"<p>x"</script><nav>y</nav><p>a &amp; <b>b</b><!-- c -->',
            "a b",
            "de",
        ),
        ("<HTML class=x xml:lang='FR'><nav>only this</nav>", "only this", "fr"),
        (
            '<meta content="es_ES" property="og:locale">1 < 2<style>never closed',
            "1 < 2",
            "es",
        ),
        ('<html lang=""><p lang="de">', "", None),
        (None, None, None),
    ]
    assert_expression_results(
        spark, cases, web_pages.visible_text, web_pages.declared_language
    )


@pytest.mark.usefixtures("as_if_large")
def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    german, french = (generator.text for generator in TEXT_GENERATORS.values())
    prior_pages = [("a.one.example", french(40)) for _ in range(40)] + [
        ("b.one.example", german(40))
    ] * 12
    prior_pages += [("two.example", german(40)) for _ in range(90)]
    cases = [
        ("a.one.example", f'<html lang="fr">{german(40)}', "de", "de"),
        ("two.example", f"<p>{german(500)}</p><p>{french(150_000)}</p>", "fr", "fr"),
        ("new.example", '<html lang="fr">123', "fr", None),
        ("a.one.example", "", "fr", None),
        ("b.one.example", None, "de", None),
        ("new.one.example", "42", "fr", None),
        ("example.fr", "42", "fr", None),
        ("new.example", '<html lang="xx">', "de", None),
        (None, None, "de", None),
    ]
    rows = [(None, *page) for page in prior_pages] + [
        (page_id, *case[:2]) for page_id, case in enumerate(cases)
    ]
    result = identify_languages(make_pages_df(spark, rows), model).collect()
    assert len(result) == len(rows) and all(
        sum(row.posterior.values()) == pytest.approx(1) for row in result
    )
    actual = sorted(
        (row.page_id, row.lang, row.text_lang)
        for row in result
        if row.page_id is not None
    )
    assert actual == [(page_id, *case[2:]) for page_id, case in enumerate(cases)]


def test_prior_uses_hierarchical_leave_one_out_smoothing(spark, model):
    rows = [
        (1, "a.example.org", TEXT_GENERATORS["fr"].text(200)),
        (2, "a.example.org", None),
    ]
    expected = 2 / 3
    for _ in ("suffix", "domain", "host"):
        expected = (1 + 5 * expected) / 6
    text_page, empty_page = (
        identify_languages(make_pages_df(spark, rows), model)
        .orderBy("page_id")
        .collect()
    )
    assert (empty_page.lang, empty_page.probability) == ("fr", pytest.approx(expected))
    assert (text_page.lang, text_page.prior_lang) == ("fr", "de")


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    untrained_model = train_text_model(
        create_local_dataframe(spark, [], "lang string, text string")
    )
    assert (
        identify_languages(make_pages_df(spark, [(1, None, "text")]), untrained_model)
        .first()
        .lang
        == "und"
    )


def test_predicts_language_of_held_out_samples(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    model = train_text_model(docs.filter(~queries.is_held_out()))
    labels, texts = zip(
        *docs.filter(queries.is_held_out()).select("lang", "text").collect()
    )
    text_predictions = np.take(
        model.languages, model.likelihoods(pa.array(texts)).argmax(axis=1)
    )
    assert np.mean(text_predictions == labels) > 0.97
    page_predictions = queries.page_languages(spark, data_dir).collect()
    assert np.mean([row.lang == row.declared_lang for row in page_predictions]) > 0.97
