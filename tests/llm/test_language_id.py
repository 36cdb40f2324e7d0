import pyarrow as pa
import pytest

from spindlecast.llm import queries
from spindlecast.llm.language_id import UNDETERMINED, fit_text_model, identify_languages
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    pages,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {
    "de": "sch ung ein keit ü".split(),
    "en": "th ing wh ly ed".split(),
    "fr": "eau que é oi ment".split(),
}


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(0, 2000, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ] + [(None, "en"), ("text", None)]
    return fit_text_model(create_small_df(spark, rows, "text string, lang string"))


def test_prefers_text_and_falls_back_to_page_metadata(spark, model, both_plans):
    urls = {
        "de": "http://blog.haus.com/",
        "en": "http://news.house.com/",
        "fr": "http://fr.house.com/",
    }
    counts = {"de": 8, "en": 24, "fr": 8}
    crawl = [
        (
            urls[lang],
            make_html_page(generate_text(i, 20, SYLLABLES_BY_LANGUAGE[lang]), lang),
        )
        for lang in SYLLABLES_BY_LANGUAGE
        for i in range(counts[lang])
    ]
    cases = {
        (
            urls["en"],
            make_html_page(generate_text(1, 50, SYLLABLES_BY_LANGUAGE["de"]), "en"),
        ): "de",
        ("http://one.net/", make_html_page("12:30", "FR-ca")): "fr",
        (urls["fr"], make_html_page("12:30")): "fr",
        ("http://shop.haus.com:8080/", None): "de",
        ("http://unseen.de/", None): "de",
        ("http://unseen.org/", make_html_page("", "tlh")): "en",
    }
    result = collect_sorted(identify_languages(pages(spark, [*cases, *crawl]), model))
    assert [row.lang for row in result[: len(cases)]] == list(cases.values())
    assert (result[0].text_lang, result[0].declared_lang, result[1].text_lang) == (
        "de",
        "en",
        None,
    )
    assert result[0].confidence > 0.99 > result[2].confidence > 0.5


def test_downweights_language_declared_by_all_pages(spark, model):
    crawl = [
        (
            f"http://{lang}.test/",
            make_html_page(generate_text(i, 20, SYLLABLES_BY_LANGUAGE[lang]), "en"),
        )
        for lang in SYLLABLES_BY_LANGUAGE
        for i in range(30)
    ]
    result = collect_sorted(
        identify_languages(
            pages(spark, [("http://fr.test/", make_html_page("", "en")), *crawl]), model
        )
    )
    assert result[0].lang == "fr"


def test_assigns_language_to_every_edge_case_page(spark, model):
    df = pages(
        spark,
        [
            (None, text)
            for text in (
                *EDGE_CASE_TEXTS,
                generate_text(2, 100_000, SYLLABLES_BY_LANGUAGE["fr"]),
            )
        ],
    )
    result = collect_sorted(
        identify_languages(
            with_conflicting_columns(df.union(df), "host", "lang", "votes"), model
        )
    )
    assert len(result) == 2 * len(EDGE_CASE_TEXTS) + 2 and result[-1].lang == "fr"
    assert all(
        row.lang in SYLLABLES_BY_LANGUAGE and 1 / 3 <= row.confidence <= 1
        for row in result
    )


def test_tie_selects_first_language_and_untrained_model_returns_undetermined(
    spark, model
):
    blank_page = pages(spark, [(None, None)])
    assert identify_languages(blank_page, model).first()[2:4] == (
        "de",
        pytest.approx(1 / 3),
    )
    untrained_model = fit_text_model(
        create_small_df(spark, [], "text string, lang string")
    )
    assert identify_languages(blank_page, untrained_model).first().lang == UNDETERMINED
    assert identify_languages(pages(spark, []), model).isEmpty()


def test_text_model_accuracy_on_held_out_documents(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    trained_model = fit_text_model(docs.filter(f"NOT ({queries.HELD_OUT})"))
    held_out = docs.filter(queries.HELD_OUT).collect()
    predictions = trained_model.log_likelihoods(
        pa.array([doc.text for doc in held_out])
    ).argmax(axis=1)
    assert sum(
        trained_model.languages[prediction] == doc.lang
        for prediction, doc in zip(predictions, held_out)
    ) >= 0.97 * len(held_out)
