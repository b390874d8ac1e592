"""Language identification: held-out accuracy on made-up languages, and edge cases."""

import random

from newsflow.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "un", "ge", "ö"], "cc": ["ka", "un", "zo", "ll"]}


def text(rng, lang, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, lang), lang, "x") for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    labelled = spark.createDataFrame(rows[:200] + [(1, None, "aa", ""), (2, "12", "aa", ""), (3, "x", None, "")], SCHEMA)
    languages = language.fit(spark, labelled)
    assert list(languages) == ["aa", "bb", "cc"]
    odd = [(900, None, "", ""), (901, "", "", ""), (902, "1 2 !", "", ""), (903, text(rng, "bb", 20000).upper(), "", "")]
    found = {r.doc_id: r for r in
             language.identify(spark, spark.createDataFrame(rows[200:] + odd, SCHEMA), languages).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]


def test_without_labels_everything_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "words", None, "")], SCHEMA)
    assert language.fit(spark, docs) == {}
    assert language.identify(spark, docs, {}).first().lang_pred == "und"
    assert language.identify(spark, docs.limit(0), {}).count() == 0
