"""Account numbers, national ids and keys of services."""

from __future__ import annotations

import re

import pytest

from starling.llm import surrogates


def test_numbers_and_keys_keep_their_form(spark):
    # Invented numbers and keys.
    found = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606", "123-45-6789"]
    found += ["sk_live_" + "4eC39HqLyjWDarjtT1zd", "ghp_" + "16C7e42F292c6912E7710c83"]
    kept = ["AB12 with words", "DE89", "2020-01-11", "1234-56-78901", "snake_case_name", "a_function_with_a_long_name", "ROOM 12 IS ON THE LEFT"]
    docs = spark.createDataFrame([(k, f"so: {t}, then") for k, t in enumerate(found + kept)], "doc_id long, text string")
    done = surrogates.replace_personal_data(docs, "k")
    got = {r.doc_id: r for r in done.collect()}
    assert [got[k].entities for k in range(len(got))] == [[t] for t in found] + [[]] * len(kept)
    for k, old in enumerate(found):
        new = got[k].surrogates[0]
        assert new != old and got[k].text == f"so: {new}, then"
        assert re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", new))) == re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", old)))
    assert [got[k].surrogates[0][:2] for k in range(3)] == ["DE", "GB", "FR"] and got[4].surrogates[0].startswith("sk_live_")
    assert surrogates.collisions(done).count() == 0


def test_introduced_names_are_found_and_ordinary_phrases_stay(spark):
    # Invented people.
    texts = ["Hello, my name is Angela Weberin.", "Written by Pedro Alvarez in May", "My name is long", "The New York Times, Written By Hand", "Контакт: меня зовут Ефросинья Лапина"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.entities for r in surrogates.replace_distinctly(docs, "k").collect()}
    assert got == {0: ["Angela Weberin"], 1: ["Pedro Alvarez"], 2: [], 3: [], 4: ["Ефросинья Лапина"]}


def test_no_name_takes_the_surrogate_of_a_listed_one(spark):
    # All names of the form of "Mary", of which one would meet a listed name's surrogate.
    hard, soft = "BCDFGHJKLMNPQRSTVWXZ", "bcdfghjklmnpqrstvwxz"
    names = [a + v + b + w for a in hard for v in "aeiouy" for b in soft for w in "aeiouy"]
    docs = spark.createDataFrame([(f"Mr {n}",) for n in [*names, "Anna", "Emma", "Paul"]], "text string")
    done = surrogates.replace_personal_data(docs, "k")
    assert done.select("surrogates").distinct().count() == len(names) + 3
    assert surrogates.collisions(done).isEmpty()


def test_colliding_surrogates_are_made_anew(spark, monkeypatch):
    docs = spark.createDataFrame([("a@b.org",), ("c@d.org",), (None,)], "text string")
    plain = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda entity, key: plain(entity, key) if key == "k'" else "'x@y.org'")
    done = surrogates.replace_distinctly(docs, "k")
    assert done.select("text").distinct().count() == 3
    with pytest.raises(RuntimeError, match="same surrogates"):
        surrogates.replace_distinctly(docs, "other")
