"""All names, addresses and numbers here are made up."""

from catalogframes.llm import surrogates

TEXTS = [
    "Mail ann.b7@mail2.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111.",
    "ANN.B7@MAIL2.EXAMPLE.COM called from 97.51.17.173; ring +1 017 555 7713.",
    "Mrs Laura Bergdorf met Mr. Hallmann and Laura Winterby.", "Hallmann, said Herr Hallmann.",
    "Госпожа Ирина Кузина и Иван Кузин", None, "", "nothing here 12 3.5 and no-one@", "Frau LAURA",
]


def test_surrogates_keep_kind_format_and_coreference(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, TEXTS[0])], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, b"a made-up key")
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 1 and sorted(map(str, rows)) == sorted(map(str, surrogates.replace_personal_data(docs, b"a made-up key").collect()))
    new = {r.doc_id: r.text for r in rows}
    assert [new[i] for i in (5, 6, 7)] == TEXTS[5:8]
    pairs = {}
    for i, text in enumerate(TEXTS):
        old, now = list(surrogates.mentions(text or "")), list(surrogates.mentions(new[i] or ""))
        assert [m[2] for m in old] == [m[2] for m in now]  # the same kinds: gender and script too
        for a, b in zip(old, now):
            assert pairs.setdefault(a[2:], b[2:]) == b[2:] and a[3] != b[3]
    assert len(set(pairs.values())) == len(pairs) > 10
    card = next(b[1] for a, b in pairs.items() if a[0] == "card")
    assert surrogates._luhn(card) == 0 and card[0] == "4"
    assert new[1].split()[0].isupper() and new[0].count("(") == 1


def test_colliding_surrogates_are_made_anew(spark, monkeypatch):
    names = [("latin-f", name.lower()) for name in surrogates.GIVEN["latin-f"]] + [("latin", f"name{i}") for i in range(300)]
    given = surrogates.assign(spark.createDataFrame(names, "kind string, entity string"), b"k").collect()
    assert len(given) == len({(r.kind, r.surrogate) for r in given}) == len(names)


def test_phone_numbers_of_many_forms():
    for number in ("06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "0033 6 12 34 56 78", "030 123456", "(030) 123456",
                   "0221/1234567", "+41791234567", "0791234567", "+49 (0)30 123456", "079 123 45 67", "612 34 56 78"):
        text = f"Tel. {number}, bitte"
        (found,) = surrogates.mentions(text)
        assert text[found[0]:found[1]] == number and found[2] == "phone"
        for attempt in range(20):
            made = surrogates.dress(number, "phone", surrogates.invent(b"k", "phone", found[3], attempt))
            assert [m[2] for m in surrogates.mentions(f"Tel. {made}, bitte")] == ["phone"]
    for other in ("01.02.2024", "01.02.2024 12:30", "2024-01-15", "05/12/2023", "0.123456789", "1234567", "3.14159"):
        assert not surrogates.mentions(f"am {other} war"), other


def test_further_mentions_of_a_name_are_replaced(spark):
    text = "Hallmann kam. Frau Dr. Hallmann traf Anna. The Hallmann-Haus, HALLMANNS Hund, the end."
    (row,) = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"k").collect()
    assert "hallmann" not in row.text.lower() and row.n_replaced == 4
    name = row.text.split()[0]
    assert row.text == text.replace("Hallmann", name).replace("HALLMANN", name.upper())


def test_given_names_never_stand_for_themselves(spark):
    names = [(kind, name.lower()) for kind, some in surrogates.GIVEN.items() for name in some]
    for key in (b"a", b"b"):
        given = surrogates.assign(spark.createDataFrame(names, "kind string, entity string"), key).collect()
        assert len(given) == len(names) and all(r.entity != r.surrogate for r in given)


def test_no_documents(no_docs):
    assert surrogates.replace_personal_data(no_docs, b"k").count() == 0
