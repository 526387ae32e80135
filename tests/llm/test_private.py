"""Surrogates for personal data: distinct, the same for each mention, and of the same form."""

import re
import time

from tarn.llm.private import _family, collisions, derange, find_private, pseudonymize, replace_private, surrogate

# made-up persons and numbers
ROWS = [(1, "Write to Anna Müller, anna.m@mail.example.com or +1 (988) 555-2485."), (2, "Mrs Müller (anna.m@mail.example.com) called +1 988 555 2485 from 10.20.30.40."),
        (3, "Card 4984250489669609 and 4984 2504 8966 9609; IBAN DE89 3704 0044 0532 0130 00; 123-45-6789."), (4, None), (5, ""), (6, "Nothing private in 2024, 3.14 or 12 000 words."),
        (7, "Ольга Иванова и Иван Петров"), (8, "word " * 30_000 + "a@b.example.org")]


def test_surrogates_keep_identity_and_form(spark):
    got = {r["doc_id"]: r for r in pseudonymize(spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, private int"), "k").collect()}
    assert got[4]["text"] is None and got[5]["text"] == "" and got[6]["text"] == ROWS[5][1]
    one, two = got[1]["text"], got[2]["text"]
    mail = re.search(r"\S+@\S+\.com", one)[0]
    assert mail in two and "anna" not in one + two
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\.$", one)
    assert re.sub(r"\D", "", one.split(" or ")[1]) == re.sub(r"\D", "", two.split("called ")[1].split(" from")[0])
    family = re.match(r"Write to (\w+) (\w+)", one)
    assert family[1] in "Maria Julia Laura Sophie Emma Claire Elena Lucia Carmen Ingrid Sabine Helen Alice Margaret Susan Camille Isabel Katharina Charlotte".split()
    assert f"Mrs {family[2]} (" in two and family[2] != "Müller"
    cards = re.match(r"Card (\d{16}) and (\d{4} \d{4} \d{4} \d{4});", got[3]["text"])
    assert cards[1] == cards[2].replace(" ", "") != "4984250489669609"
    assert [p["kind"] for p in got[3]["private"]] == ["card", "card", "iban", "ssn"]
    assert re.fullmatch(r"\w+ [А-Я]\w+ова и \w+ [А-Я]\w+ов", got[7]["text"])
    assert len(got[8]["text"]) == len(ROWS[7][1]) and not got[8]["text"].endswith("a@b.example.org")


def test_all_personal_data_of_the_corpus_is_replaced(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    replaced = replace_private(docs, "k")
    assert collisions(replaced).count() == 0 and replaced.columns == ["doc_id", "lang", "source", "n_chars", "text", "private"]
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    hard = re.compile(r"[\w.]+@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+\b|\+1 \(\d+\) \d+-\d+|\b\d{16}\b")
    found = 0
    for r in replaced.collect():
        for value in hard.findall(before[r["doc_id"]] or ""):
            found += 1
            assert value not in r["text"]
        if not r["private"]:
            assert r["text"] == before[r["doc_id"]]
    assert found > 5
    assert replace_private(docs.where("false"), "k").collect() == []


def test_numbers_are_deranged():
    for size in (2, 7, 100):
        assert sorted(derange(x, size, b"k" * 32) for x in range(size)) == list(range(size))
        assert all(derange(x, size, b"k" * 32) != x for x in range(size))
    assert surrogate("ip", "1.2.3.4", b"a" * 32) != surrogate("ip", "1.2.3.4", b"b" * 32)
    assert find_private("a 1.2.3.4. b") == [(2, 9, "ip")]


def test_names_are_found_by_form_and_context():
    # made-up persons
    for text, names in {
        "John Smith left.": "John Smith", "Mr John Smith is here.": "John Smith", "My friend Kofi Boateng waits.": "Kofi Boateng", "Then Ngugi Thiong said no.": "Ngugi Thiong",
        "Jean-Pierre DUPONT est là.": "Jean-Pierre DUPONT", "Вчера Анна Сергеевна Иванова ушла.": "Анна Сергеевна Иванова", "We met John F. Kennedy.": "John Kennedy",
        "Gestern rief Anna Müller an. Später ging Müller mit Anna und Müllers Hund.": "Anna Müller Müller Anna Müller", "Smith came. Later Will Smith left.": "Smith Will Smith",
        "The General Public License of New York. Der Hund und Die Katze. Peter Street. The The The.": "", "Tom Brown saw it. Brown bears are brown.": "Tom Brown",
    }.items():
        assert [text[a:b] for a, b, kind in find_private(text) if kind in ("given", "family")] == names.split(), text


def test_names_keep_their_surrogates_apart():
    names = [a + b + c for a in "BDKLMNPRST" for b in "aeiou" for c in ("na", "ra", "le", "n", "x")] + ["Anna", "Maria", "John", "Lena", "Nina"]
    assert len({surrogate("given", n, b"k" * 32) for n in names}) == len(set(names))
    assert surrogate("family", "DUPONT", b"k" * 32) == surrogate("family", "Dupont", b"k" * 32).upper()


def test_national_phone_numbers():
    # made-up numbers
    for number in ("06 12 34 56 78", "06.12.34.56.78", "030 1234567", "(030) 123 45 67", "0171/1234567", "612 34 56 78", "91 123 45 67", "020 7946 0958", "8 (912) 345-67-89"):
        assert find_private(f"a {number}, b") == [(2, 2 + len(number), "phone")], number
    assert find_private("Tel. 612 345 678") == [(5, 16, "phone")]
    assert find_private("612 345 678 people on 01.02.2024 15:30, 12/05/2024 or 2024-01-02") == []


def test_equal_addresses_share_a_surrogate(spark):
    # made-up addresses
    rows = spark.createDataFrame([(1, "from 10.0.0.1 on"), (2, "from 10.0.0.01 on"), (3, "from 10.0.0.2 on")], "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in pseudonymize(rows, "k").collect()}
    assert got[1] == got[2] != got[3]


def test_family_names_with_and_without_an_ending_never_meet():
    # made-up names
    stems = [a + b + c + d for a in "БВГДЖЗКЛМНПРСТ" for b in "аеиоу" for c in "бвгджзклмнпрст" for d in ("", "ан", "ов", "ин", "ел", "ар", "им", "ус")]
    names = {stem + ending for stem in stems for ending in ("", "ов", "ова", "ин", "ский", "ская", "ко")}
    assert len(names) > 50_000
    assert len({_family(name, b"k" * 32) for name in names}) == len(names)


def test_long_texts_of_initials_and_versions_take_seconds():
    for part in ("A. ", "1.2.", "A-", "Aa-", "1 2 "):
        start = time.monotonic()
        find_private(part * (1_000_000 // len(part)))
        assert time.monotonic() - start < 60, part
