"""All addresses and numbers here are made up."""

import re
import time

from helpers import frame, prose

from orderlens.llm.personal_data import find_personal_data, learn_field, pattern_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b+c@x-y.example.com, or @b.c@d.e f@g h@@i.j k@l.m@n.o", "1.2.3.4.5.6.7.8 999.1.1.1 0.0.0.255 1.2.3 001.002.003.0004 x1.2.3.4y",
    "4111 1111-1111 1111 and 4111111111111112 5500005555555559-1 12345", "+1 (243) 555-5526, +12 34 +1234567 +1 234567890123456 ++49 30 1234567.",
    "٣٤٥ ½ é@x.example.com 🙂 7.7.7.7", "", "no data",
]


def accepted(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_patterns_match_plain_expressions():
    for text in TEXTS:
        assert pattern_spans(text) == [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if accepted(k, m[0])]


def test_long_words_take_no_time():
    began = time.time()
    assert pattern_spans("a" * 300_000 + " " + "1" * 300_000 + " @") == [] and time.time() - began < 5


def test_short_forms_of_a_known_number_are_found(spark):
    phone = lambda i: f"+1 (2{i % 90 + 10}) 555-{1000 + i}"
    docs = [(i, f"{prose(i, 9)} {phone(i)} {prose(i, 9)} 20{i % 90 + 10} {i % 7}.") for i in range(300)]
    text = f"Call {phone(5)} today. {prose(1, 200)} Again: 555-1005. In 2015, 42 did."
    docs += [(900, text), (901, None), (902, ""), (903, "555-1005 alone"), (904, prose(3, 50) + " 2015")]
    table = frame(spark, docs, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(table, learn_field(table)).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in got[900].spans]
    assert found[0] == ("phone", phone(5)) and set(found[1:]) <= {("phone", "555-1005")} and len(got[900].base_spans) == 1
    assert all(not got[i].spans for i in (901, 902, 903, 904)) and len(got) == len(docs)
    assert all(got[i].spans == got[i].base_spans for i in range(300))
    assert find_personal_data(table.limit(0), learn_field(table.limit(0))).collect() == []


def test_numbers_that_the_patterns_miss_are_found(spark):
    """A made-up phone number and the number after it are too long for one match; nothing else is in the text."""
    docs = [(i, f"{prose(i, 9)} +1555{1000000 + 7 * i} {prose(i, 9)} {10000 + i} {i % 7}.") for i in range(300)]
    docs += [(900, "+15551234567 12346"), (901, "12345 12345"), (902, "In 2015, 42 did.")]
    table = frame(spark, docs, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(table, learn_field(table)).collect()}
    assert got[900].base_spans == [] and [tuple(s) for s in got[900].spans] == [("phone", 0, 12)]
    assert got[901].spans == got[902].spans == [] and all(got[i].spans == got[i].base_spans for i in range(300))
