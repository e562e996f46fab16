import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar.llm.personal_data import disguised_spans, find_personal_data, luhn, plain_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def by_definition(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == 3 and 8 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


@settings(max_examples=2000, deadline=None)
@given(st.text("ab1209.@+-() é4", max_size=40))
def test_plain_spans_follow_the_patterns(text):
    assert plain_spans(text) == list(by_definition(text))


def test_card_numbers_are_checked():
    # Invented numbers; the first passes the check sum, the second does not.
    assert plain_spans("x 41111111-1111 1111 y") == [(2, 2, 20)]
    assert plain_spans("4111111111111112") == []


def found(text):
    return [(kind, text[s:e]) for kind, s, e in disguised_spans(text, plain_spans(text))]


def test_disguises_are_mapped_back_to_the_source():
    # Invented addresses and numbers, disguised for the test.
    assert found("é write to jo.doe [at] mail (dot) example dot org now") == [
        (0, "jo.doe [at] mail (dot) example dot org")
    ]
    assert found("call +four nine one two, three four five six seven") == [(3, "+four nine one two, three four five six seven")]
    assert found("mail jоe@exаmple.org") == [(0, "jоe@exаmple.org")]
    assert found("ip １０.0.0.７ here") == [(1, "１０.0.0.７")]
    assert found("a host at 10.0.0.7 answers") == []
    assert found("he was at home and the dot was there; one two three") == []


def test_disguised_dots_and_spelled_digits_of_any_length():
    # Invented addresses and numbers, disguised for the test.
    for ip in (
        "192[.]168[.]1[.]7", "10 dot 0 dot 0 dot 7", "one nine two dot one six eight dot one dot seven",
        "1 nine 2.168 (dot) one.7", "10.0.0 dot 7",
    ):
        assert found(f"the host {ip} answers") == [(1, ip)]
    assert found("this one 192[.]168[.]1[.]7") == [(1, "192[.]168[.]1[.]7")]
    assert found("call +49 one seven one 234 five six") == [(3, "+49 one seven one 234 five six")]
    assert found("pay 4111 one one one one 1111 1111 now") == [(2, "4111 one one one one 1111 1111")]
    assert found("ask jo dot doe at mail dot org") == [(0, "jo dot doe at mail dot org")]
    assert found("ask jo[.]m[.]doe [at] mail[.]org") == [(0, "jo[.]m[.]doe [at] mail[.]org")]
    assert found("12, 13, one dot two, 14 dot 15") == []


def test_every_document_is_answered(documents):
    rows = [(1, None), (2, ""), (3, "a@b.c, 1.2.3.4"), (3, "a@b.c, 1.2.3.4"), (None, "a at b dot c"), (5, "a" * 300_000)]
    out = {(r.doc_id, tuple(map(tuple, r.plain)), tuple(map(tuple, r.disguised))) for r in find_personal_data(documents(rows)).collect()}
    both = (("email", 0, 5), ("ip", 7, 14))
    assert out == {(1, (), ()), (2, (), ()), (3, both, ()), (None, (), (("email", 0, 12),)), (5, (), ())}
    assert find_personal_data(documents([])).collect() == []
