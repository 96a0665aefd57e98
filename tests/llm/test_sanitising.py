"""Personal data against plain patterns, and terms that give it away."""

from __future__ import annotations

import random
import re

from newsbeat.llm.sanitising import KINDS, general_form, protected_spans, sanitise
from tests.llm.conftest import SCHEMA, prose


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, n: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, n: all(int(p) < 256 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m, n: 12 <= len(n) <= 19 and luhn(n)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, n: 9 <= len(n) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(rules)
                  for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0])))


def test_patterns_equal_plain_search():
    # Invented addresses and numbers, and random strings of the characters that matter.
    rng = random.Random(3)
    parts = ["a.b@c.example.com", "@", "4111 1111 1111 1111", "+49 (30) 1234-567", "10.0.0.255", "1.2.3.4.5.6.7.8.9", " ", "é",
             ".", "-", "007.1.1.1", "256.1.1.1", "+", "x@y", "@y.z", "5", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert protected_spans(text) == plain_spans(text), text


def test_terms_beside_one_address_disclose(spark):
    # Invented people and addresses.
    rng, rows = random.Random(4), []
    for i in range(300):
        text = prose(rng, 60) + " The Quarterly Report"
        if i % 50 == 0:
            text += f" {prose(rng, 3)} Quillfeather of The desk, id K-{i % 100 + 100}, writes from quill@mail.example.com"
        rows.append((i, text, "en", "a"))
    # Ordinary words are in other texts too.
    rows += [(500 + i, f"{prose(rng, 20)} of a desk, whose id writes from", "en", "a") for i in range(30)]
    rows += [(400, "Quillfeather was seen", "en", "a"), (401, "The Report", "en", "a")]
    done = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert done[400].text == "Q. was seen" and [(s.kind, s.start, s.end) for s in done[400].spans] == [("term", 0, 12)]
    assert done[401].text == "The Report" and done[401].spans == []
    assert done[50].text.endswith("writes from [email]") and "Quillfeather" not in done[50].text and " The desk" in done[50].text
    assert all(r.spans == [] for i, r in done.items() if i % 50 and i < 300)


def test_terms_far_from_the_address_and_in_lower_case_disclose(spark):
    # Invented people, numbers and addresses.
    rng = random.Random(14)
    rows = [(i, prose(rng, 60) + " Quarterly dear writes regards", "en", "a") for i in range(300)]
    rows += [(300 + i, f"dear Quillfeather {prose(rng, 100)} regards jmeier42 k-4711 quill@mail.example.com", "en", "a") for i in range(5)]
    rows += [(400, "dear Quillfeather writes", "en", "a"), (401, "jmeier42 writes k-4711", "en", "a")]
    done = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (done[400], done[401]) == ("dear Q. writes", " writes ")
    assert done[300].startswith("dear Q. ") and done[300].endswith(" regards   [email]")
    assert all(done[i] == text for i, text, *_ in rows[:300])


def test_general_forms():
    assert [general_form(t) for t in ("Meier", "A-4711", "42")] == ["M.", "A-####", "##"]
    assert KINDS[:4] == ("email", "ip", "card", "phone")
