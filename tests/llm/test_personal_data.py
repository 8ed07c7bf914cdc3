"""Personal data against Python's own regular expressions. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

from loadkit.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_strict_formats_match_python(make_docs):
    rng = random.Random(5)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1"]
    parts += ["00010.1.1.001", "a.b@c-d.example", "x@y", "@", "_", "%", "+1 (275) 555-2469", "+", "(", ") ", ".", "-", " "]
    parts += ["7", "42", "é", "😀", "\n", "\x01", "\x02", "user@host.example_next@host.example"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 12))) for i in range(600)}
    total = 0
    for row in personal_data.find_personal_data(make_docs(texts)).collect():
        for kind, pattern in PATTERNS.items():
            expected = [m.span() for m in re.finditer(pattern, texts[row.doc_id]) if valid(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == expected, (kind, texts[row.doc_id])
            total += len(expected)
    assert total > 500


def test_trees_add_likely_numbers_only(make_docs):
    texts = {
        1: "please call (415) 555-0132 today",
        2: "my SSN is 078-05-1120.",
        3: "on 2021-11-07 and 07/11/2021, pages 1950-1953",
        4: "write to jane.doe [at] example [dot] com",
        5: "call +1 (415) 555-0132",
        6: None,
        7: "x" * 100_000 + "@",
    }
    rows = {r.doc_id: [s.match for s in r.likely] for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    assert rows == {
        1: ["(415) 555-0132"],
        2: ["078-05-1120"],
        3: [],
        4: ["jane.doe [at] example [dot] com"],
        5: [],
        6: [],
        7: [],
    }


def test_numbers_beside_other_numbers(make_docs):
    numbers = {
        "call {} 2024-03-01": ["(415) 555-0132"],
        "phone: {} {}": ["0415 555 0132", "0416 555 0133"],
        "tel. {} {} {}": ["415-555-0132", "415-555-0199", "(415) 555-0107"],
        "my SSN is {} 2021-11-07": ["078-05-1120"],
        "contact {} {}": ["415 555 0132", "415 555 0199"],
    }
    texts = {i: text.format(*found) for i, (text, found) in enumerate(numbers.items())}
    rows = {r.doc_id: [s.match for s in r.likely] for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    assert rows == dict(enumerate(numbers.values()))


def test_empty_table(make_docs):
    assert personal_data.find_personal_data(make_docs({})).collect() == []


def test_very_long_texts(make_docs):
    # made up for the test: more digits, domain parts and spelt-out dots than any real text has
    texts = {1: "7" * 1_000_000, 2: "a@b" + ".c" * 100_000, 3: "a [at] b" + " [dot] c" * 50_000, 4: "1 2-" * 100_000}
    rows = {r.doc_id: r for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    assert [len(rows[i].email) for i in texts] == [0, 1, 0, 0]
    assert rows[2].email[0].end == len(texts[2]) and not any(r.card for r in rows.values())


def test_trees_find_what_strict_formats_miss(make_docs):
    # made-up people and things, in sentences that the trees were not fitted on
    rng = random.Random(5)
    personal = {
        "(###) ###-####": ["You can reach me at {} after six.", "Call {} for details.", "My new number is {}, please note."],
        "###.###.####": ["Tel. {}", "You can reach me at {}.", "Fax {} or visit us."],
        "###-##-####": ["SSN {}", "His number {} was on the form."],
        "0#### ######": ["ring me on {} please", "Tel: {}", "mobile {}"],
        "DE## #### #### #### #### ##": ["IBAN {}", "Send it to {} by Monday."],
        "C########": ["passport {}", "Passport no. {}"],
        "1#/11/198#": ["born {}", "Date of birth: {}"],
        "ann## [at] mail.example [dot] org": ["write to {} today"],
    }
    harmless = {
        "201#-11-1#": ["It was signed on {}.", "The meeting of {} is off."],
        "1#/11/201#": ["due on {} at noon"],
        "1## ### ###": ["a town of {} people"],
        "1########": ["order {} has shipped", "build {} failed"],
        "AB######": ["part {} is sold out"],
        "19##-20##": ["her work from {} is lost"],
        "12:4#:1#": ["at {} the race began"],
    }
    texts, expected = {}, {}
    for forms, wanted in ((personal, True), (harmless, False)):
        for form, sentences in forms.items():
            for _ in range(40):
                number = re.sub("#", lambda _: rng.choice("0123456789"), form)
                expected[len(texts)] = [number] if wanted else []
                texts[len(texts)] = "Dear all, thanks for coming. " + rng.choice(sentences).format(number) + " Yours, Jo"
    found = {r.doc_id: [s.match for s in r.likely] for r in personal_data.find_personal_data(make_docs(texts)).collect()}
    people = [i for i, numbers in expected.items() if numbers]
    assert sum(found[i] == expected[i] for i in people) >= 0.9 * len(people)
    assert sum(bool(found[i]) for i in expected if not expected[i]) <= 0.02 * (len(texts) - len(people))
