"""Line rules against plain Python counts, and the verdict on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from loadkit.llm import line_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_python(make_docs):
    rng = random.Random(8)
    parts = ["a", "b", "c", "é😀", "$|", "x#", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\xa0", "\x1c", "a b c a b"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(400)} | {900: None, 901: "w " * 40_000}
    texts |= {i + 1000: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) for i in range(200)}
    rows = line_rules.apply_line_rules(make_docs(texts).withColumnRenamed("lang", "content")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_common_lines_deplete_documents(make_docs):
    rng = random.Random(9)

    def text(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    banner = text(40)
    texts = {i: f"{banner.upper()} {i:02}\n{text(30 if i < 20 else 90)}" for i in range(60)}
    texts |= {100 + i: text(70) for i in range(40)}
    texts |= {200 + i: texts[100] for i in range(60)}  # copies of one text make no line common
    kept = {r.doc_id: r.kept for r in line_rules.apply_line_rules(make_docs(texts)).collect()}
    assert kept == {i: i >= 20 for i in texts}
    elsewhere = make_docs({i: texts[i] for i in range(20)}, source="other").union(make_docs([(5, None)], source=None))
    assert sum(r.kept for r in line_rules.apply_line_rules(elsewhere).collect()) == 20


def test_boilerplate_is_common_on_hosts_of_any_size(make_docs):
    rng = random.Random(10)

    def text(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    banner = text(40)
    texts = {i: f"{banner}\nmenu\n{text(30)}" for i in range(30)} | {100 + i: text(60) for i in range(900)}
    rows = {r.doc_id: r for r in line_rules.apply_line_rules(make_docs(texts)).collect()}
    assert {i: r.kept for i, r in rows.items()} == {i: i >= 100 for i in texts}
    assert {r.common_words for i, r in rows.items() if i < 100} == {40}  # one word needs a share of the host


def test_common_lines_are_taken_off(make_docs):
    rng = random.Random(11)

    def text(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    own = {i: f"{text(60)}\n\n  {text(60)} é" for i in range(30)}
    texts = {i: f"Home | News | About {i:02}\n{t}\nall rights reserved\n" for i, t in own.items()}
    texts |= {100: None, 101: "", 102: "a\n\nb\n"}
    found = {r.doc_id: r.text for r in line_rules.apply_line_rules(make_docs(texts)).collect()}
    assert found == {i: f"{t}\n" for i, t in own.items()} | {i: texts[i] for i in (100, 101, 102)}


def test_common_lines_match_python(make_docs):
    rng = random.Random(12)
    lines = ["Menu", " menu ", "page 1 of 9", "PAGE 2 of 7", "all rights reserved", "", "\t", "a b", "é è ê", "\xa0"]
    lines += [f"line number {chr(97 + i)}" for i in range(12)]
    hosts = {host: ["\n".join(rng.choices(lines, k=rng.randint(0, 5))) for _ in range(60)] for host in ("x", "y")}
    want = {}
    for host, texts in hosts.items():
        plain = {
            text: [re.sub("[1-9]", "0", line.lower().strip(" \t\n\x0b\f\r")) for line in text.split("\n")]
            for text in texts
        }
        # every text with a line that isn't empty counts for its host
        size = sum(any(found) for found in plain.values())
        often = Counter(line for found in plain.values() for line in set(found) if line)
        for text, found in plain.items():
            words = [len(re.split(r"[\x20\x09-\x0D]+", line)) for line in found]
            places = [
                i for i, line in enumerate(found) if often[line] > 7 and (words[i] >= 3 or often[line] > 0.2 * size)
            ]
            if places:
                want[host, text] = (sum(words[i] for i in places), places)
    pairs = [(host, text) for host, texts in hosts.items() for text in texts]
    docs = make_docs({}).sparkSession.createDataFrame(pairs, "source string, text string")
    common = line_rules.common_line_words(docs, share=0.2, texts=7)
    hashed = docs.distinct().selectExpr("source as host", "text", "xxhash64(text) as content")
    rows = common.join(hashed, ["host", "content"]).collect()
    assert {(r.host, r.text): (r.common_words, sorted(r.places)) for r in rows} == want
    assert len(want) > 40


def test_empty_table(make_docs):
    assert line_rules.apply_line_rules(make_docs({})).collect() == []
