"""Credentials in texts.  All keys, names and addresses below are made up for the test."""

import random
import re
import string

from tickvault.llm.credentials import credential_spans, find_credentials

KEY = "AKIA" + "EXAMPLE7" * 2
BARE = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"


def kinds(text, reach=400):
    return [(kind, text[start:end]) for (start, end, kind), _ in credential_spans(text, reach)]


def clear_by_plain_loop(text):
    """Maximal runs and greedy matches, one character after the other."""
    found, at = [], 0
    while at < len(text):
        stop = at
        while stop < len(text) and text[stop] in "0123456789abcdef":
            stop += 1
        if stop - at >= 24:
            found.append((at, stop, "hex"))
        at = max(stop, at + 1)
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        stop = at + 4
        while stop < len(text) and text[stop] in string.ascii_uppercase + string.digits:
            stop += 1
        if stop - at >= 20:
            found.append((at, stop, "access"))
        at = stop
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "apikey", "api_key") if text[at:].lower().startswith(n)), None)
        value = name and re.match("[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text[at + len(name) :])
        if not value:
            at += 1
            continue
        if len(value[1]) >= 6:
            found.append((at, at + len(name) + value.end(), "assign"))
        at += len(name) + value.end()
    return sorted(found)


def test_clear_spans_equal_a_plain_loop():
    rng = random.Random(5)
    parts = ["AKIA", "ABC123", "token", "Secret", "API_key", "passwd", "=", ": ", '"', "'", " ", "\n", "é😀", "ſecret=abcdef1", "0123456789ab", "cafe", "x", "=abc", ".=-"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        clear = [s for s, _ in credential_spans(text) if s[2] in ("assign", "access", "hex")]
        assert sorted(clear) == clear_by_plain_loop(text), text


def test_weak_parts_need_their_complement():
    assert kinds(f"see {BARE} and https://api.example.org/v1") == []
    assert kinds("user=build at https://api.example.org/v1") == []
    assert kinds(f"{KEY} {BARE}") == [("access", KEY), ("secret", BARE)]
    assert kinds(f"user=build {BARE} host=db.example.org") == [("user", "user=build"), ("secret", BARE), ("endpoint", "host=db.example.org")]
    assert kinds("https://a.example.org user: build, token: abcdefgh") == [
        ("endpoint", "https://a.example.org"), ("user", "user: build"), ("assign", "token: abcdefgh")
    ]


def test_parts_of_other_scopes_do_not_count():
    assert kinds(f"{KEY}\n\n{BARE}") == [("access", KEY)]
    assert kinds(f"{KEY}{' .' * 300}{BARE}") == [("access", KEY)]
    assert kinds(f"{KEY}{' .' * 300}{BARE}", reach=1000) == [("access", KEY), ("secret", BARE)]


def test_each_part_names_the_nearest_identifier():
    text = f"user=one {BARE}\nuser=two {BARE[::-1]}"
    second = text.index("user=two")
    assert [owner for _, owner in credential_spans(text)] == [0, 0, second, second]


def test_odd_rows(table):
    long = "word " * 50_000 + "token=abcdefgh"
    rows = [(1, None, "a"), (2, "", "b"), (3, "token=abcdefgh", "c"), (3, "token=abcdefgh", "c"), (4, long, None)]
    found = find_credentials(table(rows, "doc_id int, text string, spans string")).collect()
    assert sorted((r.doc_id, [(s.start, s.end) for s in r.spans]) for r in found) == [
        (1, []), (2, []), (3, [(0, 14)]), (3, [(0, 14)]), (4, [(250_000, 250_014)])
    ]
    assert find_credentials(table([], "doc_id int, text string")).isEmpty()
