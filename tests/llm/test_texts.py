"""Operators on document texts against brute force, with odd rows.  All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.decontaminate import align, find_leaks
from tickvault.llm.hashing import CHUNK, RollingHash
from tickvault.llm.language import identify_languages
from tickvault.llm.mixing import mix_sources
from tickvault.llm.quality import KIND_OF, KINDS, PAIRS, features, score_quality
from tickvault.llm.simhash import near_copies, trie_pairs
from tickvault.llm.substrings import remove_repeats, repeated_strings

DOCS = "doc_id long, text string, lang string, source string, score string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs():
    """Near copies, a shared passage, repeated rows, ties, null, empty, blank and very long texts."""
    rng = random.Random(11)
    base, passage = text(rng, 400), text(rng, 60)
    words = base.split()
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :]), "xx", "a", None) for i in range(1, 25)]
    rows += [(100 + i, f"{text(rng, 30)} {passage} {text(rng, 50)}", "xx", "b", None) for i in range(12)]
    rows += [(200, None, None, None, None), (201, "", "xx", None, None), (202, " \n\t", "xx", "é", None), (203, "été " * 300, "yy", "b", "x")]
    rows += [(204, text(rng, 120_000), "xx", "a", None), (205, base, "xx", "a", None), (205, base, "xx", "a", None), (206, "one two", "yy", "c", None)]
    return rows


@pytest.mark.parametrize("crowd", [3, 1000])
def test_removed_bytes_match_brute_force(table, odd_docs, crowd):
    length = 60
    data = [(r[0], (r[1] or "").encode()) for r in odd_docs]
    seen = Counter(hash(t[i : i + length]) for _, t in data for i in range(len(t) - length + 1))
    want = []
    for doc, t in data:
        mask = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[hash(t[i : i + length])] > 1:
                mask[i : i + length] = True
        kept = np.frombuffer(t, np.uint8)[~mask[:-1]].tobytes()
        want.append((doc, kept, len(t) - len(kept), int((np.diff(np.r_[False, mask].astype(int)) == 1).sum())))
    got = [(r.doc.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(table(odd_docs, DOCS), length, crowd).collect()]
    assert sorted(got) == sorted(want)


def test_columns_of_aligned_texts_find_equal_strings():
    rng = random.Random(3)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab\xff") for _ in range(rng.choice([0, 1, 5, 20]))) for _ in range(rng.choice([1, 2, 9]))]
        places = np.array([rng.randint(0, 4) for _ in texts])
        seen = Counter((i - p, t[i : i + 3]) for t, p in zip(texts, places, strict=True) for i in range(len(t) - 2))
        want = [len(t) - i >= 3 and seen[i - p, t[i : i + 3]] > 1 for t, p in zip(texts, places, strict=True) for i in range(len(t))]
        assert repeated_strings(texts, places, 3).tolist() == want


def fingerprint(value):
    words = (value or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(table, odd_docs):
    prints = [(r[0], fingerprint(r[1])) for r in odd_docs]
    group = {d: d for d, _ in prints}
    before: dict = {}
    while before != group:
        before = dict(group)
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_copies(table(odd_docs, DOCS)).collect())
    assert got == sorted((d, f, group[d]) for d, f in prints)
    assert near_copies(table([], DOCS)).count() == 0


def test_trie_pairs_are_all_close_pairs():
    rng = np.random.default_rng(2)
    center = rng.integers(0, 1 << 63, dtype=np.uint64)
    values = np.unique(np.array([center ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4)))) for _ in range(300)]))
    want = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2}
    a, b = trie_pairs(values, np.array([0, len(values)]), 2)
    pairs = [(max(x), min(x)) for x in zip(a.tolist(), b.tolist(), strict=True)]
    assert set(pairs) == want and len(pairs) == len(want)


def test_components_of_chains_and_hubs(table):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(table(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 40)}


def test_edited_benchmark_items_are_found(table):
    rng = random.Random(8)
    items = [(i, text(rng, 40), "x") for i in range(6)] + [(90, None, "x"), (91, "", "x")]
    edited = items[1][1].split()
    edited[7], edited[20:21] = "changed", []
    half = " ".join(items[2][1].split()[:15])
    docs = [
        (1, f"{text(rng, 200)} {items[0][1].upper()}! {text(rng, 100)}", None, None, "a"),
        (2, f"{text(rng, 20)} {' '.join(edited)} {text(rng, 9)}", None, None, None),
        (3, f"{text(rng, 300)} {half} {text(rng, 300)}", None, None, None),
        (4, None, None, None, None),
        (5, "", None, None, None),
    ] + [(10 + i, f"{items[3][1]} {text(rng, 30)}", None, None, None) for i in range(40)]
    found = find_leaks(table(docs, DOCS), table(items, "item_id long, text string, doc_id string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1)} | {(10 + i, 3) for i in range(40)}
    assert find_leaks(table([], DOCS), table(items, "item_id long, text string, doc_id string")).count() == 0


def test_items_with_many_inserted_words_are_found(table):
    rng = random.Random(9)
    words = text(rng, 300).split()
    doc = " ".join([text(rng, 10), *words[:150], text(rng, 105), *words[150:], text(rng, 200)])
    found = find_leaks(table([(1, doc, None, None, None)], DOCS), table([(7, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)] and found[0].similarity >= 0.825


def test_alignment_equals_a_textbook_one():
    rng = np.random.default_rng(3)
    items = [rng.integers(1, 5, rng.integers(1, 12)).astype(np.uint64) * np.uint64(4) for _ in range(200)]
    passages = [rng.integers(1, 5, rng.integers(1, 20)).astype(np.uint64) * np.uint64(4) for _ in range(200)]
    for item, passage, found in zip(items, passages, align(items, passages), strict=True):
        score = [0] * (len(passage) + 1)
        for word in item:
            row = [score[0] - 1]
            for i, other in enumerate(passage):
                row.append(max(score[i] + (1 if word == other else -1), score[i + 1] - 1, row[i] - 1))
            score = row
        assert found == max(score)


def test_half_copied_and_short_items(table):
    rng = random.Random(12)
    words = text(rng, 40).split()
    docs = [(1, " ".join([text(rng, 50), *words[:24], text(rng, 50)]), None, None, None), (2, "So it is: Forty-two, he said.", None, None, None)]
    items = table([(7, " ".join(words)), (8, "forty two"), (9, "two he"), (10, "IT"), (11, "..."), (12, "two forty")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(table(docs, DOCS), items, min_similarity=0.5).collect()}
    assert found[1, 7] == pytest.approx(0.6, abs=0.03)
    assert {k: v for k, v in found.items() if k[0] == 2 and v >= 0.8} == {(2, 8): 1.0, (2, 9): 1.0, (2, 10): 1.0}


def test_items_are_found_in_any_script(table):
    rng = random.Random(10)

    def run(first, n):
        return "".join(chr(first + rng.randrange(40)) for _ in range(n))

    items = {i: run(first, 40) for i, first in enumerate((0x4E00, 0x3042, 0x0E01))} | {3: "“one’s” own — “two’s” other… “three’s” last"}
    docs = [(i, f"{run(0x5000, 30)}{item}。{run(0x5000, 30)}", None, None, None) for i, item in items.items() if i < 3]
    docs.append((3, "so \"one's\" own - \"two's\" other... \"three's\" last", None, None, None))
    found = find_leaks(table(docs, DOCS), table(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 1.0) for i in range(4)]


def test_mix_meets_its_targets(table):
    rng = random.Random(4)
    docs = [(i, text(rng, rng.randint(1, 80)), None, rng.choice(["a", "b", "c", "é", None]), None) for i in range(1500)]
    docs += [(5000, None, None, "a", None), (5001, "", None, "zero", None), (5002, "tiny text", None, "B", None)]
    rows = mix_sources(table(docs, DOCS)).collect()
    again = mix_sources(table(docs, DOCS).repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert len(rows) == len(docs) and all(r.copies <= 3 and r.taken == r.copies * r["size"] for r in rows)
    names = sorted({r[3] for r in docs} - {None}) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    size = {s: sum(len((d[1] or "").split()) for d in docs if d[3] == s) for s in names}
    capped: set = set()
    while True:
        free = sum(size.values()) - sum(3 * size[s] for s in capped)
        share = {s: free * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names if s not in capped}
        more = {s for s, t in share.items() if t > 3 * size[s]}
        if not more:
            break
        capped |= more
    target = share | {s: 3 * size[s] for s in capped}
    for s in names:
        own = [r for r in rows if r.source == s]
        assert all(r.target == pytest.approx(target[s]) for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 40
    assert mix_sources(table([], DOCS)).count() == 0


def test_languages_and_quality_are_learned(table, spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    calls = identify_languages(docs, F.col("doc_id") % 3 != 1).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 3 = 1").collect()
    assert sum(r.lang_pred == r.lang for r in calls) > 0.97 * len(calls)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = score_quality(docs, labels, F.col("doc_id") % 3 != 1).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    good, bad = ([r.score for r in scores if r.quality == q] for q in (1, 0))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.97


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [b"One, two!", b"", b"x", "é é é".encode(), b"", b"The end. The end."]
    hashes = RollingHash(CHUNK + 1)
    offsets = np.cumsum([0, *map(len, texts)])
    together = features(hashes, offsets, np.frombuffer(b"".join(texts), np.uint8))
    for found, one in zip(together, texts, strict=True):
        alone = features(hashes, np.array([0, len(one)]), np.frombuffer(one, np.uint8))[0]
        assert np.array_equal(found, alone)
        counts = np.zeros(PAIRS)
        for a, b in zip(one, one[1:]):
            counts[KIND_OF[a] * (len(KINDS) + 2) + KIND_OF[b]] += 1
        assert np.allclose(found[:PAIRS], np.sqrt(counts / max(len(one), 1)))


def test_quality_needs_no_labels_of_bad_texts(table):
    rng = random.Random(7)
    good = [(i, f"{text(rng, 60)}. {text(rng, 30)}.", None, None, None) for i in range(700)]
    bad = [(1000 + i, " ".join(rng.choice(["$$$ !!!", "BUY NOW", "| * | *", "123 #"]) for _ in range(40)), None, None, None) for i in range(300)]
    labels = table([(i, 1) for i in range(0, 700, 3)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table(good + bad, DOCS), labels).collect()}
    assert np.mean([scores[d[0]] < 0.5 for d in bad]) > 0.95 and np.mean([scores[d[0]] >= 0.5 for d in good]) > 0.95


def test_texts_that_nothing_can_be_learned_from(table, odd_docs):
    calls = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(odd_docs, DOCS)).collect()}
    assert calls[200] == calls[201] == calls[202] == ("und", 0.0) and calls[203][0] == "yy"
    none = table([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(table(odd_docs, DOCS), none).collect()} == {0.5}
    assert identify_languages(table([], DOCS)).count() == 0
