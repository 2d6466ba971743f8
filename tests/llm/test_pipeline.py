"""Each stage of the corpus pipeline on odd documents, made up for the test."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeghiklmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, words(99, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


SHARED = words(50, 60)
ODD = [
    (1, f"{words(1, 80)} {SHARED} \ufffd {words(2, 80)}", "xx", "a", 1, "x"),
    (2, f"{words(3, 80)} {SHARED} é {words(4, 80)}", "xx", None, None, None),
    (3, None, None, "a", None, None),
    (4, "", "xx", "b", 0, None),
    (5, f"{words(5, 50)} {words(99, 40)}", "xx", "b", 9, None),
    (6, words(6, 200), "xx", "b", 9, None),
    (6, words(6, 200), "xx", "b", 9, None),
]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_empty_tables(spark, table, folder, name, stage):
    docs = table(ODD, COLUMNS)
    kept = stage(spark, docs, folder)
    assert sorted(kept.columns) == sorted(docs.columns)
    ids = {r.doc_id for r in kept.collect()}
    assert {"language": {1, 2, 5, 6}, "near-copies": {1, 2, 3, 5, 6}, "benchmark leaks": {1, 2, 3, 4, 6}}.get(name, ids) == ids
    assert stage(spark, table([], COLUMNS), folder).isEmpty()


def test_documents_stay_if_no_language_is_named(spark, table, folder):
    docs = table([(*row[:2], None, *row[3:]) for row in ODD], COLUMNS)
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() == len(ODD)


def test_cuts_leave_whole_characters(spark, table, folder):
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table(ODD[:2], COLUMNS), folder).collect()}
    assert SHARED not in kept[1] and kept[1].startswith(words(1, 80)) and "\ufffd" in kept[1] and "é" in kept[2]
