import random

import pytest
from pyspark.sql import functions as F

from aislewise.llm.decontamination import _document_windows, _item_templates, _window_filter, find_benchmark_items
from aislewise.sources.stage import checkpointed

ITEMS = [
    (1, "A farmer named Anna has 12 apples and gives 5 apples to Boris. How many apples does Anna keep after 3 days?"),
    (2, "The train leaves the old station at noon, travels 80 km along the river and stops before the bridge opens."),
    (3, "Too short."),
    (4, None),
    (5, "A farmer named Clara has 9 apples and gives 2 apples to David. How many apples does Clara keep after 4 days?"),
]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)

    def filler(n):
        return " ".join(rng.choice("the of river train apples gives and to stone cloud before".split())
                        for _ in range(n))

    return [
        (10, filler(300) + ". " + ITEMS[0][1] + " " + filler(50)),
        (11, filler(20) + ".\n" + ITEMS[0][1].replace("Anna", "Zoe").replace("12", "77").replace("5", "31")
         .replace("Boris", "Max Frank") + filler(9)),
        (12, ITEMS[0][1].replace("Anna keep", "Maria keep").replace("Anna has",
                                                                    "Zoe has")),  # Anna stands for two people
        (13, ITEMS[1][1].upper().lower()),
        (14, "The train leaves the old station at noon, " + filler(200)),
        (15, filler(3000)), (16, None), (17, ""), (18, "Too short."), (None, ITEMS[1][1]),
        (13, ITEMS[1][1].upper().lower()),
        (19, "12 " * 100_000 + ITEMS[1][1].replace("80 km", "95 miles")),
    ]


@pytest.mark.parametrize("most_in_memory", [0, 2_000_000])
def test_copies_and_changed_questions(spark, docs, most_in_memory):
    got = find_benchmark_items(spark.createDataFrame([(*d, "clash") for d in docs],
                                                     "doc_id long, text string, item_id string"),
                               spark.createDataFrame(ITEMS, "item_id long, text string"),
                               most_in_memory=most_in_memory).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {
        (10, 1, False), (10, 5, True), (11, 1, True), (11, 5, True), (13, 2, False), (18, 3, False), (None, 2, False),
        (19, 2, True)}
    assert len(got) == 8 and all(0.8 <= r.covered <= 1 for r in got)


@pytest.mark.parametrize("most_in_memory", [0, 2_000_000])
def test_words_around_a_copy_do_not_hide_it(spark, most_in_memory):
    items = [(1, "Anna Smith has 12 apples and gives 5 of them away before Smith goes home."),
             (2, "Near the river old Boris waits until the boat brings 7 letters to Boris"),
             (3, "Clara sells 9 old boats today.")]
    docs = [(1, "told by\n" + items[0][1]), (2, "told by Max " + items[0][1]), (3, items[1][1] + " Then it rains"),
            (4, "told by Max " + items[2][1]), (5, "told by Max " + items[0][1].replace("Smith", "Jones")),
            (6, "told by Max " + items[2][1].replace("Clara", "Zoe")),
            (7, "told by\n" + items[0][1].replace("Anna Smith", "Zoe Jones").replace("Smith", "Jones"))]
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"),
                               most_in_memory=most_in_memory).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {
        (1, 1, False), (2, 1, False), (3, 2, False), (4, 3, False), (5, 1, True), (6, 3, True), (7, 1, True)}


@pytest.mark.parametrize("most_in_memory", [0, 2_000_000])
def test_finds_every_verbatim_copy_in_any_letters(spark, most_in_memory):
    rng = random.Random(8)
    vocabulary = ["Anna", "Rome", "the", "of", "12", "3.5", "km", "boats", "Max", "sold", "when", "x", "=", "River", "old", "7"]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = {k: " ".join(words(rng.choice([1, 2, 3, 4, 5, 6, 9, 20]))) + rng.choice(["", ".", "?"]) for k in range(60)}
    docs = {}
    for k in range(150):
        copy = rng.choice([str.upper, str.lower, str])(items[rng.randrange(60)])
        docs[k] = " ".join([*words(rng.randrange(6)), copy, *words(rng.randrange(6))])

    def plain(text):
        return [w.strip(".?") for w in text.lower().split() if w.strip(".?=")]

    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"), most_in_memory=most_in_memory).collect()}
    for doc, text in docs.items():
        have = plain(text)
        for item, wanted in items.items():
            need = plain(wanted)
            copied = bool(need) and any(have[i:i + len(need)] == need for i in range(len(have) - len(need) + 1))
            if copied:
                assert not got[doc, item].changed and got[doc, item].covered == 1
            elif len(need) <= 4:
                assert (doc, item) not in got


def test_every_item_of_a_template_is_reported(spark):
    items = [*ITEMS, (6, ITEMS[4][1]), (7, ITEMS[1][1])]
    docs = [(1, ITEMS[4][1]), (2, ITEMS[0][1] + " " + ITEMS[4][1]), (3, ITEMS[1][1])]
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got) == [
        (1, 1, True), (1, 5, False), (1, 6, False), (2, 1, False), (2, 5, False), (2, 6, False), (3, 2, False),
        (3, 7, False)]


def test_large_benchmarks_leave_other_windows_in_the_documents(spark):
    items = checkpointed(_item_templates(spark.createDataFrame(ITEMS, "item_id long, text string"), "item_id", "text", 5))
    index = items.select(F.inline("windows").alias("at", "window"))
    rng = random.Random(3)
    docs = [(k, " ".join(str(rng.choice("abcdefgh")) * rng.randrange(1, 9) for _ in range(500))) for k in range(20)]
    docs = spark.createDataFrame([*docs, (20, ITEMS[0][1])], "doc_id long, text string")
    every = _document_windows(docs, "doc_id", "text", 5, [5])
    likely = _document_windows(docs, "doc_id", "text", 5, [5], likely=_window_filter(index))
    assert every.count() > 10_000 and likely.count() < 100
    assert likely.join(index, "window").count() == every.join(index, "window").count() > 0


def test_many_windows_leave_a_task_in_parts(spark):
    docs = spark.createDataFrame([(k, f"all {k} boats of the old town are sold here") for k in range(50)], "doc_id long, text string")
    whole, parts = (_document_windows(docs.coalesce(1), "doc_id", "text", 5, [5], most_rows=n) for n in (50_000, 10))
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_empty_tables(spark, docs):
    some, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in (docs, []))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_items(none,
                                items).count() == 0 and find_benchmark_items(some, items.limit(0)).count() == 0
