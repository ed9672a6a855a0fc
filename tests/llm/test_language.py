import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm.labelled import held_out, sample_per_label
from aislewise.llm.language import ByteConvNet, predict_language, train_language_model, windows_of

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["strø", "gn", "ück", "pf"], "cc": ["да", "не", "ко", "ри"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(i, text(rng, lang, rng.choice([2, 9, 80])), lang)
            for i, lang in enumerate(rng.choices("aa bb cc".split(), [8, 1, 1], k=900))]


def test_held_out_accuracy_and_odd_texts(spark, rows):
    docs = spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "", "bb"), (-3, "aa", None)],
                                 "doc_id long, text string, lang string")
    net = train_language_model(docs.where(~held_out()))
    got = docs.select("doc_id", "lang", "text", held_out().alias("held_out"),
                      predict_language(net, "text").alias("p")).select("*", "p.*").collect()
    tested = [r for r in got if r.held_out and r.text and r.lang]
    assert len(tested) > 200 and np.mean([r.lang == r.lang_pred for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 = ☃ ² Ⅷ",), ("x",),
                                 (text(random.Random(1), "bb", 60_000),)], "text string")
    assert [r.p.lang_pred for r in odd.select(predict_language(net, "text").alias("p"))
            .collect()][:3] == ["und"] * 3
    assert odd.select(predict_language(net, "text").alias("p")).collect()[4].p.lang_pred == "bb"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    net = train_language_model(docs)
    assert docs.select(predict_language(net, "text").alias("p")).first().p.lang_pred == "und"
    assert docs.limit(0).select(predict_language(net, "text").alias("p")).count() == 0


def test_windows_hold_every_byte():
    windows, owner, used = windows_of(["ab" * 300, "", "é"], 256)
    assert owner.tolist() == [0, 0, 0, 2] and used.tolist() == [256, 256, 88, 2]
    assert windows.shape == (4, 259) and (windows[:, 256:] == 0).all() and (windows[2, 88:] == 0).all()


def test_paired_tables_equal_plain_convolution():
    net = ByteConvNet(["a", "b"])
    x = windows_of(["Some Words, größer"], net.size)[0]
    pooled = [sum(t[k][x[0, k:k + net.size]] for k in range(w)).max(0) for w, t in net.tables.items()]
    logits = np.maximum(np.concatenate(pooled), 0) @ net.dense + net.bias
    assert np.allclose(net.probabilities(x)[0], np.exp(logits) / np.exp(logits).sum(), atol=1e-5)


def test_sample_is_bounded_and_repeats(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 50, "rare").when(F.col("id") < 60, None)
                                      .otherwise("common").alias("label"))
    counts = dict(sample_per_label(rows, "label", "id", 1000).groupBy("label").count().collect())
    assert counts["rare"] == 50 and 850 < counts["common"] < 1150 and None not in counts
