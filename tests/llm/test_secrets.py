"""All credentials in these texts are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from aislewise.llm import jobs
from aislewise.llm.secrets import EVERYTHING, RULES, Rule, find_secrets, redacted, trigram_query

ASSIGN = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    parts = ["password", "PassWD", "secret", "tOken", "api_key", "APIKEY", "api__key", "=", ":", " ", "  ", '"',
             "'", "abc", "hunter22", "x=1",
             "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7 + "Z", "0123456789abcdef", "deadbeef", "F", "é😀",
             "\n", "-", "token=token: abcdefg", "tok", "Key"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(800)]
    texts += [None, "", "filler é " * 100_000 + 'secret: "made-up-value"', "a" * 24, "a" * 23,
              "ghp_" + "a1B2" * 9]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"),
                                                             (None, "token = abcdef", "clash")]


def test_spans_equal_plain_scan(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = find_secrets(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.secrets
                if s.kind in ("assign", "access", "hex")] == brute(r.text)
    assert [s.kind for r in got if (r.text or "").startswith("ghp_") for s in r.secrets] == ["github"]


def test_digest_columns(spark, rows, tmp_path):
    spark.createDataFrame(rows,
                          "doc_id long, text string, source string").write.parquet(
                              f"{tmp_path}/documents.parquet")
    texts = {i: t for i, t, _ in rows}
    for r in jobs.secret_scan(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect():
        want = brute(texts[r.doc_id])
        assert (r.n_assign, r.n_access,
                r.n_hex) == tuple(sum(k == w[0] for w in want) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s,
                                                        e in want).encode()).hexdigest()


def test_trigram_queries():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["access"] == {frozenset({"aki", "kia"})} and queries["hex"] == EVERYTHING
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"] and len(queries["assign"]) == 6
    assert trigram_query("ab") == EVERYTHING and trigram_query("(abc|x+)d") == EVERYTHING
    assert trigram_query("(abc|xyz+)") == {frozenset({"abc"}),
                                           frozenset({"xyz"})} or trigram_query("(abc|xyz+)") == EVERYTHING


def test_rules_without_trigrams_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "ab12 zz")], "doc_id long, text string")
    assert [tuple(s) for s in find_secrets(docs, (Rule("digits", "[0-9]+"),)).first()
            .secrets] == [(2, 4, "digits")]
    assert find_secrets(docs.limit(0)).count() == 0


def test_time_grows_with_the_number_of_secrets(spark):
    # strings of digits made up for the test
    times = []
    for n in (4_000, 16_000):
        text = " ".join(f"é{k:024x}" for k in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        (row,) = find_secrets(docs).select("secrets", redacted("text", "secrets").alias("clean")).collect()
        times.append(time.perf_counter() - start)
        assert len(row.secrets) == n and row.clean == " ".join(["é[secret]"] * n)
    assert times[1] < 8 * times[0] + 2
