"""Runnable jobs: each takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole and
returns a DataFrame. Settings are those for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import (
    chat,
    decontamination,
    embeddings,
    language,
    licenses,
    manifest,
    mixing,
    packing,
    repeats,
    secrets,
    simhash,
    toxicity,
    warc,
)
from aislewise.llm.labelled import held_out
from aislewise.sources.stage import checkpointed, shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its group of near copies."""
    return simhash.simhash_duplicates(_table(spark, data_dir, "documents"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on the rows not held out."""
    docs = _table(spark, data_dir, "documents")
    net = language.train_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       language.predict_language(net, "text").alias("p")).select(
        "doc_id", "held_out", "p.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the rows not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity.score_toxicity(model, "text").alias("p"))
    return scored.select("doc_id", "held_out", "p.score",
                         (F.col("p.score") >= 0.7).cast("int").alias("predicted"), "p.spans")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, places and a digest of the places of the basic kinds."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                            ",")

    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.flatten(F.transform(phrases, lambda m: m["places"]))
    return (found.withColumn("places", places)
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").alias("first_word"),
                    F.array_max("places").alias("last_word"), labels(phrases).alias("base_labels"),
                    labels(F.col("matches")).alias("labels"), "score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or with other values."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"),
                                                _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens; near copies never share one."""
    # the row's number and all that packing needs go along as the id, so texts are read only once
    row = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                   packing.token_estimate("text").alias("tokens"),
                   F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_words"))
    grouped = simhash.simhash_duplicates(_table(spark, data_dir, "documents").select(row.alias("id"), "text"), "id")
    return packing.pack_documents(grouped.select("id.*", "component_id"), F.col("tokens"),
                                  F.when(F.col("has_words"), F.col("component_id.row")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once per participant, with that participant as the assistant."""
    return chat.rotate_perspectives(_table(spark, data_dir, "conversations"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a WARC archive in the session's shared folder and read the archive back."""
    archive = warc.write_pages(_table(spark, data_dir, "pages"), shared_folder(spark))
    return warc.read_pages(spark, archive)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document. Sources weigh 3, 1 and 2 in
    turn; the mix is half as long again as the documents, which may be used twice."""
    docs = checkpointed(_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"), F.monotonically_increasing_id().alias("row")))
    targets = checkpointed(mixing.source_targets(docs, mixing.repeating_weights(docs, [3, 1, 2]), share=1.5, most_passes=2))
    row = F.struct("doc_id", "row")  # ids alone may repeat
    taken = mixing.mix_sources(docs.withColumn("id", row), targets, "id").groupBy("id").agg(F.sum("words").alias("taken"))
    known = docs.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return known.join(taken.select("id.row", "taken"), "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): its number of runs, the run with the most repeats, and
    digests of all runs and of the text without the repeats."""
    found = docs.select("doc_id", repeats.repeated_runs("text").alias("r")).select("doc_id", "r.*")
    # most repeats first, then the earliest start and the shortest period
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"),
                                                             r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verified_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts in column ``received`` against the manifest of ``docs``: the manifest's
    digests, the root that follows from each received row, and whether it is the dataset's."""
    def digest(text: str) -> Column:
        return manifest.row_digest("doc_id", "source", "lang", "n_chars", text)

    rows = docs.select(F.struct("doc_id", digest(received).alias("received")).alias("id"), "source", digest("text").alias("leaf"))
    checked = manifest.merkle_manifest(rows, "id")
    return checked.select("id.doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"),
                          manifest.folded_root("id.received").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
