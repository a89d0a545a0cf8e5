"""The text operators over whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txwatch.llm import (bpe, decontamination, fingerprints, packing, pii, runs, sharding, simhash, substrings,
                         toxicity, whitening)


def _held_out() -> Column:
    """Every fifth document by the checksum of its id; labels of these are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's chance of being toxic, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~_held_out())
    scored = toxicity.with_toxicity(docs, toxicity.train_on(docs, labels), ["doc_id"])
    return scored.select("doc.doc_id", "out.score").select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id that its near-duplicate links reach."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return simhash.near_duplicate_groups(docs, width=3, max_bits=2).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{base}/documents.parquet"), packing.tokenizer_path())


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document."""
    docs = pii.find_personal_data(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))

    def listed(kinds):
        return F.array_join(F.concat(*[F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
                                       for k in kinds]), ",")

    return docs.select("doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in pii.PATTERNS],
                       F.sha2(listed(pii.PATTERNS), 256).alias("base_sha256"),
                       listed([*pii.PATTERNS, "likely"]).alias("spans"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_benchmark_passages(
        spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{base}/benchmark.parquet"), window=10)
    return found.select("doc.doc_id", F.col("n_words").cast("bigint").alias("n_words"),
                        F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def order_free_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Each document's paragraph fingerprint, and its likeness to an edited text and to the next document."""
    return fingerprints.with_half_replaced(spark.read.parquet(f"{base}/documents.parquet"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat 35 words in a row from elsewhere, and a digest of the others."""
    kept = substrings.without_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def curve_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 40 along a curve over language, source and size, with its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    dims = {"lang": sharding.sortable(F.col("lang")), "source": sharding.sortable(F.col("source")), "size": F.col("size")}
    placed = sharding.hilbert_shards(docs, dims, F.xxhash64("doc_id", "text_crc32"), shards=40)
    return placed.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, its strongest one, and digests of all runs and of the text without repeats."""
    found = runs.with_runs(docs, ["doc_id"]).select("doc.doc_id", "out.runs", "out.collapsed")
    none = F.lit(None).cast(runs.RUNS[len("array<"):-1])
    # Runs come in order of start and period, so the first of the strongest ones stays.
    best = F.aggregate("runs", none, lambda b, r: F.when(
        b.isNull() | (r["length"] * b["period"] > b["length"] * r["period"]), r).otherwise(b))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, base: str, most: int = 32) -> DataFrame:
    """Every embedding's whitened coordinates along the strongest components of all, one row for each."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit(rows)
    error = whitening.identity_error(rows, model, most) if model else 0.0
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values[:most]] if model else []).cast("array<double>")
    made = whitening.whitened(rows, model, most, carry=["vec_id"])
    return made.select("doc.vec_id", F.posexplode("out.whitened").alias("place", "whitened"), "out.deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))


def byte_pair_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens each document has, and digests of their ids and of the text decoded from them."""
    automaton = bpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    tokens = bpe.encoded(docs, automaton, ["doc_id"]).select("doc.doc_id", "out.ids")
    return bpe.decoded(tokens, automaton).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
