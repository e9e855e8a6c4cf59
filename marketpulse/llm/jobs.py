"""Named corpus jobs: each applies one operator to its whole table below a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import (byte_pairs, packing, periodic_runs, personal_data, quality, secret_scan, toxicity, vector_search,
                             web_archives, whitening, word_pieces)
from marketpulse.llm.common import documents, labels, table
from marketpulse.llm.encoders import Vocabulary
from marketpulse.llm.near_duplicates import Similarity, group_near_duplicates
from marketpulse.session import fresh_dir


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.assess(documents(spark, data_dir), labels(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.learn(docs, labels(spark, data_dir), ~held_out)
    return (toxicity.with_score(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return group_near_duplicates(documents(spark, data_dir), Similarity(words=3, percent=85))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048."""
    return packing.pack(documents(spark, data_dir), Vocabulary.load(spark, "byte_bpe_50k.tiktoken", described_by="byte_bpe_50k.json"), 2048)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long"), vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    vocabulary = Vocabulary.load(spark, "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.with_ids(documents(spark, data_dir).select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives and lists the records that are read back."""
    path = fresh_dir(spark, "web-archives")
    web_archives.write_archives(table(spark, data_dir, "pages"), path)
    return web_archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return word_pieces.token_counts(documents(spark, data_dir), word_pieces.word_pieces("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = secret_scan.with_secrets(documents(spark, data_dir).select("doc_id", "text"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(of(*kinds)), 256).alias("base_sha256"), _joined_spans(F.col("secrets")).alias("spans"))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 leading components of all embeddings, scaled to unit variance."""
    return whitening.whiten(whitening.whole_numbers(table(spark, data_dir, "embeddings"), "embedding", 64, 1_000_000))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` its periodic runs, the longest of them, and digests of all runs and of the collapsed text."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), "found").select("doc_id", "found.*")
    # runs come by start, then period, and of equally long ones the first counts
    longest = F.filter("runs", lambda r: r["length"] == F.array_max(F.col("runs.length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", F.get(longest, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
