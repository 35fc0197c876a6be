"""The corpus operators over a folder of tables, one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontamination import benchmark_matches, contaminated
from courtside.llm.line_templates import without_recurring_lines
from courtside.llm.mixing import mix_sources
from courtside.llm.near_duplicates import NO_ID, near_duplicates
from courtside.llm.private_data import KINDS, private_spans
from courtside.llm.quality_classifier import quality_score, train
from courtside.llm.quality_rules import quality_verdicts
from courtside.llm.repeats import without_repeats
from courtside.llm.sharding import shuffled_shards
from courtside.llm.text_frames import digests, fill_in_middle, frame_texts
from courtside.llm.token_counts import token_counts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = benchmark_matches(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "found.longest")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier document has are cut out."""
    kept = without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of each document: 85% of three-word shingles in common."""
    found = near_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text"), words=3, percent=85)
    doc_id, component = F.nullif("id", F.lit(NO_ID)), F.nullif("component_id", F.lit(NO_ID))
    return found.select(doc_id.alias("doc_id"), "n_shingles", component.alias("component_id"), doc_id.eqNullSafe(component).alias("kept"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three quarters of the labels."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    weights = train(documents, table(spark, sf_dir, "labels").filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(documents, weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn, and where they go.

    ``blocks`` names the packed blocks that hold words of the document, as shard:slot in order, comma-joined.
    """
    mixture = mix_sources(table(spark, sf_dir, "documents").select("doc_id", "text", "source"), (5, 2, 1))
    places = F.transform(F.array_sort(F.collect_list(F.struct("shard", "slot"))), lambda p: F.concat_ws(":", p["shard"], p["slot"]))
    taken = mixture.pieces.groupBy("source", "begin").agg(F.sum("n_words").alias("taken"), F.array_join(places, ",").alias("blocks"))
    worded = mixture.sized.filter("size > 0").join(taken, ["source", "begin"], "left")
    return worded.unionByName(mixture.sized.filter("size = 0"), allowMissingColumns=True).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("blocks", F.lit("")).alias("blocks"))


def shuffled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in a uniform shuffle over 16 shards with equally many documents."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(rows, shards=16).select(
        "row.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of each document and whether fixed and risk-controlled rules keep it."""
    rows = quality_verdicts(table(spark, sf_dir, "documents").select("doc_id", "text", "lang"), table(spark, sf_dir, "labels"))
    m = F.col("measures")
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    return rows.select("row.doc_id", m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
                       m.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words.alias("n_repeat_words"), failed.alias("base_failed"),
                       (~failed & F.col("passes")).alias("kept"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document has e-mail addresses, IP addresses, card numbers and phone numbers."""
    found = private_spans(table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("row.doc_id", *[of_kind(kind) for kind in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once boilerplate lines are dropped."""
    kept = without_recurring_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_sizes(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """How many tokens each document has, and whether that is more than ``limit``.

    ``tokenizer`` is a sentencepiece model, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, sf_dir, "documents"), model).withColumn("over_limit", F.col("n_tokens") > limit)


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with proof that the text can be rebuilt."""
    made = fill_in_middle(frame_texts(table(spark, sf_dir, "documents")))
    sums = digests(F.col("example.output"), F.col("example.form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "example.form", "example.prefix_chars", "example.middle_chars", sums.alias("sums")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("sums.output").alias("output_sha256"), F.col("sums.restored").alias("restored_sha256"))
