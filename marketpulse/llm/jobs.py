"""The language-data operators applied to the landed tables.

Every job is ``job(spark, data_dir) -> DataFrame`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import quality_model, quality_rules
from marketpulse.llm.archives import index_archives, page_key, payload_digest, read_records, write_archives
from marketpulse.llm.digests import compare_with_edits
from marketpulse.llm.hard_negatives import mine_hard_negatives
from marketpulse.llm.license_scan import find_licenses
from marketpulse.llm.mixing import mix_sources
from marketpulse.llm.packing import pack_examples
from marketpulse.llm.personal_data import PROVEN, count_of_kind, find_personal_data, span_text
from marketpulse.llm.repeated_text import remove_repeats
from marketpulse.llm.simhash import near_duplicate_groups
from marketpulse.llm.tokens import token_counts
from marketpulse.llm.vectors import whole_numbers, whole_vectors
from marketpulse.llm.whitening import whitened_vectors
from marketpulse.session import new_store
from marketpulse.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"
#: A text with more tokens does not fit the context of the model.
CONTEXT_TOKENS = 1024

#: The licences whose phrases are counted place by place.
COUNTED_LICENSES = ("apache", "gpl", "mit")

#: Documents that score lower are taken as bad.
MIN_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents does the threshold table keep, and on what measures?"""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    judged = quality_rules.quality_verdicts(docs).drop("text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold personal data, and how much of each kind?"""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    proven = F.filter("spans", lambda s: s["kind"].isin(*PROVEN))
    return found.select(
        "doc_id",
        *[count_of_kind(kind).alias(f"n_{kind}") for kind in PROVEN],
        F.sha2(span_text(proven), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of one another?"""
    groups = near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources at their target weights?"""
    laid, pieces = mix_sources(read_table(spark, data_dir, DOCUMENTS))
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return laid.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens does each document have, and does it fit the context?"""
    counts = token_counts(read_table(spark, data_dir, DOCUMENTS), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of which document stands where in the training sequences?"""
    packed = pack_examples(read_table(spark, data_dir, DOCUMENTS), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do digests tell an edited copy of a document from another document?"""
    return compare_with_edits(read_table(spark, data_dir, DOCUMENTS))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences does each document name or quote, and where?"""
    scanned = find_licenses(read_table(spark, data_dir, DOCUMENTS))
    counted = F.filter("found", lambda s: s["is_phrase"] & s["label"].isin(*COUNTED_LICENSES))
    starts = F.transform("counted", lambda s: s["start"].cast("long"))

    def labels(spans: str):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scanned.withColumn("counted", counted).select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("counted").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, by a model that has not seen the held-out fold?"""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    held_out = F.coalesce(quality_model.fold() == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality_model.train(docs.where(~held_out), labels)
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that earlier documents have are gone?"""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return remove_repeats(docs, outputs={"kept_sha256": "sha2(kept_text, 256)"})


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors of other labels are most easily taken for each anchor's positives?

    Every hundredth vector is an anchor.  Every seventh carries a wrong label, as
    labels given by machine do.
    """
    rows = whole_vectors(read_table(spark, data_dir, EMBEDDINGS), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scored = rows.select("vec_id", label.alias("label"), whole_numbers("embedding", 256).alias("vector"))
    return mine_hard_negatives(scored, is_anchor=F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do pages come back from web archives as they went in, and which are stored only once?"""
    folder = new_store(spark, "web-archives")
    write_archives(read_table(spark, data_dir, PAGES), folder)
    records = read_records(index_archives(spark, folder))
    kind = dict(read_table(spark, data_dir, PAGES).dtypes)["page_id"]
    return records.select(
        page_key(F.col("id")).cast(kind).alias("page_id"),
        "payload_bytes",
        F.coalesce(payload_digest(F.col("payload")), F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_key(F.col("refers_to")).cast(kind).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each embedding stand on the main components, in standard deviations?

    ``deviation`` is the squared distance from the mean, times the squared number
    of vectors, in whole numbers; null where it does not fit 64 bits.
    """
    rows = whole_vectors(read_table(spark, data_dir, EMBEDDINGS), "embedding")
    found, model = whitened_vectors(rows.select("vec_id", whole_numbers("embedding", 1024, 100_000).alias("x")), "x")
    n, sums = (model.n, model.sums) if model else (0, [])
    apart = F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = (model.variances / model.total_variance).tolist() if model and model.total_variance else []
    return found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )
