"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
every stage's result to the shared folder and reads it back for the next one, so
a lost executor never repeats more than one stage.

Documents without a text, with an empty one or with fewer than 20 words go in the
first stage.  Null ids, languages and sources are kept: rows are told apart by
themselves, not by their id, so a row delivered twice counts as a copy.  An empty
table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.jobs import tokenizer_file
from marketpulse.llm.mixing import mixed_documents
from marketpulse.llm.packing import pack_examples
from marketpulse.llm.personal_data import redact
from marketpulse.llm.quality_rules import keep_good
from marketpulse.llm.simhash import keep_one_per_group
from marketpulse.session import new_store
from marketpulse.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of copies and near copies, the document with the smallest id stays."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data and secrets are replaced by the name of their kind."""
    return _recounted(redact(docs))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources are repeated or thinned until each has its target share of words."""
    return _recounted(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are tokenised and packed into training sequences."""
    return pack_examples(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        store = new_store(spark, f"corpus-stage-{number}")
        result.write.parquet(store)
        docs = spark.read.schema(result.schema).parquet(store)
    return docs
