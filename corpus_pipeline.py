"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps; the last one
returns where their tokens lie in training sequences. Every stage is written as Parquet before the
next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.llm.jaccard_join import near_duplicate_groups
from eventmetrics.llm.jobs import tokenizer_file
from eventmetrics.llm.language_id import UNDETERMINED, fit_profiles, identify_language, noise_bound
from eventmetrics.llm.packing import pack, token_pieces
from eventmetrics.llm.secrets import mask_secrets
from eventmetrics.runtime import write_table

#: More dimensions than naming a language needs, as they tell sentences of a few words from noise.
DIMENSIONS = 2048
#: Documents handed to a Python worker at a time. Whole texts are long, so Spark's usual 10,000 would fill an executor's memory.
ROWS_AT_ONCE = 500


def _hand_over_few(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or no more like a language of the labels than noise of their length."""
    _hand_over_few(spark)
    profiles = fit_profiles(docs, dimensions=DIMENSIONS)
    found = identify_language(docs, profiles)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= noise_bound(profiles, F.length("text")))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and a hash of the whole row decides between equal ids. Of rows that
    are equal in all columns one stays. Documents without words are no duplicates.
    """
    _hand_over_few(spark)
    # Two hashes of all columns and of where they are null, as one would be the same for two of very many rows.
    row = F.struct(*[F.xxhash64(F.lit(seed), *docs.columns, *[F.col(c).isNull() for c in docs.columns]).alias(f"hash{seed}") for seed in (1, 2)])
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row.alias("row")).alias("key"), "text")
    groups = near_duplicate_groups(keyed, "key").where("n_shingles > 0")
    rows = groups.groupBy("key.row").agg(F.max(F.col("key") != F.col("component_id")).alias("other"), F.count("*").alias("n"))
    found = write_table(rows.where("other or n > 1").select("row", "other"), "near-duplicates")
    docs = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    single = docs.join(found, "row", "left_anti")
    repeated = docs.join(found.where("not other"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a mark; documents without any stay as they are."""
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    _hand_over_few(spark)
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret masking", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
