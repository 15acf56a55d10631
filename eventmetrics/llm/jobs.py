"""Ready-to-run corpus jobs over the documents, pages and embeddings tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmetrics.llm import filter_audit, fingerprints, language_id, licenses, packing, secrets, sentence_pieces, tight_packing, token_rollup, vector_search, warc
from eventmetrics.llm.jaccard_join import near_duplicate_groups
from eventmetrics.runtime import new_run_dir, write_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones.

    Documents with ``held_out`` true took no part in learning, so their labels measure the accuracy.
    """
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_id.fit_profiles(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and the places of all of them."""
    base = [r.kind for r in secrets.RULES[:3]]
    found = secrets.find_secrets(_read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    first = F.filter("spans", lambda s: s.place < len(base))
    return found.select("doc_id", *map(count, base), F.sha2(secrets.span_list(first), 256).alias("base_sha256"), secrets.span_list("spans").alias("spans"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a store that is loaded in batches.

    The last batch is committed twice, and a tenth of the documents is taken out and added again, as
    happens in a store that is kept up to date; the totals are those of the table.
    """
    store = new_run_dir(spark, "token-store")
    counts = write_table(token_rollup.count_tokens(_read(spark, tables_dir, "documents"), [tokenizer_file("byte_bpe_50k.json")]), "token-counts")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    for name, rows in (("load-1", part < 4), ("load-2", part.between(4, 6)), ("load-3", part > 6), ("load-3", part > 6)):
        token_rollup.commit(name, token_rollup.changes(added=counts.where(rows)), store)
    token_rollup.commit("take-out", token_rollup.changes(removed=counts.where(part == 0)), store)
    token_rollup.commit("add-again", token_rollup.changes(added=counts.where(part == 0)), store)
    return token_rollup.totals(token_rollup.open_store(spark, store))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them: size, digest and kind of record."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(warc.plan_records(_read(spark, tables_dir, "pages")), path)
    return warc.read_warc(spark, path).select(
        warc.page_of("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").cast("long").alias("refers_to"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document: where the well-known phrases stand, and all labels found."""
    found = licenses.find_licenses(_read(spark, tables_dir, "documents"))
    phrases = F.filter("matches", lambda m: m.phrase)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    places = F.transform(phrases, lambda m: m.word)
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m.share)), F.lit(0.0)).alias("score"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit whose second half is the next document's start.

    Shows how the estimates fall with an edit of half the text, and for unrelated neighbours.
    """
    docs = fingerprints.with_fingerprint(_read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    docs = fingerprints.with_next(docs, {"text": "next_text", "fingerprint": "next_fingerprint"}).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = fingerprints.with_fingerprint(docs.withColumn("edited", edited), "edited", "edited_fingerprint")
    text = lambda c: F.array_join(F.transform(c, lambda h: F.hex(h)), " ").alias(c)
    own = F.col("fingerprint")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), text("fingerprint"), text("edited_fingerprint"),
                       fingerprints.resemblance(own, F.col("edited_fingerprint")).alias("near_edited"), fingerprints.resemblance(own, F.col("next_fingerprint")).alias("near_next"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document: texts linked by a Jaccard similarity of 0.8 on five-word shingles."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text again."""
    return sentence_pieces.check_pieces(_read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def tightly_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in as few training sequences of 2048 tokens as possible; only longer ones are cut."""
    pieces = tight_packing.tokenise(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return tight_packing.pack_tightly(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def filter_order_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order that they could run in."""
    return filter_audit.audit_filters(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
