"""Runnable corpus jobs: (spark, folder of landed tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import chat, collocations, decontamination, html_text, language, licenses, mixing, neighbours, personal_data, quality, shards, simhash, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: its doc_id falls into `part` of `parts`, by CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a license, and the licenses whose wording it has; score: share of words in it."""
    found = table(spark, folder, "documents").select("doc_id", licenses.find_licenses(F.col("text")).alias("f"))
    starts, base = F.col("f.places.start"), F.array_distinct("f.places.label")
    return found.select(
        "doc_id",
        "f.n_words",
        F.size("f.places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "f.labels")), ",").alias("labels"),
        F.col("f.covered").alias("score"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    out = held_out(5, 0)
    model = language.fit(documents.where(F.col("doc_id").isNotNull() & ~out))
    found = documents.select("doc_id", out.alias("held_out"), language.identify(F.col("text"), model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found, by inner product, for every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighed 3, 1, 2 in turn, takes from each document."""
    documents = table(spark, folder, "documents").select("doc_id", "source", mixing.count_words().alias("words"))
    mixed = mixing.mix(documents, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model learned from the labels of three quarters of them."""
    documents, out = table(spark, folder, "documents"), held_out(4, 2)
    model = quality.fit(documents.where(~out), table(spark, folder, "labels").where(~out))
    found = documents.select("doc_id", out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", html_text.extract(F.col("html"), html_text.fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, and which."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"), shards.document_bytes().alias("bytes")
    )
    return shards.shard(documents, 24, size=F.col("bytes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document: how many in usual spelling, and where all are."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", personal_data.find(F.col("text"), personal_data.fit(documents)).alias("f"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("f.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("f.known"), 256).alias("base_sha256"), written("f.all").alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, a row for each."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    found = found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts)
    return found.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What is read back from every formatted conversation (conv_id, turn, role, text): sizes and digests."""
    done = chat.format_conversations(chat.reply_chain(conversations))
    return done.select(F.col("root.conversation").alias("conv_id"), chat.digest(F.col("text"), F.col("loss")).alias("d")).select("conv_id", "d.*")
