"""The operators over whole tables; each job takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import clusters, decontaminate, htmltext, infill, licenses, likelihood, mixing, nearcopies, neighbours, quality, toxicity
from contrail.llm.storage import documents

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
LABELLED = 20_000  # labelled documents that a classifier learns from, at most about


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, with their places."""
    return decontaminate.find_items(documents(spark, tables, "doc_id", "text"), table(spark, tables, "benchmark"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every page."""
    return htmltext.render(table(spark, tables, "pages"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of documents that match a licence notice or text."""
    return licenses.scan(documents(spark, tables, "doc_id", "text"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(documents(spark, tables, "doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish"
    )


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents linked by at least 90 % common shingles of three words."""
    return nearcopies.near_copies(documents(spark, tables, "doc_id", "text"), size=3, percent=90)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, tables, "embeddings").select("vec_id", "embedding")
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"))


def _fold(parts: int, held: int) -> Column:
    """Whether a document is in the fold that is held out of learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == held


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = LABELLED) -> DataFrame:
    """doc_id, text and label of about `most` labelled documents, or all if fewer, chosen by a hash.

    The bound lets the labels be broadcast, so that no text is shuffled.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter("label is not null")
    share = min(1.0, most / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, by a model that has not learned from a third of them."""
    docs, held = documents(spark, tables, "doc_id", "text"), _fold(3, 1)
    model = toxicity.fit(labelled(docs, table(spark, tables, "labels"), "toxic").filter(~held))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How good every document is, by a model that has not learned from a fifth of them."""
    docs, held = documents(spark, tables, "doc_id", "text"), _fold(5, 0)
    model = quality.fit(labelled(docs, table(spark, tables, "labels"), "quality").filter(~held))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a model that has not learned from a seventh of them."""
    held = _fold(7, 2)
    learned = documents(spark, tables, "doc_id", "text").withColumn("learn", ~held)
    scored = likelihood.score(learned)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infill_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of all documents arranged for filling in the middle, and of the texts read back from them."""
    arranged = infill.arrange(documents(spark, tables, "doc_id", "text"))
    digests = F.sha2("output", 256), F.sha2(infill.restored(F.col("output"), F.col("form")), 256)
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of all vectors around forty centroids."""
    return clusters.cluster(table(spark, tables, "embeddings"))
