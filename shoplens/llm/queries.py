"""Reports that apply the corpus operators to whole stored tables.

Each takes ``(spark, folder of tables)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    centroid_clustering, decontamination, jaccard_join, line_dedup, packing, page_text,
    personal_data, quality_sampling, substring_dedup, token_alignment, toxicity, vector_search, vocabularies,
)
from shoplens.sources.tables import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by 5 are held out of learning, so
    that ``score`` can be judged on them.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_model(documents, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page, and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = page_text.extract_text(pages, page_text.fit_scores(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vector_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier one holds."""
    return line_dedup.remove_repeated_chunks(read_table(spark, folder, "documents").select("doc_id", "text", "n_chars"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as the labels let expect of good quality, drawn by how much they read like good ones."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter("quality IS NOT NULL")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    weights = quality_sampling.log_weights(documents, labels.filter("quality = 1"))
    return quality_sampling.resample(weights, int(share * documents.count()))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with its place."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of their token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), packing.vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"
    )


def repeated_runs_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 20 words that stand earlier, as counts and a fingerprint."""
    kept = substring_dedup.remove_repeated_runs(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and its number of links."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its cluster and distance, after three rounds with 16 centroids."""
    return centroid_clustering.cluster_vectors(read_table(spark, folder, "embeddings")).drop("centroid")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return token_alignment.align_documents(read_table(spark, folder, "documents"), *map(vocabularies.read_vocabulary, names))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document.

    ``base_sha256`` fingerprints the mail addresses, IP addresses, cards and telephone
    numbers; ``spans`` lists these and all other kinds as kind:start:end.
    """
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"),
    )
