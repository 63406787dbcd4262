"""Queries for posting and résumé embeddings, and the similarity scores and clusters derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import candidates, clustering
from hireloom.operators.encoders import TextEncoder, TokenMeanEncoder
from hireloom.plans import embeddings
from hireloom.runtime import scratch_path
from hireloom.sources.tables import read_table


def load_default_encoder(spark: SparkSession, data_dir: str) -> TextEncoder:
    """Return an encoder that uses the ``token_vectors`` table as its weights."""
    return TokenMeanEncoder(read_table(spark, data_dir, "token_vectors"))


def embed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the embedding of each posting's description."""
    postings = read_table(spark, data_dir, "stored_postings")
    encoder = load_default_encoder(spark, data_dir)
    return embeddings.store_posting_embeddings(
        postings, encoder, scratch_path(spark, "embeddings")
    )


def embed_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embeddings of each résumé's objective, skills and target responsibilities."""
    return candidates.resume_embeddings(
        read_table(spark, data_dir, "resumes"), load_default_encoder(spark, data_dir)
    )


def objective_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity between each résumé's objective and the responsibilities of its target position."""
    return candidates.objective_fit(
        read_table(spark, data_dir, "resumes"), load_default_encoder(spark, data_dir)
    )


def refresh_embedding_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the description embedding store from the posting table, then update it incrementally from the feed."""
    encoder = load_default_encoder(spark, data_dir)
    path = scratch_path(spark, "embeddings")
    initial_df, incremental_df = (
        embeddings.append_new_embeddings(
            read_table(spark, data_dir, table), encoder, path
        ).frame
        for table in ("stored_postings", "posting_hits")
    )
    return initial_df.selectExpr("description", "false AS is_new", "embedding").union(
        incremental_df.selectExpr("description", "true AS is_new", "embedding")
    )


def cluster_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored postings into 16 job families, and return each posting's cluster and distance to its centroid."""
    postings = read_table(spark, data_dir, "stored_postings")
    return clustering.cluster_descriptions(
        postings, load_default_encoder(spark, data_dir)
    )
