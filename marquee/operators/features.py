"""Content features of catalog movies: TF-IDF terms, genres and scaled quality."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import minmax_scaled, tokens
from marquee.operators.popularity import quality_score
from marquee.operators.ranking import global_top_k, top_k

VOCABULARY_SIZE = 2000
GENRE_WEIGHT = 2.0


def term_counts(catalog: DataFrame, stop_words: Collection[str] = ()) -> DataFrame:
    """(movie_id, term, tf): occurrences of each token in each overview, ``stop_words`` (in any case) left out."""
    stopped = [F.lower(F.lit(w)) for w in stop_words]
    return (catalog.select("movie_id", F.explode(tokens("overview")).alias("term"))
            .filter(~F.array_contains(F.array(*stopped), F.col("term")) if stopped else F.lit(True))
            .groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(tf: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the largest corpus count (ties by term), with df.

    The result has at most ``size`` rows, so joining it to the term counts is
    a broadcast of known size.
    """
    per_term = tf.groupBy("term").agg(F.sum("tf").alias("total"),
                                      F.count(F.lit(1)).alias("df"))
    return global_top_k(per_term, size, [F.col("total").desc(), F.col("term").asc()]).select(
        "term", "df")


def tfidf_features(catalog: DataFrame, size: int = VOCABULARY_SIZE, stop_words: Collection[str] = ()) -> DataFrame:
    """(movie_id, term, weight): tf * (ln((1 + N) / (1 + df)) + 1), L2-normalised
    per movie over vocabulary terms; N is the number of catalog movies.

    ``stop_words`` go before anything is counted, so other terms take their
    places in the vocabulary.
    """
    n_docs = catalog.agg(F.count(F.lit(1)).alias("n_docs"))
    # Feeds the vocabulary, the weights and the norms: tokenised once.
    tf = term_counts(catalog, stop_words).persist()
    vocab = vocabulary(tf, size).crossJoin(F.broadcast(n_docs)).select(
        "term", (F.log((1.0 + F.col("n_docs")) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    raw = tf.join(F.broadcast(vocab), "term").select(
        "movie_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, "movie_id").select(
        "movie_id", "term", (F.col("w") / F.col("norm")).alias("weight"))


def keywords(weights: DataFrame, k: int = 10) -> DataFrame:
    """Each movie's ``k`` terms of the highest weight: movie_id, rank, term, weight; ties at 10 places by term."""
    return top_k(weights, k, ["movie_id"], [F.bround("weight", 10).desc(), F.col("term").asc()]).select(
        "movie_id", "rank", "term", "weight")


def genre_features(catalog: DataFrame, weight: float = GENRE_WEIGHT) -> DataFrame:
    """(movie_id, genre, weight): one row per distinct genre of each movie."""
    return catalog.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"),
                          F.lit(weight).alias("weight"))


def scaled_quality(catalog: DataFrame) -> DataFrame:
    """(movie_id, weight): quality score min-max scaled over the catalog (null or constant is 0)."""
    q = catalog.select("movie_id", quality_score().alias("q"))
    stats = q.agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    return q.crossJoin(F.broadcast(stats)).select(
        "movie_id", minmax_scaled("q", F.col("lo"), F.col("hi")).alias("weight"))


def item_features(catalog: DataFrame, vocabulary_size: int = VOCABULARY_SIZE,
                  genre_weight: float = GENRE_WEIGHT) -> DataFrame:
    """(movie_id, feature, weight) with prefixed names 'text:', 'genre:' and
    'quality'; zero weights are left out."""
    text = tfidf_features(catalog, vocabulary_size).select(
        "movie_id", F.concat(F.lit("text:"), "term").alias("feature"), "weight")
    genre = genre_features(catalog, genre_weight).select(
        "movie_id", F.concat(F.lit("genre:"), "genre").alias("feature"), "weight")
    quality = scaled_quality(catalog).select("movie_id", F.lit("quality").alias("feature"), "weight")
    return text.unionByName(genre).unionByName(quality).filter(F.col("weight") != 0)
