"""Clustering of offers into themes for browsing, using text features only."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.models.training import (
    BIAS_TOKEN,
    UNLIMITED_ITERATIONS,
    save_model,
    text_tokens,
    build_vectorizer,
)
from offerlake.operators.documents import with_computed
from offerlake.operators.versions import top_per_key
from offerlake.session import get_fan_out_partitions
from offerlake.sources.lake import Lake
from offerlake.workspace import run_concurrently, materialize

NAME = "themes"

TOP_WORDS_PER_THEME = 10

# Training converges once no centroid moves by more than this cosine distance.
TOLERANCE = 1e-4

# Tokens present in every offer keep a small weight, since cosine distance is undefined for a zero vector.
MIN_IDF = 0.01


def cluster_offer_themes(
    offers: DataFrame, lake: Lake, n_themes: int = 20
) -> DataFrame:
    """Assign each offer a `theme_no`, save the model, and publish theme sizes and typical words to the `themes` table.

    The model is spherical k-means on TF-IDF vectors. `occupation_code` is only passed through, for comparison.
    """
    vectorizer = build_vectorizer("present")
    # Tokenizing and hashing cost more than any later pass, so materialize the result.
    tokenized = with_computed(offers, "tokens", F.array_distinct(text_tokens()))
    hashed = materialize(
        vectorizer.transform(tokenized.select("offer_id", "occupation_code", "tokens"))
    )
    if hashed.isEmpty():
        return hashed.selectExpr("offer_id", "occupation_code", "0 AS theme_no")
    idf_weights = IDF(inputCol="present").fit(hashed).idf.toArray().clip(MIN_IDF)
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights), inputCol="present", outputCol="features"
    )
    # Initial centroids are sampled by position, so a fixed row order makes the themes independent of file sizes.
    vectors = hashed.select("offer_id", "present").repartition(
        get_fan_out_partitions(lake.spark), "offer_id"
    )
    train_df = idf_scaler.transform(vectors.sortWithinPartitions("offer_id")).select(
        "features"
    )
    kmeans = KMeans(
        k=n_themes,
        distanceMeasure="cosine",
        initMode="random",
        seed=1,
        predictionCol="theme_no",
    )
    kmeans_model = (
        kmeans.setTol(TOLERANCE).setMaxIter(UNLIMITED_ITERATIONS).fit(train_df)
    )
    model = PipelineModel([vectorizer, idf_scaler, kmeans_model])

    clustered = kmeans_model.transform(idf_scaler.transform(hashed))
    run_concurrently(
        lake.spark,
        lambda: save_model(lake, NAME, model),
        lambda: lake.table("themes").publish(_summarize_themes(clustered)),
    )
    return clustered.select("offer_id", "occupation_code", "theme_no")


def _summarize_themes(clustered: DataFrame) -> DataFrame:
    """Return each theme's number, offer count and `typical_words`, ranked by frequency and specificity to the theme."""
    token_counts = materialize(
        clustered.selectExpr("theme_no", "explode(tokens) AS token")
        .groupBy("theme_no", "token")
        .count()
    )
    word = F.expr("substring(token, instr(token, ':') + 1) AS word")
    word_counts = token_counts.groupBy("theme_no", word).agg(
        F.sum("count").alias("count")
    )
    relevance = F.pow("count", 2) / F.sum("count").over(Window.partitionBy("word"))
    scored_words = word_counts.where(F.col("word") != BIAS_TOKEN).withColumn(
        "typical", relevance
    )
    top_words = top_per_key(
        scored_words, ["theme_no"], [F.desc("typical"), "word"], TOP_WORDS_PER_THEME
    ).groupBy("theme_no")
    word_lists = top_words.agg(
        F.expr("sort_array(collect_list(struct(rank_no, word))).word AS words")
    )
    # The bias token appears exactly once per offer, so its count is the theme's offer count.
    summary = token_counts.where(F.col("token") == BIAS_TOKEN).join(
        word_lists, "theme_no", "left"
    )
    return summary.selectExpr(
        "theme_no", "count AS n_offers", "coalesce(words, array()) AS typical_words"
    )
