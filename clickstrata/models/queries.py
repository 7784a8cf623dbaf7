"""Named queries that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clickstrata.models import (
    conversion_chain,
    demand,
    departments,
    embeddings,
    networks,
    patterns,
    propensity,
    recommendations,
    segments,
)
from clickstrata.sources.tables import load


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_events")


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every viewed product in the view transition graph."""
    return networks.product_pagerank(_load_silver(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed products, regardless of category."""
    return networks.product_communities(_load_silver(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into visitors by shared source session tokens."""
    return networks.stitch_identities(_load_silver(spark, data_dir))


def category_conversion_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's conversion probability and the conversion rate if it is removed."""
    return conversion_chain.conversion_chain(_load_silver(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products purchased in the same session."""
    return patterns.frequent_baskets(_load_silver(spark, data_dir))


def frequent_browse_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of categories viewed within a session."""
    return patterns.frequent_sequences(_load_silver(spark, data_dir))


def cart_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability at each session's first cart event in the last two weeks."""
    return propensity.cart_propensity(_load_silver(spark, data_dir))


def user_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each existing user returns in the last two weeks."""
    return propensity.return_prediction(_load_silver(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out the last two weeks."""
    return recommendations.recommend(_load_silver(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's behaviour profile and assign one of five segments."""
    return segments.segment_users(_load_silver(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly purchases per department from the preceding weeks."""
    return demand.sales_forecast(_load_silver(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price sensitivity of product add-to-cart rates per category."""
    return demand.price_sensitivity(_load_silver(spark, data_dir))


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the department of uncategorised and held-out products."""
    return departments.infer_departments(_load_silver(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours using embeddings learned from browsing."""
    return embeddings.similar_products(_load_silver(spark, data_dir))
