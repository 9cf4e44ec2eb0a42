"""Naive Bayes classification of product categories from item names.

The model is a table of word weights per category, so training is one aggregation. This also makes leave-one-out
evaluation cheap: subtracting a SKU's own weights gives exactly the model that would have been trained without it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    split,
    struct,
    upper,
    when,
)

from tillscope.functions.measures import total
from tillscope.operators.products import drop_blank_sku
from tillscope.scaling.joins import skew_join

# The weight of a word that appears on all of a SKU's lines. Integer weights keep leave-one-out subtraction exact.
FULL_WEIGHT = 1_000_000
# Every SKU has this sentinel token at full weight, so it counts a category's SKUs and matches every category in a join.
PRESENCE_TOKEN = ""


def sku_word_weights(export: DataFrame) -> DataFrame:
    """Weight each SKU's words by the fraction of its lines containing them, downweighting rare text like gift notes.

    Weights are rounded up, so none is zero. `name_length` is the mean number of words in the SKU's names.
    """
    words = array_union(
        split(lower(upper("item_name")), r"[^\p{L}\p{N}]+"), array(lit(PRESENCE_TOKEN))
    )
    word_counts = (
        drop_blank_sku(export)
        .fillna("", ["item_name"])
        .groupBy("sku", "item_name")
        .count()
        .withColumn("word", explode(words))
        .groupBy("sku", "word")
        .agg(F.sum("count").alias("lines"))
    )
    totals = word_counts.groupBy("sku").agg(
        F.max("lines").alias("all_lines"), F.sum("lines").alias("all_uses")
    )
    weight = ceil(FULL_WEIGHT * (col("lines") / col("all_lines")))
    name_length = col("all_uses") / col("all_lines") - 1
    with_totals = skew_join(word_counts, totals, "sku")
    return with_totals.select(
        "sku", "word", weight.alias("weight"), name_length.alias("name_length")
    )


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """Return the manually categorised SKUs, with their category as `label`."""
    return catalog.select("sku", col("hier1_type").alias("label")).dropna()


def train_categories(words: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the model table: `word_weight` per `category` and word, plus category totals and the vocabulary size."""
    weights = (
        words.join(labels, "sku")
        .groupBy(col("label").alias("category"), "word")
        .agg(F.sum("weight").alias("word_weight"))
    )
    is_word = col("word") != PRESENCE_TOKEN
    totals = weights.groupBy("category").agg(
        total("word_weight", where=is_word).alias("category_weight")
    )
    vocabulary_size = words.agg(count_distinct("word")).scalar()
    return skew_join(weights, totals, "category").withColumn(
        "vocabulary", vocabulary_size
    )


def predict_categories(
    model: DataFrame, words: DataFrame, training_labels: DataFrame | None = None
) -> DataFrame:
    """Predict the most likely category for each SKU in `words`, as `predicted_h1`.

    Pass the model's `training_labels` to get leave-one-out predictions for the SKUs it was trained on.
    """
    if training_labels is None:
        words = words.withColumn("label", lit(None).cast("string"))
    else:
        words = words.join(training_labels, "sku", "left")
    is_word = col("word") != PRESENCE_TOKEN
    own_weight = when(col("label") == col("category"), col("weight")).otherwise(0)
    leave_one_out_weight = (col("word_weight") - own_weight) / FULL_WEIGHT
    log_numerator = total(
        col("weight") / FULL_WEIGHT * log1p(leave_one_out_weight), where=is_word
    )
    smoothed_total = (
        F.max("category_weight") - total(own_weight, where=is_word)
    ) / FULL_WEIGHT + F.max("vocabulary")
    log_likelihood = log_numerator - F.max("name_length") * log(smoothed_total)
    candidates = (
        skew_join(words, model, "word")
        .groupBy("sku", "category")
        .agg(
            total(leave_one_out_weight, where=~is_word).alias("members"),
            log_likelihood.alias("likelihood"),
        )
        .filter(col("members") > 0)
    )
    sort_key = struct(-F.round(log("members") + col("likelihood"), 9), "category")
    return candidates.groupBy("sku").agg(
        min_by("category", sort_key).alias("predicted_h1")
    )


def compare_categories(
    products: DataFrame, labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each product's keyword-based, catalog and predicted categories."""
    return (
        products.join(labels, "sku", "left")
        .join(predictions, "sku", "left")
        .select(
            "sku",
            col("product_h1").alias("keyword_h1"),
            col("label").alias("catalog_h1"),
            "predicted_h1",
        )
    )
