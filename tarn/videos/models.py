"""Video category and view prediction models, trained and scored on a time-based split."""

from datetime import date, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    date_add,
    datediff,
    exp,
    first,
    get,
    lag,
    lead,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from tarn.functions.numbers import clamp, or_zero
from tarn.operators.ranking import first_per_key
from tarn.operators.regression import fit_linear
from tarn.operators.series import daily_window
from tarn.operators.sketching import limit_sketch_tasks
from tarn.scratch import checkpoint
from tarn.videos.columns import has_valid_id, publish_day, with_lookup_category
from tarn.videos.lifecycle import VIDEO_KEY, VIDEO_DAY_KEY, trending_series

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_TERM_BUCKETS = 2**16
_SMOOTHING = 0.3

# Clip outliers: views that fall, or grow more than about fourfold in a day, are counting errors that bias the fit.
_LOG_GROWTH_BOUNDS = (0.0, 1.5)


def predict_category(
    videos: DataFrame, categories: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict categories from title, tags, description and channel.

    Uses complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance.
    Each video is represented by its first row. Videos loaded before ``train_before`` with a category in the lookup
    table form the training set. All others are scored and returned with their ``known_category`` for comparison.
    """
    first_rows = first_per_key(
        videos.filter(has_valid_id()), ["video_id"], ["loaded_at", "row_ord"]
    )
    is_training = col("known_category").isNotNull() & (col("loaded_at") < train_before)
    documents = checkpoint(
        with_lookup_category(first_rows, categories).select(
            "video_id",
            "known_category",
            is_training.alias("trains"),
            _extract_terms().alias("terms"),
        )
    )
    train_df = documents.filter("trains")
    test_df = documents.filter(~col("trains"))
    if train_df.isEmpty():
        return test_df.select(
            "video_id",
            "known_category",
            lit(None).cast("string").alias("predicted_category"),
        )

    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        train_df
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS, binary=True
    )
    classifier = NaiveBayes(modelType="complement", smoothing=_SMOOTHING)
    model = classifier.fit(
        hashing_tf.transform(label_indexer.transform(limit_sketch_tasks(train_df)))
    )
    predicted_category = get(
        lit(list(label_indexer.labels)), col("prediction").cast("int")
    )
    predictions = model.transform(hashing_tf.transform(test_df))
    return predictions.select(
        "video_id", "known_category", predicted_category.alias("predicted_category")
    )


def predict_next_day_views(videos: DataFrame, train_before: date) -> DataFrame:
    """Predict next-day views for trending days on or after ``train_before`` that have a next-day observation.

    Growth decays with video age and tends to follow the recent growth rate, so a linear model of log growth on
    these two inputs is fitted to the earlier days. With no training rows, the model predicts zero growth.
    """
    window = daily_window(VIDEO_KEY)
    days_since_first = datediff("trending_day", first("trending_day").over(window))
    log_growth_rate = log(col("views") / lag("views").over(window)) / datediff(
        "trending_day", lag("trending_day").over(window)
    )
    has_next_day = lead("trending_day").over(window) == date_add("trending_day", 1)
    samples = checkpoint(
        trending_series(videos)
        .filter(col("views") > 0)
        .withColumn("age", datediff("trending_day", publish_day()))
        .select(
            *VIDEO_DAY_KEY,
            "views",
            when(has_next_day, lead("views").over(window)).alias("next_views"),
            when(col("age") >= days_since_first, col("age"))
            .otherwise(days_since_first + 1)
            .alias("age"),
            log_growth_rate.alias("pace"),
        )
        .dropna(subset="next_views")
    )

    recency = 1 / (col("age") + 1)
    lag_growth = or_zero(clamp(col("pace"), *_LOG_GROWTH_BOUNDS))
    is_new = col("pace").isNull().cast("double")
    features = [
        recency,
        recency**2,
        lag_growth,
        lag_growth * recency,
        is_new,
        is_new * recency,
        is_new * recency**2,
    ]
    log_growth = clamp(log(col("next_views") / col("views")), *_LOG_GROWTH_BOUNDS)

    is_training = col("trending_day") < train_before
    predicted_log_growth = clamp(
        fit_linear(samples.filter(is_training), features, log_growth),
        *_LOG_GROWTH_BOUNDS,
    )
    return samples.filter(~is_training).select(
        *VIDEO_DAY_KEY,
        "views",
        "next_views",
        (col("views") * exp(predicted_log_growth)).alias("predicted_views"),
    )


def _extract_terms() -> Column:
    """Extract the distinct Unicode words from title, tags and description, plus the channel as a single token."""
    text = lower(concat_ws(" ", "title", "tags", "description"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    return array_append(words, concat_ws("", lit("channel:"), "channel_title"))
