"""Review text: tokens, term IDF, hashed term frequencies and the sentiment model.

The sentiment model is one saved ``PipelineModel``: the tokenizer (as SQL),
200-bucket hashed term counts, IDF weights fitted on the training reviews,
and a linear SVM. Scoring loads it whole, so nothing is refitted on the rows
being scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.split import is_test
from tagloom.functions.text import is_blank, tokenize, tokenize_sql

NUM_BUCKETS = 200       # hash buckets of the term-frequency vectors
SVM_ITERATIONS = 10     # iterations of the reference SVM fit
REVIEW_KEY = ["user_id", "item_id", "content"]


def reviews_distinct(reviews: DataFrame) -> DataFrame:
    return reviews.select(*REVIEW_KEY).distinct()


def review_corpus(reviews: DataFrame) -> DataFrame:
    """Distinct (user, item, content) with non-blank content: the documents."""
    return reviews_distinct(reviews).where(~is_blank("content"))


def review_tokens(reviews: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Tokens of every distinct review; NULL or blank content gives an empty list."""
    return reviews_distinct(reviews).withColumn("tokens", tokenize("content", stop_words))


def read_stop_words(spark, path: str) -> list[str]:
    """The words of a stop list with one word per line."""
    return [r.w for r in spark.read.text(path).select(F.trim("value").alias("w")).where(F.col("w") != "").distinct().collect()]


def remove_stop_words(df: DataFrame, words_or_path, col: str = "tokens") -> DataFrame:
    """Drop stop words from a token array column; the list is given, or read from a one-word-per-line file."""
    words = read_stop_words(df.sparkSession, words_or_path) if isinstance(words_or_path, str) else list(words_or_path)
    if not words:
        return df
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return df.withColumn(col, F.filter(F.col(col), lambda t: ~F.array_contains(stop, t)))


def term_idf(reviews: DataFrame) -> DataFrame:
    """``doc_freq`` and ``idf = ln((N+1)/(doc_freq+1))`` of every token of the corpus."""
    corpus = review_corpus(reviews).withColumn("tokens", tokenize("content"))
    n_docs = corpus.count()
    return (
        corpus.select(F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("idf", F.ln(F.lit(n_docs + 1.0) / (F.col("doc_freq") + 1)))
    )


def tokenizer_stage(stop_words: list[str] | None = None) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {tokenize_sql('content', stop_words)} AS tokens FROM __THIS__")


def hashed_tf(docs: DataFrame, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Raw token counts folded into ``num_features`` hash buckets (sparse vector ``tf``)."""
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(docs)


def vector_cells(df: DataFrame, vec: str, value_name: str, keys=REVIEW_KEY) -> DataFrame:
    """Non-zero entries of a vector column as ``(keys..., bucket, value)`` rows."""
    arr = vector_to_array(F.col(vec))
    return (
        df.select(*keys, F.posexplode(arr).alias("bucket", value_name))
        .where(F.col(value_name) != 0)
        .withColumn("bucket", F.col("bucket").cast("int"))
    )


def tfidf_pipeline(num_features: int = NUM_BUCKETS, stop_words: list[str] | None = None) -> Pipeline:
    return Pipeline(
        stages=[
            tokenizer_stage(stop_words),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def sentiment_pipeline(max_iter: int = SVM_ITERATIONS, reg_param: float = 0.0, stop_words=None) -> Pipeline:
    stages = tfidf_pipeline(stop_words=stop_words).getStages()
    svm = LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[*stages, svm])


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct labelled rows (label 0 or 1, non-blank content) with the keyed held-out flag."""
    key = F.concat_ws("|", "user_id", "item_id", "content")
    return (
        reviews.where(F.col("label").isin(0.0, 1.0) & ~is_blank("content"))
        .select(*REVIEW_KEY, "label")
        .distinct()
        .withColumn("is_test", is_test(key))
    )


def train_sentiment(labelled: DataFrame, max_iter: int = SVM_ITERATIONS, stop_words: list[str] | None = None) -> PipelineModel:
    """The stored model carries its stop words, so scoring drops the same ones."""
    return sentiment_pipeline(max_iter, stop_words=stop_words).fit(labelled.where(~F.col("is_test")))


def evaluate_classifier(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: test rows, share of the more common label, accuracy."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        (F.greatest(F.count_if(F.col(label) == 1), F.count_if(F.col(label) != 1)) / F.count(F.lit(1))).alias("majority_share"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("test_accuracy"),
    )


def split_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row from predictions of train and test rows together (flag ``is_test``):
    train and test row counts, the test share of the more common label, and test accuracy."""
    test = F.col("is_test")
    n_test = F.count_if(test)
    pos = F.count_if(test & (F.col(label) == 1))
    return predictions.agg(
        F.count_if(~test).alias("train_rows"),
        n_test.alias("test_rows"),
        F.try_divide(F.greatest(pos, n_test - pos), n_test).alias("majority_share"),
        F.try_divide(F.count_if(test & (F.col(label) == F.col(prediction))), n_test).alias("test_accuracy"),
    )


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Prediction for every distinct review with non-blank content."""
    return model.transform(review_corpus(reviews)).select(*REVIEW_KEY, F.col("prediction").cast("int").alias("tag_rule"))
