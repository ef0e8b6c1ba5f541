"""Review text jobs: tokens, term IDF, hashed TF, TF-IDF vectors, sentiment model and tags."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import tokenize
from tagloom.operators import reviews as RV
from tagloom.operators.lexicon import dictionary_words
from tagloom.operators.tagging import tag_by_rule
from tagloom.plans.common import Tables
from tagloom.session import new_run_dir
from tagloom.sources import store
from tagloom.sources.tag_table import read_tag_table, write_tag_families


def review_tokens(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Word tokens of every distinct review (Han runs as bigrams), minus stop words."""
    return RV.review_tokens(Tables(spark, data_dir).goods_reviews, stop_words)


def review_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every distinct review, with Chinese text cut into words of the review lexicon."""
    tables = Tables(spark, data_dir)
    return dictionary_words(tables.goods_reviews, tables.review_lexicon)


def review_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every review token over the whole corpus."""
    return RV.term_idf(Tables(spark, data_dir).goods_reviews)


def review_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each review in 200 hash buckets, as (review, bucket, term_count) rows."""
    docs = RV.review_tokens(Tables(spark, data_dir).goods_reviews)
    return RV.vector_cells(RV.hashed_tf(docs), "tf", "term_count")


def review_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-bucket hashed TF-IDF of every review, as (review, bucket, tfidf) rows.

    As the stand-alone text-weighting job: no stop words, IDF fitted on all
    reviews with non-blank text.
    """
    corpus = RV.review_corpus(Tables(spark, data_dir).goods_reviews)
    model = RV.tfidf_pipeline().fit(corpus)
    return RV.vector_cells(model.transform(corpus), "features", "tfidf")


def train_and_store_sentiment(spark: SparkSession, data_dir: str, model_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Fit the sentiment pipeline on the training reviews, store it, and evaluate held-out reviews."""
    labelled = store.checkpointed(RV.labelled_reviews(Tables(spark, data_dir).goods_reviews))
    model = RV.train_sentiment(labelled, stop_words=stop_words)
    model.write().overwrite().save(f"{model_dir}/model")
    stored = PipelineModel.load(f"{model_dir}/model")
    return RV.split_report(stored.transform(labelled))


def sentiment_model_training(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, stop_words: list[str] | None = None
) -> DataFrame:
    """Train and store the review sentiment classifier, without ``stop_words``; report held-out accuracy."""
    model_dir = model_dir or new_run_dir(spark, "sentiment_model")
    report = train_and_store_sentiment(spark, data_dir, model_dir, stop_words)
    report.write.mode("overwrite").json(f"{model_dir}/report")
    return spark.read.schema("train_rows bigint, test_rows bigint, majority_share double, test_accuracy double").json(f"{model_dir}/report")


def sentiment_with_stop_list(spark: SparkSession, data_dir: str, stop_list: str, model_dir: str | None = None) -> DataFrame:
    """Train and store the sentiment classifier without the words of a text file, one a line in any case.

    Reports how many tokens the labelled reviews have, how many of them were removed, and the held-out accuracy.
    The stored model removes the same words when it scores reviews.
    """
    words = [word.lower() for word in RV.read_stop_words(spark, stop_list)]
    report = train_and_store_sentiment(spark, data_dir, model_dir or new_run_dir(spark, "sentiment_model"), words).first()
    labelled = RV.labelled_reviews(Tables(spark, data_dir).goods_reviews)
    tokens, kept = F.size(tokenize("content")), F.size(tokenize("content", words))
    figures = [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for n, name in ((tokens, "token_count"), (tokens - kept, "removed_count"))]
    shares = [F.lit(report[name]).cast("double").alias(name) for name in ("majority_share", "test_accuracy")]
    return labelled.agg(*figures).select("*", F.lit(report.test_rows).cast("bigint").alias("test_rows"), *shares)


def sentiment_tagging(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tag_table: str | None = None,
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Score every review with the stored sentiment model and store (user, item) sentiment tags.

    Without a stored model, one is trained and stored first, without ``stop_words``.
    """
    run = new_run_dir(spark, "sentiment_tags")
    if model_dir is None:
        model_dir = f"{run}/model_store"
        sentiment_model_training(spark, data_dir, model_dir, stop_words)
    tag_table = tag_table or f"{run}/tags"
    t = Tables(spark, data_dir)
    model = PipelineModel.load(f"{model_dir}/model")
    scored = RV.score_reviews(model, t.goods_reviews).select("user_id", "item_id", "tag_rule")
    tags = tag_by_rule(scored, t.tag_dict, "item_sentiment", keep=["item_id"]).distinct()
    write_tag_families(tags, tag_table, ["item_sentiment"])
    return read_tag_table(spark, tag_table, ["item_sentiment"], with_item=True)
