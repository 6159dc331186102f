"""Evaluate and improve ranking quality using relevance labels ``(label_id, keyword_id, path, grade)`` from raters."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    contains,
    count,
    desc,
    expr,
    get,
    lit,
    regexp_substr,
)

from pagesift.functions.text import (
    count_hits,
    count_hits_per_row,
    count_words,
    first_line,
    split_lines,
)
from pagesift.operators.joins import lookup_join, prefilter
from pagesift.operators.ordering import get_top_n_per_group
from pagesift.sources.filesystem import replacing
from pagesift.workspace import checkpoint

RELEVANT_GRADE = 2

_PAIR_KEY = ["keyword_id", "path"]
_EXAMPLES_PER_TASK = 100_000
_FEATURES = {
    "hits": "n_hits",
    "length": "n_words",
    "in_link": "link_matches",
    "in_heading": "heading_matches",
    "per_word": "try_divide(n_occurrences, n_words)",
    "per_hit": "try_divide(n_occurrences, n_hits)",
    "line_share": "try_divide(n_hits, n_lines)",
}


def compute_ndcg(
    labels: DataFrame, keywords: DataFrame, pages: DataFrame, k: int = 10
) -> DataFrame:
    """Return NDCG@k as ``(keyword_id, n_judged, ndcg)``, ranking each keyword's judged pages by hit count.

    A page's gain is the mean of its grades. ``ndcg`` is null when all gains are zero.
    """
    gains = (
        labels.filter("grade IS NOT NULL")
        .groupBy(*_PAIR_KEY)
        .agg(avg("grade").alias("gain"))
    )
    judged_pairs = _with_keyword_and_content(gains, keywords, pages)
    judged_pairs = checkpoint(
        judged_pairs.select(
            *_PAIR_KEY, "gain", count_hits_per_row("content", "keyword").alias("hits")
        )
    )
    rankings = judged_pairs.selectExpr(
        *_PAIR_KEY,
        "gain",
        "stack(2, false, double(hits), true, gain) AS (ideal, merit)",
    )
    top_k = get_top_n_per_group(
        rankings, ["keyword_id", "ideal"], [desc("merit"), "path"], k
    )
    discounted_gains = top_k.withColumn(
        "worth", expr("gain / log2(position + 1)")
    ).groupBy("keyword_id")
    ndcg = discounted_gains.agg(
        expr("try_divide(sum(if(ideal, 0, worth)), sum(if(ideal, worth, 0))) AS ndcg")
    )
    return (
        judged_pairs.groupBy("keyword_id")
        .agg(count("*").alias("n_judged"))
        .join(ndcg, "keyword_id")
    )


def build_labelled_examples(
    labels: DataFrame, keywords: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``(label_id, relevant, *features)`` for labels with a grade, a known keyword and a known page."""
    graded_labels = labels.filter("grade IS NOT NULL")
    features = _with_keyword_and_content(
        graded_labels.select(*_PAIR_KEY).distinct(), keywords, pages
    ).transform(with_features)
    examples = lookup_join(graded_labels, checkpoint(features), _PAIR_KEY)
    return examples.select(
        "label_id", (col("grade") >= RELEVANT_GRADE).alias("relevant"), *_FEATURES
    )


def with_features(pairs: DataFrame) -> DataFrame:
    """Replace ``keyword`` and ``content`` with features describing how the keyword occurs in the page.

    Density features help the model distinguish relevant pages from long or keyword-stuffed ones.
    """
    passthrough_cols = [
        name for name in pairs.columns if name not in ("keyword", "content")
    ]
    match_stats = pairs.select(
        *passthrough_cols,
        count_hits_per_row("content", "keyword").alias("n_hits"),
        count_hits("content", "").alias("n_lines"),
        count_words("content").alias("n_words"),
        _occurrences().alias("n_occurrences"),
        contains(first_line("content"), "keyword").alias("link_matches"),
        contains(_extract_heading(), "keyword").alias("heading_matches"),
    )
    return match_stats.selectExpr(
        *passthrough_cols,
        *(f"coalesce(double({sql}), 0) AS {name}" for name, sql in _FEATURES.items()),
    )


def train_relevance_model(examples: DataFrame, model_folder: str) -> None:
    """Fit and save a random forest regressor. The labels are binary, so its predictions are relevance probabilities."""
    regressor = RandomForestRegressor(
        numTrees=30,
        maxDepth=6,
        minInstancesPerNode=8,
        featureSubsetStrategy="sqrt",
        seed=1,
    )
    # Deterministic partitioning and row order make the forest's random sampling reproducible.
    partitioned = examples.repartition(
        1 + examples.count() // _EXAMPLES_PER_TASK, "label_id"
    )
    training_data = partitioned.sortWithinPartitions("label_id").select(
        _feature_vector(), expr("double(relevant) AS label")
    )
    model = regressor.fit(training_data)
    with replacing(examples.sparkSession, model_folder) as output_path:
        model.setPredictionCol("probability").save(output_path)


def predict_relevance(features: DataFrame, model_folder: str) -> DataFrame:
    """Replace the feature columns with the saved model's ``probability`` that a rater finds the page relevant."""
    model = RandomForestRegressionModel.load(model_folder)
    return model.transform(features.select("*", _feature_vector())).drop(
        "features", *_FEATURES
    )


def _with_keyword_and_content(
    pairs: DataFrame, keywords: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add ``keyword`` and ``content`` to distinct pairs, prefiltering to avoid shuffling unjudged pages."""
    pairs = checkpoint(pairs)
    judged_pages = prefilter(pages.select("path", "content"), pairs.select("path"))
    return lookup_join(pairs, keywords, ["keyword_id"]).join(judged_pages, "path")


def _extract_heading() -> Column:
    """Extract the page's HTML title, falling back to the line after its link for plain text."""
    title = regexp_substr("content", lit("(?<=<title>)[^<]+"))
    return coalesce(title, get(split_lines("content"), 1))


def _occurrences() -> Column:
    return expr(
        "try_divide(octet_length(content) - octet_length(replace(content, keyword)), octet_length(keyword))"
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*_FEATURES)).alias("features")
