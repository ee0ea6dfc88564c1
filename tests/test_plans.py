"""Plan shapes that matter at scale, and result properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tonetide.plans import outliers, quality, trends, words

from tonetide.cli import BATCH_JOBS as JOBS_BY_NAME

BATCH_JOBS = [
    JOBS_BY_NAME[n]
    for n in [
        "category_month_sentiment", "category_month_scaled", "month_axis", "category_month_grid",
        "category_sentiment_share", "category_month_label_share", "daily_sentiment", "monthly_stats",
        "overall_stats", "iqr_fences", "score_outliers", "category_iqr_fences", "dedupe_redeliveries",
        "period_label_mix", "column_null_profile",
        "content_words", "comparison_terms", "category_comparison_terms", "top_words_per_sentiment",
    ]
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(test_data_dir):
    return f"{test_data_dir}/sf0.01"


def _all_batch_jobs():
    return [JOBS_BY_NAME[n] for n in sorted(JOBS_BY_NAME)]


# Jobs over scores, dates and labels only; the rest return whole rows, profile
# every column or split the text.
WHOLE_ROW_JOBS = {"score_outliers", "period_slice", "dedupe_redeliveries", "column_null_profile"}
SCORE_JOBS = [
    f for f in _all_batch_jobs() if f.__module__ != words.__name__ and f.__name__ not in WHOLE_ROW_JOBS
]


@pytest.mark.parametrize("job", _all_batch_jobs(), ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf, job):
    p = plan(job(spark, sf))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("job", SCORE_JOBS, ids=lambda f: f.__name__)
def test_score_jobs_skip_text(spark, sf, job):
    p = plan(job(spark, sf))
    schemas = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and not any("content" in s for s in schemas)


def test_stop_words_are_broadcast(spark, sf):
    df = words.content_words(spark, sf)
    df.count()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_top_k_is_limited_before_shuffle(spark, sf):
    p = words.category_comparison_terms(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p and "Partial" in p


def test_shares_sum_to_one(spark, sf):
    df = trends.category_month_label_share(spark, sf)
    sums = df.groupBy("category_level_1", "month").agg(F.sum("proportion").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    stacked = trends.category_sentiment_share(spark, sf)
    tops = stacked.groupBy("category_level_1").agg(F.max("ymax").alias("t")).collect()
    assert all(r.t == 1.0 for r in tops)


def test_no_outlier_on_or_inside_fences(spark, sf):
    (f,) = outliers.iqr_fences(spark, sf).collect()
    scores = [r.afinn_score for r in outliers.score_outliers(spark, sf).collect()]
    assert scores and all(s < f.lower_bound or s > f.upper_bound for s in scores)


def test_matrix_cells_sum_to_labelled_words(spark, sf):
    counts = words.word_counts(spark, sf)
    labelled = counts.where(F.col("bing_sentiment").isin("negative", "neutral", "positive")).agg(F.sum("n")).collect()[0][0]
    m = words.term_matrix(spark, sf).agg(F.sum(F.col("negative") + F.col("neutral") + F.col("positive"))).collect()[0][0]
    assert m == labelled


def test_dedupe_keeps_latest_record(spark, test_data_dir):
    data = f"{test_data_dir}/odd"
    src = spark.read.parquet(f"{data}/news_articles.parquet")
    got = quality.dedupe_redeliveries(spark, data)
    assert got.count() == src.select("id").distinct().count()
    latest = src.groupBy("id").agg(F.max("ingested_at").alias("m"))
    joined = got.join(latest, "id")
    assert joined.where(F.col("ingested_at") != F.col("m")).count() == 0
    # every returned row is an input row
    assert got.exceptAll(src).count() == 0


def test_results_survive_repartitioning(spark, sf, tmp_path):
    src = spark.read.parquet(f"{sf}/news_articles.parquet")
    src.repartition(13).write.parquet(str(tmp_path / "news_articles.parquet"))
    spark.read.parquet(f"{sf}/stop_words.parquet").write.parquet(str(tmp_path / "stop_words.parquet"))
    for job in (trends.monthly_stats, words.comparison_terms, outliers.category_iqr_fences):
        a = [tuple(r) for r in job(spark, sf).collect()]
        b = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
        assert diff(a, b) == [], job.__name__


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


_PASS_THROUGH = ("Project", "Filter", "WholeStageCodegen", "InputAdapter", "Sort", "BroadcastExchange", "Exchange")
_REDUCING = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit")


def _reduced(node) -> bool:
    """The rows ``node`` produces come out of an aggregate or a partial
    top-k (joins of such rows included), not straight from a scan."""
    name = node.nodeName().split(" ")[0]
    if name in _REDUCING:
        return True
    if name in _PASS_THROUGH or name.endswith("Join"):
        kids = _children(node)
        return bool(kids) and all(_reduced(k) for k in kids)
    return False


def _reduced_before_shuffle(node) -> list[str]:
    """Hash shuffles whose input is not reduced first."""
    bad = []
    if node.nodeName() == "Exchange" and "hashpartitioning" in node.toString():
        if not _reduced(_children(node)[0]):
            bad.append(node.toString().splitlines()[0])
    for child in _children(node):
        bad += _reduced_before_shuffle(child)
    return bad


SKEW_SAFE_JOBS = BATCH_JOBS + [
    JOBS_BY_NAME[n]
    for n in [
        "source_month_sentiment", "rolling_daily_sentiment", "label_score_agreement", "arrival_delay_profile",
        "late_record_shift", "monthly_outlier_counts", "outliers_by_category_label",
        "monthly_stats_without_outliers", "category_monthly_stats", "daily_sentiment_by_category",
        "period_shift_by_category", "word_counts", "term_matrix", "period_comparison",
        "monthly_comparison_terms", "outlet_comparison_terms",
    ]
]


@pytest.mark.parametrize("job", SKEW_SAFE_JOBS, ids=lambda f: f.__name__)
def test_rows_are_reduced_before_every_shuffle(spark, sf, job):
    """A key holding a third of all rows is cut down inside each task, so no
    shuffle carries raw rows to one task per key."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        physical = job(spark, sf)._jdf.queryExecution().executedPlan()
        assert _reduced_before_shuffle(physical) == []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_trailing_mean_needs_no_global_window(spark, sf):
    p = plan(trends.rolling_daily_sentiment(spark, sf))
    assert "Window" not in p and "SinglePartition" not in p


def test_raw_shuffle_is_flagged(spark, sf):
    from pyspark.sql import Window

    raw = spark.read.parquet(f"{sf}/news_articles.parquet")
    ranked = raw.withColumn("r", F.row_number().over(Window.partitionBy("category_level_1").orderBy("id")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _reduced_before_shuffle(ranked._jdf.queryExecution().executedPlan()) != []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_long_stop_list_is_not_broadcast_and_gives_same_words(spark, sf):
    from tonetide.operators import terms
    from tonetide.sources.articles import read_articles, read_stop_words

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        toks = terms.tokens(read_articles(spark, sf))
        stop = read_stop_words(spark, sf)
        shuffled = terms.remove_stop_words(toks, stop, max_broadcast_rows=10)
        assert "BroadcastHashJoin" not in plan(shuffled)
        broadcast = terms.remove_stop_words(toks, stop)
        assert "BroadcastHashJoin" in plan(broadcast)
        assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_fill_positions_span_the_scale(spark, sf):
    rows = trends.category_month_scaled(spark, sf).where("avg_sentiment IS NOT NULL").collect()
    assert rows and all(0.0 <= r.fill_position <= 1.0 for r in rows)
    extreme = max(rows, key=lambda r: abs(r.avg_sentiment))
    assert extreme.fill_position in (0.0, 1.0)
    for r in rows:
        assert (r.fill_position > 0.5) == (r.avg_sentiment > 0) or r.avg_sentiment == 0
