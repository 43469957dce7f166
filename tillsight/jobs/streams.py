"""Streaming jobs that update their results incrementally as files arrive.

Each job reads the new data in its source table, updates the tables in its output directory, and
returns their contents. Rerun it with the same output directory to pick up new files or resume
after a failure. Results do not depend on arrival order or micro-batch boundaries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.jobs.articles import read_segmenter
from tillsight.jobs.loan_data import LoanDataset
from tillsight.operators import orders
from tillsight.operators.categories import RANGE_SCHEMA, CategoryProfile
from tillsight.operators.supervised import Scorer, forest_regressor
from tillsight.operators.term_weights import idf, compute_term_statistics
from tillsight.operators.wide_lines import FEATURE_COUNT, SCORING_SOURCE, parse_lines
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources import files
from tillsight.sources.merged_table import (
    MergeOnReadTable,
    merge_latest_by,
    merge_sum_by,
)
from tillsight.sources.outputs import JobRun
from tillsight.sources.quarantine import quarantine_rows
from tillsight.sources.tables import SCHEMAS
from tillsight.streaming.feeds import (
    ROCKSDB_STATE_SETTINGS,
    process_available_data,
    deduplicate_stream,
    stream_table,
)
from tillsight.streaming.order_ledger import current_orders_table

__all__ = [
    "stream_current_orders",
    "stream_daily_order_counts",
    "stream_loan_scores",
    "stream_shop_item_totals",
    "stream_term_idf",
]


def stream_daily_order_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    statuses: Sequence[str] = orders.PAID_STATUSES,
    first_day: date = orders.FIRST_DAY,
    last_day: date = orders.LAST_DAY,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the daily order report, accepting arbitrarily late records.

    The state (one count per report row) is stored in RocksDB. Each micro-batch writes only the
    rows that changed.
    """
    report = orders.DailyReport(statuses, first_day, last_day)
    with JobRun(spark, "stream_daily_order_counts", output) as run:
        path = run.path("daily_order_counts")
        counts_table = MergeOnReadTable(
            spark, path, orders.REPORT_SCHEMA, merge_latest_by(orders.REPORT_KEYS)
        )
        updated_counts = report.counts(stream_table(run, data_dir, "trade_orders"))
        process_available_data(
            run, updated_counts, counts_table.upsert, "update", ROCKSDB_STATE_SETTINGS
        )
    return counts_table.read()


def stream_current_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order, handling duplicate and out-of-order versions."""
    with JobRun(spark, "stream_current_orders", output) as run:
        table = current_orders_table(spark, run.path("current_orders"))

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(orders.current_orders(batch_df), batch_id)

        process_available_data(
            run, stream_table(run, data_dir, "trade_orders"), upsert_batch
        )
    return table.read()


def stream_shop_item_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate sales by shop and item name, deduplicating order lines.

    Dropping arbitrarily late duplicates requires one state entry per line ever seen, so the state
    is stored on disk in RocksDB rather than in memory.
    """
    with JobRun(spark, "stream_shop_item_totals", output) as run:
        totals_table = MergeOnReadTable(
            spark,
            run.path("shop_item_totals"),
            "shop_id bigint, item_name string, line_count bigint, total_qty bigint",
            merge_sum_by(["shop_id", "item_name"]),
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals_table.upsert(orders.shop_item_totals(batch_df), batch_id)

        lines = orders.countable_lines(stream_table(run, data_dir, "order_items"))
        process_available_data(
            run,
            deduplicate_stream(lines, "line_id"),
            upsert_batch,
            settings=ROCKSDB_STATE_SETTINGS,
        )
    return totals_table.read()


def stream_term_idf(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update term counts and inverse document frequencies as articles arrive.

    Only counts are stored. Every new article changes all IDF values, so they are computed on read.
    """
    segmenter = read_segmenter(spark, data_dir)
    with JobRun(spark, "stream_term_idf", output) as run:
        term_counts_table = MergeOnReadTable(
            spark,
            run.path("term_counts"),
            "term string, occurrences bigint, df bigint",
            merge_sum_by(["term"]),
        )
        doc_count_table = MergeOnReadTable(
            spark, run.path("document_count"), "documents bigint", merge_sum_by([])
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            tokenized = segmenter.with_tokens(repartition_if_small(batch_df), "body")
            term_counts_table.upsert(compute_term_statistics(tokenized), batch_id)
            doc_count_table.upsert(
                batch_df.agg(F.count("*").alias("documents")), batch_id
            )

        process_available_data(
            run,
            stream_table(run, data_dir, "articles").filter(F.isnotnull("body")),
            upsert_batch,
        )
    return term_counts_table.read().withColumn(
        "idf", idf(doc_count_table.read().scalar(), F.col("df"))
    )


def stream_loan_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_count: int = FEATURE_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Score incoming loan applicants with a random forest trained and saved on the first run."""
    with JobRun(spark, "stream_loan_scores", output) as run:
        profile, scorer = _load_or_train_loan_model(run, data_dir, feature_count)
        scores_table = MergeOnReadTable(
            spark, run.path("scores"), "line_id bigint, uid bigint, score double"
        )
        malformed_table = MergeOnReadTable(
            spark,
            run.path("malformed_lines"),
            f"{SCHEMAS['loan_lines']}, verdict string, bad_feature int",
        )

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            loans = LoanDataset(
                materialize(parse_lines(batch_df, feature_count)), feature_count
            )
            scored = scorer.score(profile.encode(loans.parsed()))
            scores_table.upsert(scored.select("line_id", "uid", "score"), batch_id)
            malformed_table.upsert(loans.malformed(), batch_id)

        lines = stream_table(run, data_dir, "loan_lines")
        process_available_data(
            run, lines.filter(F.col("source_file") == SCORING_SOURCE), score_batch
        )
        run.report(malformed_lines=malformed_table.read().count())
    return scores_table.read()


def _load_or_train_loan_model(
    run: JobRun, data_dir: str, feature_count: int
) -> tuple[CategoryProfile, Scorer]:
    """Load the job's model, training it first if needed.

    The profile is written last, so it serves as the completion marker.
    """
    spark = run.spark
    if not files.is_write_complete(spark, run.path("profile")):
        training = LoanDataset.training(spark, data_dir, None, feature_count)
        quarantine_rows(run, "malformed_training_lines", training.malformed())
        profile = training.profile()
        train_df = materialize(
            profile.encode(training.parsed()).select("line_id", "label", "features")
        )
        forest_regressor().fit(train_df, "line_id", profile.arities).save(
            run.path("model")
        )
        run.write_table("profile", profile.as_table(spark))
    ranges = spark.read.schema(RANGE_SCHEMA).parquet(run.path("profile"))
    return CategoryProfile.from_table(ranges, feature_count), Scorer.load(
        run.path("model")
    )
