"""Feature tables of the train, validate and score periods.

A period's table depends only on the rows of its own label window (every
kept offer for the score period); periods are never pooled before features
are computed.  Window rows are written once to the shared folder and read
back, so the many aggregates over them each scan only the columns they use.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.features import feature_table as _feature_table
from propensity.operators.periods import PERIODS, SCORE, TRAIN, VALIDATE, Period, day_in_range, day_text
from propensity.plans import reference_sql as R
from propensity.plans.common import OFFERS, RECEIPTS, label_window_rows, log_path, prepared_offers, table_path
from propensity.plans.ingest import read_clean, store_validated
from propensity.operators.prepare import add_label, prepare
from propensity.schema import (
    CLEAN_OFFER_SCHEMA,
    CLEAN_RECEIPT_SCHEMA,
    FEATURE_TABLE_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    SCORE_TABLE_SCHEMA,
)
from propensity.sources.feature_store import scan_feature_table, sink_feature_table
from propensity.sources.raw_logs import day_text_between, good_rows, read_raw_offers, read_raw_receipts
from propensity.sources.tables import commit_version, has_current, lasting_root, materialize, read_current, scratch_path

PERIOD_ORDER = ["train", "validate", "score"]

# Bump when the feature logic changes, so stored tables are rebuilt.
FEATURE_LOGIC_VERSION = "1"


def period_feature_table(rows: DataFrame, period: Period, all_ranks: bool = False) -> DataFrame:
    """Feature table of one period from its label-window rows (written once first)."""
    window = materialize(rows, f"window-{period.name}")
    return _feature_table(window, all_ranks=all_ranks, with_label=period.name != "score")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train period: distinct rows of ids, 48 features and label for receipts of 2016-05-16 to 06-15."""
    return period_feature_table(label_window_rows(spark, data_dir, TRAIN.label_start, TRAIN.label_days), TRAIN)


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate period: the same for receipts of 2016-03-31 to 04-30."""
    return period_feature_table(
        label_window_rows(spark, data_dir, VALIDATE.label_start, VALIDATE.label_days), VALIDATE
    )


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score period: the 48 features for every kept receipt of the scoring log, no label."""
    return period_feature_table(prepared_offers(spark, data_dir), SCORE)


def feature_table_all_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train table with all 20 ranks, adding merchant distance and receipt-day ranks."""
    rows = label_window_rows(spark, data_dir, TRAIN.label_start, TRAIN.label_days)
    return period_feature_table(rows, TRAIN, all_ranks=True)


def _with_period(df: DataFrame, name: str) -> DataFrame:
    if "label" not in df.columns:
        df = df.withColumn("label", F.lit(None).cast("int"))
    return df.select(F.lit(name).alias("period"), *FEATURE_TABLE_COLUMNS)


def _period_rows(labelled: DataFrame, offers: DataFrame, period: Period) -> DataFrame:
    if period.label_start is None:
        return offers
    return labelled.where(day_in_range("received_on", period.label_start, period.label_days))


def read_period_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The stored period tables as one DataFrame with a ``period`` column."""
    parts = []
    for name in PERIOD_ORDER:
        schema = SCORE_TABLE_SCHEMA if name == "score" else FEATURE_TABLE_SCHEMA
        parts.append(_with_period(scan_feature_table(spark, f"{tables_dir}/{name}", schema, fmt), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_period_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet",
                        null_text: str | None = "null") -> DataFrame:
    """Validate both logs, then build and store the three period tables in one run.

    Layout under ``out_dir``: ``receipt_log`` and ``offer_log`` (clean and
    quarantine), ``tables/train``, ``tables/validate``, ``tables/score``; ``fmt`` (``parquet`` or ``csv``) is that
    of the three tables.  ``null_text`` is the word for null in CSV logs, None if there is none.
    Each table is committed whole as a new version, so a rerun after a stop
    replaces it whole and readers never see a partial table.
    """
    out = out_dir or scratch_path(spark, "period_tables")
    store_validated(read_raw_receipts(spark, log_path(spark, data_dir, RECEIPTS), null_text=null_text), "receipts", f"{out}/receipt_log")
    store_validated(read_raw_offers(spark, log_path(spark, data_dir, OFFERS), null_text=null_text), "offers", f"{out}/offer_log")
    offers = prepare(read_clean(spark, f"{out}/offer_log", "offers"))

    def build(name: str) -> str:
        period = PERIODS[name]
        if period.label_start is None:
            rows = offers
        else:
            clean = read_clean(spark, f"{out}/receipt_log", "receipts", period.label_start, period.label_days)
            rows = _period_rows(add_label(prepare(clean)), offers, period)
        return sink_feature_table(period_feature_table(rows, period), f"{out}/tables/{name}", fmt)

    run_concurrently(build, PERIOD_ORDER)
    return read_period_tables(spark, f"{out}/tables", fmt)


def run_concurrently(fn, names: list[str]) -> list:
    """Run independent Spark jobs from a few threads, so their stages share the cluster.

    The periods read disjoint inputs and write separate tables; an error in
    any of them is raised here.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(fn, names))


# Incremental refresh ---------------------------------------------------------


def _row_hash(cols: list[str]) -> Column:
    nulls = F.lit(0)
    for i, c in enumerate(cols):
        nulls = nulls + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(*[F.col(c) for c in cols], nulls).cast("decimal(38,0)")


def period_fingerprints(labelled: DataFrame, offers: DataFrame) -> dict[str, tuple[int, str]]:
    """(row count, multiset hash) of each period's label-window input, in one pass per log.

    The hash is tagged with the feature-logic version.
    """
    rcols = list(CLEAN_RECEIPT_SCHEMA.fieldNames())
    h = _row_hash(rcols)
    aggs = []
    for name in ("train", "validate"):
        p = PERIODS[name]
        inside = day_in_range("received_on", p.label_start, p.label_days)
        aggs += [F.count(F.when(inside, F.lit(1))).alias(f"{name}_n"),
                 F.sum(F.when(inside, h)).alias(f"{name}_h")]
    r = labelled.agg(*aggs).first()
    ocols = list(CLEAN_OFFER_SCHEMA.fieldNames())
    o = offers.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_hash(ocols)).alias("h")).first()
    tag = f"v{FEATURE_LOGIC_VERSION}:"
    return {
        "train": (int(r["train_n"]), tag + str(r["train_h"])),
        "validate": (int(r["validate_n"]), tag + str(r["validate_h"])),
        "score": (int(o["n"]), tag + str(o["h"])),
    }


def refresh_period_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the stored period tables up to date with the raw logs as they stand.

    Only periods whose label-window input changed (by row count and an
    order-independent hash of the window rows) are rebuilt; each rebuilt table
    is committed whole, then the manifest of fingerprints is committed.  A stop
    between the two leaves a stale manifest, so the next refresh rebuilds that
    period again: no append is lost or counted twice.
    """
    if store_dir is None:
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        store_dir = f"{lasting_root(spark)}/propensity/refresh-{tag}"
    first = min(PERIODS[n].label_start for n in ("train", "validate"))
    last = max(PERIODS[n].label_end() for n in ("train", "validate"))
    raw_r = read_raw_receipts(spark, log_path(spark, data_dir, RECEIPTS)).where(
        day_text_between("date_received", day_text(first), day_text(last)))
    clean_r = good_rows(raw_r, "receipts")
    offers_clean = good_rows(read_raw_offers(spark, log_path(spark, data_dir, OFFERS)), "offers")
    prints = period_fingerprints(clean_r, offers_clean)

    manifest_path = f"{store_dir}/manifest"
    known: dict[str, tuple[int, str]] = {}
    if has_current(spark, manifest_path):
        for row in read_current(spark, manifest_path).collect():
            known[row["period"]] = (int(row["rows"]), row["fingerprint"])

    offers = prepare(offers_clean)
    stale = [n for n in PERIOD_ORDER
             if not (known.get(n) == prints[n] and has_current(spark, f"{store_dir}/tables/{n}"))]

    def rebuild(name: str) -> str:
        period = PERIODS[name]
        if period.label_start is not None:
            rows = label_window_rows(spark, data_dir, period.label_start, period.label_days)
        else:
            rows = offers
        return commit_version(period_feature_table(rows, period), f"{store_dir}/tables/{name}")

    if stale:
        run_concurrently(rebuild, stale)
    manifest = spark.createDataFrame(
        [(n, prints[n][0], prints[n][1]) for n in PERIOD_ORDER], "period string, rows long, fingerprint string"
    )
    if {n: prints[n] for n in PERIOD_ORDER} != known:
        commit_version(manifest.coalesce(1), manifest_path)
    return read_period_tables(spark, f"{store_dir}/tables")


# Stored tables ---------------------------------------------------------------


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored feature table by its declared schema."""
    schema = SCORE_TABLE_SCHEMA if name == "score_features" else FEATURE_TABLE_SCHEMA
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored train and validate tables stacked by column name, repeats kept."""
    return read_stored(spark, data_dir, "train_features").unionByName(
        read_stored(spark, data_dir, "validate_features"), allowMissingColumns=True
    )


def period_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and label balance of the train and validate windows, before and after de-duplication."""
    parts = []
    for period in (TRAIN, VALIDATE):
        rows = label_window_rows(spark, data_dir, period.label_start, period.label_days)
        window = materialize(rows, f"window-{period.name}")
        sizes = window.agg(
            F.count(F.lit(1)).alias("window_rows"),
            F.sum("label").cast("long").alias("positive_rows"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.count_distinct("coupon_id").alias("distinct_coupons"),
            F.count_distinct("merchant_id").alias("distinct_merchants"),
        ).withColumn("period", F.lit(period.name))
        table = _feature_table(window, with_label=True)
        feats = table.agg(F.count(F.lit(1)).alias("feature_rows")).withColumn("period", F.lit(period.name))
        parts += [sizes, feats]
    # One row per part; stacking them and grouping by period pairs them without a join.
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    measures = ["window_rows", "positive_rows", "distinct_users", "distinct_coupons", "distinct_merchants",
                "feature_rows"]
    out = stacked.groupBy("period").agg(*[F.max(m).alias(m) for m in measures])
    return out.select(
        "period",
        "window_rows",
        F.coalesce("positive_rows", F.lit(0)).cast("long").alias("positive_rows"),
        "distinct_users",
        "distinct_coupons",
        "distinct_merchants",
        "feature_rows",
    )


_FLAG_COLUMNS = ["is_threshold", "distance_missing", "is_weekend"] + [f"weekday_{k}" for k in range(7)] + [
    "user_merchant_is_first"
]
CHECK_RULES = ["flag_range", "weekday_match", "distance_flag", "threshold_flag", "rank_range", "id_null", "row_repeat"]


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _check_one(df: DataFrame, name: str) -> DataFrame:
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    flags = [c for c in _FLAG_COLUMNS + ["label"] if c in cols]
    wd = F.col("weekday")
    rules = {
        "flag_range": _any([~F.col(c).isin(0, 1) for c in flags]),
        "weekday_match": _any(
            [wd != F.weekday("received_on"), F.col("iso_weekday") != wd + 1,
             F.col("is_weekend") != (wd >= 5).cast("int")]
            + [F.col(f"weekday_{k}") != (wd == k).cast("int") for k in range(7)]
        ),
        "distance_flag": _any(
            [F.col("distance_missing") != (F.col("distance") == -1).cast("int"), F.col("distance") < -1]
        ),
        "threshold_flag": _any([(F.col("min_spend") == -1) != (F.col("is_threshold") == 0)]),
        "rank_range": _any([F.col(c) < 1 for c in cols if "_rank_" in c]),
        "id_null": _any([F.col(c).isNull() for c in ("user_id", "coupon_id", "received_on")]),
    }
    sums = [F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).alias(r) for r, cond in rules.items()]
    sums.append(F.sum(F.col("_copies") - 1).alias("row_repeat"))
    totals = copies.agg(*sums)
    stack = ", ".join(f"'{r}', coalesce(CAST({r} AS BIGINT), 0L)" for r in CHECK_RULES)
    return totals.selectExpr(f"'{name}' AS table_name", f"stack({len(CHECK_RULES)}, {stack}) AS (rule, failing_rows)")


def check_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each stored feature table breaking each consistency rule, zeros included."""
    names = ["train_features", "validate_features", "score_features"]
    out = None
    for n in names:
        part = _check_one(read_stored(spark, data_dir, n), n)
        out = part if out is None else out.unionByName(part)
    return out


# Reference statements --------------------------------------------------------

FEATURE_TABLE_SQL = R.feature_table_sql(R.TRAIN_WINDOW, "win")
VALIDATE_FEATURE_TABLE_SQL = R.feature_table_sql(R.label_window("2016-03-31", "2016-05-01"), "win")
SCORE_FEATURE_TABLE_SQL = R.feature_table_sql(R.PREPARED_OFFERS, "prepared_offers", with_label=False)
FEATURE_TABLE_ALL_RANKS_SQL = R.feature_table_sql(R.TRAIN_WINDOW, "win", all_ranks=True)


UNION_PERIODS_SQL = "SELECT * FROM train_features UNION ALL SELECT * FROM validate_features"


def _check_sql(table: str, with_label: bool) -> str:
    flags = _FLAG_COLUMNS + (["label"] if with_label else [])
    flag_range = " OR ".join(f"coalesce({c} NOT IN (0, 1), false)" for c in flags)
    wm = [
        "weekday <> CAST(isodow(received_on) - 1 AS INTEGER)",
        "iso_weekday <> weekday + 1",
        "is_weekend <> CASE WHEN weekday >= 5 THEN 1 ELSE 0 END",
    ] + [f"weekday_{k} <> CASE WHEN weekday = {k} THEN 1 ELSE 0 END" for k in range(7)]
    weekday_match = " OR ".join(f"coalesce({c}, false)" for c in wm)
    ranks = [c for c in FEATURE_TABLE_COLUMNS if "_rank_" in c]
    rank_range = " OR ".join(f"coalesce({c} < 1, false)" for c in ranks)
    cols = ", ".join(FEATURE_TABLE_COLUMNS if with_label else [c for c in FEATURE_TABLE_COLUMNS if c != "label"])
    return f"""
SELECT '{table}' AS table_name, rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  UNPIVOT (
    SELECT
      count(*) FILTER (WHERE {flag_range}) AS flag_range,
      count(*) FILTER (WHERE {weekday_match}) AS weekday_match,
      count(*) FILTER (WHERE coalesce(distance_missing <> CASE WHEN distance = -1 THEN 1 ELSE 0 END, false)
                              OR coalesce(distance < -1, false)) AS distance_flag,
      count(*) FILTER (WHERE coalesce((min_spend = -1) <> (is_threshold = 0), false)) AS threshold_flag,
      count(*) FILTER (WHERE {rank_range}) AS rank_range,
      count(*) FILTER (WHERE user_id IS NULL OR coupon_id IS NULL OR received_on IS NULL) AS id_null,
      count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS row_repeat
    FROM {table}
  ) ON flag_range, weekday_match, distance_flag, threshold_flag, rank_range, id_null, row_repeat
  INTO NAME rule VALUE failing_rows
)"""


CHECK_STORED_FEATURES_SQL = " UNION ALL ".join(
    [_check_sql("train_features", True), _check_sql("validate_features", True), _check_sql("score_features", False)]
)

PERIOD_LABEL_SUMMARY_SQL = f"""WITH {R.label_window('2016-05-16', '2016-06-16', 'win_t')},
win_v AS (SELECT * FROM labelled WHERE received_on >= DATE '2016-03-31' AND received_on < DATE '2016-05-01'),
{R.window_features_cte('win_t', name='wft')},
{R.window_features_cte('win_v', name='wfv')},
ft AS (SELECT DISTINCT {R.FEATURE_SELECT}, label FROM wft),
fv AS (SELECT DISTINCT {R.FEATURE_SELECT}, label FROM wfv)
SELECT 'train' AS period, count(*) AS window_rows, CAST(coalesce(sum(label), 0) AS BIGINT) AS positive_rows,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT coupon_id) AS distinct_coupons,
       count(DISTINCT merchant_id) AS distinct_merchants, (SELECT count(*) FROM ft) AS feature_rows
FROM win_t
UNION ALL
SELECT 'validate', count(*), CAST(coalesce(sum(label), 0) AS BIGINT), count(DISTINCT user_id),
       count(DISTINCT coupon_id), count(DISTINCT merchant_id), (SELECT count(*) FROM fv)
FROM win_v"""

BUILD_PERIOD_TABLES_SQL = f"""WITH {R.label_window('2016-05-16', '2016-06-16', 'win_t')},
win_v AS (SELECT * FROM labelled WHERE received_on >= DATE '2016-03-31' AND received_on < DATE '2016-05-01'),
{R.PREPARED_OFFERS.strip()},
{R.window_features_cte('win_t', name='wft')},
{R.window_features_cte('win_v', name='wfv')},
{R.window_features_cte('prepared_offers', name='wfs')}
SELECT DISTINCT 'train' AS period, {R.FEATURE_SELECT}, label FROM wft
UNION ALL
SELECT DISTINCT 'validate', {R.FEATURE_SELECT}, label FROM wfv
UNION ALL
SELECT DISTINCT 'score', {R.FEATURE_SELECT}, CAST(NULL AS INTEGER) FROM wfs"""
REFRESH_PERIOD_TABLES_SQL = BUILD_PERIOD_TABLES_SQL
