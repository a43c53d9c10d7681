"""Reference SQL (DuckDB dialect) stating what the jobs return.

The statements run over views named like the tables (``coupon_receipts``,
``coupon_offers``, ``train_features`` ...).  They are written independently
of the Spark code -- window functions where the jobs use frequency tables --
and the test suite compares each job with its statement.
"""

from __future__ import annotations

DAY_OK = r"(regexp_full_match({c}, '[0-9]{{8}}(\.0)?') AND try_strptime(substr({c}, 1, 8), '%Y%m%d') IS NOT NULL)"
DISC_OK = r"regexp_full_match({c}, '[0-9]*[1-9][0-9]*:[0-9]+|[0-9]+(\.[0-9]*)?|\.[0-9]+')"


def day_ok(c: str) -> str:
    return DAY_OK.format(c=c)


def disc_ok(c: str) -> str:
    return DISC_OK.format(c=c)


def parse_day(c: str) -> str:
    return f"CAST(CASE WHEN {day_ok(c)} THEN try_strptime(substr({c}, 1, 8), '%Y%m%d') END AS DATE)"


RECEIPT_FLAGS = f"""
receipt_flags AS (
  SELECT *,
    (date_consumed IS NOT NULL AND NOT {day_ok('date_consumed')}) AS f_bad_consumed_day,
    (discount_rate IS NOT NULL AND NOT coalesce({disc_ok('discount_rate')}, false)) AS f_bad_discount,
    (date_received IS NOT NULL AND NOT {day_ok('date_received')}) AS f_bad_received_day,
    (date_received IS NOT NULL AND (coupon_id IS NULL OR discount_rate IS NULL)) AS f_missing_coupon
  FROM coupon_receipts
)"""

OFFER_FLAGS = f"""
offer_flags AS (
  SELECT *,
    (discount_rate IS NULL OR NOT coalesce({disc_ok('discount_rate')}, false)) AS f_bad_discount,
    (date_received IS NULL OR NOT {day_ok('date_received')}) AS f_bad_received_day,
    (coupon_id IS NULL) AS f_missing_coupon
  FROM coupon_offers
)"""

CLEAN_RECEIPTS = f"""{RECEIPT_FLAGS},
clean_receipts AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate AS discount_spec, distance,
         {parse_day('date_received')} AS received_on, {parse_day('date_consumed')} AS consumed_on
  FROM receipt_flags
  WHERE NOT (f_bad_consumed_day OR f_bad_discount OR f_bad_received_day OR f_missing_coupon)
)"""

CLEAN_OFFERS = f"""{OFFER_FLAGS},
clean_offers AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate AS discount_spec, distance,
         {parse_day('date_received')} AS received_on
  FROM offer_flags
  WHERE NOT (f_bad_discount OR f_bad_received_day OR f_missing_coupon)
)"""


def discount_columns(spec: str = "discount_spec") -> str:
    """is_threshold, discount_rate and min_spend of a discount text."""
    a = f"CAST(split_part({spec}, ':', 1) AS DOUBLE)"
    b = f"CAST(split_part({spec}, ':', 2) AS DOUBLE)"
    return (f"CASE WHEN contains({spec}, ':') THEN 1 ELSE 0 END AS is_threshold, "
            f"CASE WHEN contains({spec}, ':') THEN ({a} - {b}) / {a} ELSE CAST({spec} AS DOUBLE) END AS discount_rate, "
            f"CASE WHEN contains({spec}, ':') THEN TRY_CAST(split_part({spec}, ':', 1) AS INTEGER) ELSE -1 END AS min_spend")


def prepared_select(src: str, with_consumed: bool) -> str:
    consumed = "consumed_on, " if with_consumed else ""
    return f"""
  SELECT user_id, merchant_id, coupon_id, discount_spec, coalesce(distance, -1) AS distance,
         received_on, {consumed}{discount_columns()},
         CASE WHEN coalesce(distance, -1) = -1 THEN 1 ELSE 0 END AS distance_missing,
         CAST(isodow(received_on) AS INTEGER) AS iso_weekday
  FROM {src}"""


PREPARED_RECEIPTS = f"""{CLEAN_RECEIPTS},
prepared_receipts AS ({prepared_select('clean_receipts', True)}
)"""

PREPARED_OFFERS = f"""{CLEAN_OFFERS},
prepared_offers AS ({prepared_select('clean_offers', False)}
)"""

LABELLED = f"""{PREPARED_RECEIPTS},
labelled AS (
  SELECT *, CASE WHEN received_on IS NOT NULL AND consumed_on IS NOT NULL
                      AND consumed_on - received_on <= 15 THEN 1 ELSE 0 END AS label
  FROM prepared_receipts
)"""


def label_window(start: str, end: str, name: str = "win") -> str:
    return f"""{LABELLED},
{name} AS (SELECT * FROM labelled WHERE received_on >= DATE '{start}' AND received_on < DATE '{end}')"""


TRAIN_WINDOW = label_window("2016-05-16", "2016-06-16")

PREPARED_COLUMNS = (
    "user_id, merchant_id, coupon_id, discount_spec, distance, received_on, consumed_on, "
    "is_threshold, discount_rate, min_spend, distance_missing, iso_weekday"
)


def strict(stat: str, prefix: str) -> str:
    """Strict distance statistic: -1 when any distance of the group is missing."""
    d = "CAST(nullif(distance, -1) AS BIGINT)"
    ok = f"count({d}) = count(*)"
    if stat == "mean":
        v = f"CAST(sum({d}) AS DOUBLE) / count({d})"
        return f"CASE WHEN {ok} THEN {v} ELSE -1.0 END AS {prefix}_mean"
    if stat in ("max", "min"):
        return f"CASE WHEN {ok} THEN CAST({stat}({d}) AS INTEGER) ELSE -1 END AS {prefix}_{stat}"
    v = (f"CAST(CAST(count({d}) AS HUGEINT) * sum({d} * {d}) - CAST(sum({d}) AS HUGEINT) * sum({d}) AS DOUBLE)"
         f" / CAST(CAST(count({d}) AS HUGEINT) * count({d}) AS DOUBLE)")
    return f"CASE WHEN {ok} THEN {v} ELSE -1.0 END AS {prefix}_var"


def rank_pair(name: str, key: str, value: str, src_alias: str = "") -> str:
    """Tie-averaged ascending and descending ranks, as window functions."""
    w = f"(PARTITION BY {key} ORDER BY {value})"
    asc = f"(rank() OVER {w} + count(*) OVER {w}) / 2.0"
    n = f"count(*) OVER (PARTITION BY {key})"
    return (f"CAST({asc} AS DOUBLE) AS {name}_rank_asc, "
            f"CAST({n} + 1 - {asc} AS DOUBLE) AS {name}_rank_desc")


def window_features_cte(src: str, all_ranks: bool = False, name: str = "wf") -> str:
    """Every column of ``src`` plus statistics, first flag and ranks, by window functions."""
    d = "CAST(nullif(distance, -1) AS BIGINT)"

    def strict_w(stat: str, part: str, out: str) -> str:
        ok = f"count({d}) OVER (PARTITION BY {part}) = count(*) OVER (PARTITION BY {part})"
        if stat == "mean":
            v = f"CAST(sum({d}) OVER (PARTITION BY {part}) AS DOUBLE) / count({d}) OVER (PARTITION BY {part})"
            return f"CASE WHEN {ok} THEN {v} ELSE -1.0 END AS {out}"
        if stat in ("max", "min"):
            return f"CASE WHEN {ok} THEN CAST({stat}({d}) OVER (PARTITION BY {part}) AS INTEGER) ELSE -1 END AS {out}"
        n = f"CAST(count({d}) OVER (PARTITION BY {part}) AS HUGEINT)"
        s = f"CAST(sum({d}) OVER (PARTITION BY {part}) AS HUGEINT)"
        s2 = f"CAST(sum({d} * {d}) OVER (PARTITION BY {part}) AS HUGEINT)"
        v = f"CAST({n} * {s2} - {s} * {s} AS DOUBLE) / CAST({n} * {n} AS DOUBLE)"
        return f"CASE WHEN {ok} THEN {v} ELSE -1.0 END AS {out}"

    extra = ""
    if all_ranks:
        extra = (",\n    " + rank_pair("merchant_distance", "s.merchant_id", "s.distance")
                 + ",\n    " + rank_pair("merchant_received", "s.merchant_id", "s.received_on"))
    return f"""
{name}_dc AS (
  SELECT user_id, count(DISTINCT discount_spec) + max(CASE WHEN discount_spec IS NULL THEN 1 ELSE 0 END) AS user_discount_spec_cnt
  FROM {src} GROUP BY user_id
),
{name}_mu AS (SELECT merchant_id, count(DISTINCT user_id) AS merchant_user_cnt FROM {src} GROUP BY merchant_id),
{name}_cu AS (SELECT coupon_id, count(DISTINCT user_id) AS coupon_user_cnt FROM {src} GROUP BY coupon_id),
{name}_umc AS (
  SELECT user_id, merchant_id, count(DISTINCT coupon_id) AS user_merchant_coupon_cnt
  FROM {src} GROUP BY user_id, merchant_id
),
{name} AS (
  SELECT s.*,
    count(*) OVER (PARTITION BY s.user_id) AS user_receipt_cnt,
    dc.user_discount_spec_cnt,
    {strict_w('mean', 's.user_id', 'user_distance_mean')},
    {strict_w('max', 's.user_id', 'user_distance_max')},
    {strict_w('min', 's.user_id', 'user_distance_min')},
    {strict_w('var', 's.user_id', 'user_distance_var')},
    mu.merchant_user_cnt,
    {strict_w('mean', 's.merchant_id', 'merchant_distance_mean')},
    cu.coupon_user_cnt,
    {strict_w('mean', 's.coupon_id', 'coupon_distance_mean')},
    {strict_w('var', 's.coupon_id', 'coupon_distance_var')},
    count(*) OVER (PARTITION BY s.user_id, s.merchant_id) AS user_merchant_receipt_cnt,
    umc.user_merchant_coupon_cnt,
    count(*) OVER (PARTITION BY s.user_id, s.coupon_id) AS user_coupon_receipt_cnt,
    count(*) OVER (PARTITION BY s.user_id, s.received_on) AS user_day_receipt_cnt,
    count(*) OVER (PARTITION BY s.merchant_id, s.received_on) AS merchant_day_receipt_cnt,
    CASE WHEN s.received_on = min(s.received_on) OVER (PARTITION BY s.user_id, s.merchant_id) THEN 1 ELSE 0 END
      AS user_merchant_is_first,
    {rank_pair('user_distance', 's.user_id', 's.distance')},
    {rank_pair('user_received', 's.user_id', 's.received_on')},
    {rank_pair('user_rate', 's.user_id', 'coalesce(s.discount_rate, 0)')},
    {rank_pair('user_min_spend', 's.user_id', 's.min_spend')},
    {rank_pair('merchant_rate', 's.merchant_id', 'coalesce(s.discount_rate, 0)')},
    {rank_pair('merchant_min_spend', 's.merchant_id', 's.min_spend')},
    {rank_pair('coupon_distance', 's.coupon_id', 's.distance')},
    {rank_pair('coupon_received', 's.coupon_id', 's.received_on')}{extra}
  FROM {src} s
  JOIN {name}_dc dc ON dc.user_id = s.user_id
  JOIN {name}_mu mu ON mu.merchant_id = s.merchant_id
  JOIN {name}_cu cu ON cu.coupon_id = s.coupon_id
  JOIN {name}_umc umc ON umc.user_id = s.user_id AND umc.merchant_id = s.merchant_id
)"""


STAT_LIST = (
    "user_receipt_cnt, user_discount_spec_cnt, user_distance_mean, user_distance_max, user_distance_min, "
    "user_distance_var, merchant_user_cnt, merchant_distance_mean, coupon_user_cnt, coupon_distance_mean, "
    "coupon_distance_var, user_merchant_receipt_cnt, user_merchant_coupon_cnt, user_coupon_receipt_cnt, "
    "user_day_receipt_cnt, merchant_day_receipt_cnt, user_merchant_is_first"
)
RANK_LIST = ", ".join(
    f"{n}_rank_asc, {n}_rank_desc"
    for n in ["user_distance", "user_received", "user_rate", "user_min_spend", "merchant_rate",
              "merchant_min_spend", "coupon_distance", "coupon_received"]
)
CALENDAR_LIST = (
    "CAST(isodow(received_on) - 1 AS INTEGER) AS weekday, "
    "CASE WHEN isodow(received_on) >= 6 THEN 1 ELSE 0 END AS is_weekend, "
    + ", ".join(f"CASE WHEN isodow(received_on) - 1 = {k} THEN 1 ELSE 0 END AS weekday_{k}" for k in range(7))
)
FEATURE_SELECT = (
    "user_id, coupon_id, received_on, distance, is_threshold, min_spend, distance_missing, iso_weekday, "
    f"discount_rate, {CALENDAR_LIST}, {STAT_LIST}, {RANK_LIST}"
)


def feature_table_sql(window_cte: str, src: str, with_label: bool = True, all_ranks: bool = False) -> str:
    label = ", label" if with_label else ""
    extra = (", merchant_distance_rank_asc, merchant_distance_rank_desc, "
             "merchant_received_rank_asc, merchant_received_rank_desc") if all_ranks else ""
    return f"""WITH {window_cte},{window_features_cte(src, all_ranks)}
SELECT DISTINCT {FEATURE_SELECT}{label}{extra} FROM wf"""
