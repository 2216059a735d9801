"""The listing and quote rules written as DuckDB SQL.

These common table expressions state the rules a second way, in plain SQL
over the landed tables, so that the Spark jobs can be compared with them.
Each query's reference SQL starts with ``WITH`` one of these fragments.
"""

# Unicode White_Space characters as an RE2 class body.
WHITE_SPACE_CLASS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

CURRENCY_LIST = "'USD', 'EUR', 'GBP', 'CAD', 'AUD', 'JPY', 'CNY'"
CATEGORY_LIST = (
    "'Electronics', 'Computers', 'Cell Phones', 'Video Games', 'Home & Garden', 'Fashion', 'Sports', 'Automotive'"
)


def clean_number(c: str) -> str:
    """The value with NaN as null (``isnan`` alone misses some NaN bit patterns)."""
    return f"(CASE WHEN isnan({c}) OR NOT (isfinite({c}) OR isinf({c})) THEN NULL ELSE {c} END)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '[{WHITE_SPACE_CLASS}]*'))"


LISTING_CHECKS_SQL = f"""
listing_base AS (
  SELECT *, {clean_number('price')} AS clean_price,
         CAST(partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS run_at
  FROM raw_listings
),
listing_checks AS (
  SELECT *,
    coalesce({_blank('item_id')}, false) AS c_item_id_required,
    coalesce(length(item_id) NOT BETWEEN 1 AND 50, false) AS c_item_id_string_length,
    coalesce(NOT regexp_full_match(item_id, '[A-Za-z0-9_-]+'), false) AS c_item_id_alphanumeric,
    coalesce({_blank('title')}, false) AS c_title_required,
    coalesce(length(title) NOT BETWEEN 1 AND 200, false) AS c_title_string_length,
    coalesce(regexp_matches(title, '<[^>]+>'), false) AS c_title_no_html,
    clean_price IS NULL AS c_price_required,
    coalesce(clean_price <= 0, false) AS c_price_positive_number,
    coalesce(clean_price < 0.01 OR clean_price > 100000, false) AS c_price_reasonable_price,
    coalesce({_blank('currency')}, false) AS c_currency_required,
    coalesce(upper(currency) NOT IN ({CURRENCY_LIST}), false) AS c_currency_currency_code,
    coalesce({_blank('category')}, false) AS c_category_required,
    coalesce(category NOT IN ({CATEGORY_LIST}), false) AS c_category_known_category,
    coalesce(length(seller) NOT BETWEEN 1 AND 80, false) AS c_seller_string_length,
    coalesce(length(location) NOT BETWEEN 0 AND 100, false) AS c_location_string_length,
    collected_at IS NULL AS c_collected_at_required,
    coalesce(collected_at < run_at - INTERVAL 24 HOUR, false) AS c_collected_at_recent_timestamp,
    coalesce(collected_at > run_at + INTERVAL 5 MINUTE, false) AS c_collected_at_future_timestamp
  FROM listing_base
),
listing_flagged AS (
  SELECT *,
    (c_item_id_required OR c_title_required OR c_price_required OR c_price_positive_number
     OR c_currency_required OR c_category_required OR c_collected_at_required) AS blocked
  FROM listing_checks
),
valid_listings AS (SELECT * FROM listing_flagged WHERE NOT blocked),
listing_issue_rows AS (
  SELECT record_id, partition_date, 'item_id' AS field, 'required' AS rule, 'critical' AS severity, 0 AS pos FROM listing_flagged WHERE c_item_id_required
  UNION ALL SELECT record_id, partition_date, 'item_id', 'string_length', 'warning', 1 FROM listing_flagged WHERE c_item_id_string_length
  UNION ALL SELECT record_id, partition_date, 'item_id', 'alphanumeric', 'warning', 2 FROM listing_flagged WHERE c_item_id_alphanumeric
  UNION ALL SELECT record_id, partition_date, 'title', 'required', 'critical', 3 FROM listing_flagged WHERE c_title_required
  UNION ALL SELECT record_id, partition_date, 'title', 'string_length', 'warning', 4 FROM listing_flagged WHERE c_title_string_length
  UNION ALL SELECT record_id, partition_date, 'title', 'no_html', 'warning', 5 FROM listing_flagged WHERE c_title_no_html
  UNION ALL SELECT record_id, partition_date, 'price', 'required', 'critical', 6 FROM listing_flagged WHERE c_price_required
  UNION ALL SELECT record_id, partition_date, 'price', 'positive_number', 'error', 7 FROM listing_flagged WHERE c_price_positive_number
  UNION ALL SELECT record_id, partition_date, 'price', 'reasonable_price', 'warning', 8 FROM listing_flagged WHERE c_price_reasonable_price
  UNION ALL SELECT record_id, partition_date, 'currency', 'required', 'critical', 9 FROM listing_flagged WHERE c_currency_required
  UNION ALL SELECT record_id, partition_date, 'currency', 'currency_code', 'warning', 10 FROM listing_flagged WHERE c_currency_currency_code
  UNION ALL SELECT record_id, partition_date, 'category', 'required', 'critical', 11 FROM listing_flagged WHERE c_category_required
  UNION ALL SELECT record_id, partition_date, 'category', 'known_category', 'info', 12 FROM listing_flagged WHERE c_category_known_category
  UNION ALL SELECT record_id, partition_date, 'seller', 'string_length', 'warning', 13 FROM listing_flagged WHERE c_seller_string_length
  UNION ALL SELECT record_id, partition_date, 'location', 'string_length', 'warning', 14 FROM listing_flagged WHERE c_location_string_length
  UNION ALL SELECT record_id, partition_date, 'collected_at', 'required', 'critical', 15 FROM listing_flagged WHERE c_collected_at_required
  UNION ALL SELECT record_id, partition_date, 'collected_at', 'recent_timestamp', 'warning', 16 FROM listing_flagged WHERE c_collected_at_recent_timestamp
  UNION ALL SELECT record_id, partition_date, 'collected_at', 'future_timestamp', 'warning', 17 FROM listing_flagged WHERE c_collected_at_future_timestamp
)"""

QUOTE_CHECKS_SQL = f"""
quote_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no FROM quotes) WHERE copy_no = 1),
quote_base AS (
  SELECT * EXCLUDE (copy_no),
         {clean_number('current_price')} AS clean_price,
         {clean_number('day_change_percent')} AS clean_change,
         {clean_number('market_cap')} AS clean_cap,
         CAST(partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS run_at
  FROM quote_rows
),
quote_checks AS (
  SELECT *,
    coalesce({_blank('symbol')}, false) AS c_symbol_required,
    coalesce(NOT regexp_full_match(symbol, '[A-Z]{{1,5}}'), false) AS c_symbol_stock_symbol,
    clean_price IS NULL AS c_current_price_required,
    coalesce(clean_price <= 0, false) AS c_current_price_positive_number,
    coalesce({_blank('currency')}, false) AS c_currency_required,
    coalesce(upper(currency) NOT IN ({CURRENCY_LIST}), false) AS c_currency_currency_code,
    coalesce(abs(clean_change) > 50, false) AS c_day_change_percent_reasonable_change,
    coalesce(volume < 0, false) AS c_volume_positive_integer,
    coalesce(clean_cap <= 0, false) AS c_market_cap_positive_number,
    collected_at IS NULL AS c_collected_at_required,
    coalesce(collected_at < run_at - INTERVAL 24 HOUR, false) AS c_collected_at_recent_timestamp
  FROM quote_base
),
quote_flagged AS (
  SELECT *,
    (c_symbol_required OR c_current_price_required OR c_current_price_positive_number
     OR c_volume_positive_integer OR c_market_cap_positive_number OR c_collected_at_required) AS blocked
  FROM quote_checks
),
valid_quotes AS (SELECT * FROM quote_flagged WHERE NOT blocked),
quote_issue_rows AS (
  SELECT record_id, partition_date, 'symbol' AS field, 'required' AS rule, 'critical' AS severity, 0 AS pos FROM quote_flagged WHERE c_symbol_required
  UNION ALL SELECT record_id, partition_date, 'symbol', 'stock_symbol', 'warning', 1 FROM quote_flagged WHERE c_symbol_stock_symbol
  UNION ALL SELECT record_id, partition_date, 'current_price', 'required', 'critical', 2 FROM quote_flagged WHERE c_current_price_required
  UNION ALL SELECT record_id, partition_date, 'current_price', 'positive_number', 'error', 3 FROM quote_flagged WHERE c_current_price_positive_number
  UNION ALL SELECT record_id, partition_date, 'currency', 'required', 'critical', 4 FROM quote_flagged WHERE c_currency_required
  UNION ALL SELECT record_id, partition_date, 'currency', 'currency_code', 'warning', 5 FROM quote_flagged WHERE c_currency_currency_code
  UNION ALL SELECT record_id, partition_date, 'day_change_percent', 'reasonable_change', 'warning', 6 FROM quote_flagged WHERE c_day_change_percent_reasonable_change
  UNION ALL SELECT record_id, partition_date, 'volume', 'positive_integer', 'error', 7 FROM quote_flagged WHERE c_volume_positive_integer
  UNION ALL SELECT record_id, partition_date, 'market_cap', 'positive_number', 'error', 8 FROM quote_flagged WHERE c_market_cap_positive_number
  UNION ALL SELECT record_id, partition_date, 'collected_at', 'required', 'critical', 9 FROM quote_flagged WHERE c_collected_at_required
  UNION ALL SELECT record_id, partition_date, 'collected_at', 'recent_timestamp', 'warning', 10 FROM quote_flagged WHERE c_collected_at_recent_timestamp
)"""

METRICS_SQL = """
listing_metric_rows AS (
  SELECT 'product_data' AS source, f.partition_date, count(*)::BIGINT AS total_records,
         count(*) FILTER (WHERE NOT blocked)::BIGINT AS valid_records,
         count(*) FILTER (WHERE blocked)::BIGINT AS invalid_records,
         coalesce((SELECT count(*) FROM listing_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'critical'), 0)::BIGINT AS critical_issues,
         coalesce((SELECT count(*) FROM listing_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'error'), 0)::BIGINT AS error_issues,
         coalesce((SELECT count(*) FROM listing_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'warning'), 0)::BIGINT AS warning_issues,
         coalesce((SELECT count(*) FROM listing_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'info'), 0)::BIGINT AS info_issues,
         100.0 * (count(*) FILTER (WHERE NOT blocked))::DOUBLE / count(*) AS quality_score,
         CAST(f.partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS generated_at
  FROM listing_flagged f GROUP BY f.partition_date
),
quote_metric_rows AS (
  SELECT 'stock_data' AS source, f.partition_date, count(*)::BIGINT AS total_records,
         count(*) FILTER (WHERE NOT (blocked OR c_currency_required))::BIGINT AS valid_records,
         count(*) FILTER (WHERE blocked OR c_currency_required)::BIGINT AS invalid_records,
         coalesce((SELECT count(*) FROM quote_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'critical'), 0)::BIGINT AS critical_issues,
         coalesce((SELECT count(*) FROM quote_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'error'), 0)::BIGINT AS error_issues,
         coalesce((SELECT count(*) FROM quote_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'warning'), 0)::BIGINT AS warning_issues,
         coalesce((SELECT count(*) FROM quote_issue_rows i WHERE i.partition_date = f.partition_date AND severity = 'info'), 0)::BIGINT AS info_issues,
         100.0 * (count(*) FILTER (WHERE NOT (blocked OR c_currency_required)))::DOUBLE / count(*) AS quality_score,
         CAST(f.partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS generated_at
  FROM quote_flagged f GROUP BY f.partition_date
),
metric_rows AS (SELECT * FROM listing_metric_rows UNION ALL SELECT * FROM quote_metric_rows)"""

ALL_CHECKS_SQL = LISTING_CHECKS_SQL + "," + QUOTE_CHECKS_SQL + "," + METRICS_SQL
