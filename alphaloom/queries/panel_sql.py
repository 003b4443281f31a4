"""DuckDB SQL reference implementations of the asset panel queries."""

from alphaloom.queries.common_sql import ASSETS, IN_HISTORY, MERGED_ASSETS, TRADABLE

LOAD_ASSETS = f"SELECT * FROM {TRADABLE}"

VALIDATE_PANEL = """
    SELECT count(*) AS n_rows, count(*) FILTER (date IS NULL OR barrid IS NULL) AS n_null_keys,
        (SELECT count(*) FROM (SELECT 1 FROM assets GROUP BY date, barrid HAVING count(*) > 1))
            AS n_duplicate_keys
    FROM assets"""

VALIDATE_ASSETS = f"""
    SELECT * FROM (
        SELECT date, barrid, unnest([
            if(n_copies > 1, 'repeated', NULL),
            if(NOT ({IN_HISTORY}), 'date_out_of_range', NULL),
            if(price IS NULL OR price <= 0, 'bad_price', NULL),
            if("return" IS NULL, 'missing_return', NULL),
            if("return" <= -100, 'total_loss', NULL),
            if(specific_risk IS NULL OR specific_risk <= 0, 'bad_risk', NULL),
            if(predicted_beta IS NULL, 'missing_beta', NULL),
            if(in_universe IS NULL, 'unknown_universe', NULL)]) AS problem, n_copies
        FROM {ASSETS}
        JOIN (SELECT date, barrid, count(*) AS n_copies FROM assets GROUP BY ALL)
            USING (date, barrid))
    WHERE problem IS NOT NULL"""

PERCENT_TO_DECIMAL = f"""
    SELECT date, barrid, "return" / 100 AS "return", specific_risk / 100 AS specific_risk
    FROM {TRADABLE}"""

LOG_RETURNS = f"""
    SELECT date, barrid, "return", ln(if("return" > -1, 1 + "return", NULL)) AS log_return
    FROM ({PERCENT_TO_DECIMAL})"""

PRICE_SCREEN = f"""
    SELECT date, barrid, price, lag(price) OVER listed AS previous_price,
        lag(barrid) OVER listed <> barrid AS borrowed
    FROM {TRADABLE} WINDOW listed AS (ORDER BY barrid, date) QUALIFY previous_price > 5"""

MERGE_ASSET_UPDATES = f"SELECT * FROM {MERGED_ASSETS}"

MERGE_WRITE_QUALITY = f"""
    SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
        count(update_id) AS n_updated,
        count(*) FILTER (NOT {IN_HISTORY}) AS n_date_out_of_range,
        count(*) FILTER (price IS NULL OR price <= 0) AS n_bad_price,
        count(*) - count("return") AS n_missing_return,
        count(*) FILTER ("return" <= -100) AS n_total_loss,
        count(*) FILTER (specific_risk IS NULL OR specific_risk <= 0) AS n_bad_risk,
        count(*) - count(predicted_beta) AS n_missing_beta,
        count(*) - count(in_universe) AS n_unknown_universe
    FROM {MERGED_ASSETS}"""
