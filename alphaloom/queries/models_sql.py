"""DuckDB SQL reference implementations of the linear model queries."""

from alphaloom.queries.common_sql import (
    ASSETS,
    FACTORS,
    FIVE_FACTORS,
    IN_SAMPLE,
    TRADABLE,
    least_squares,
)

_TRAINING_SET = f"(SELECT *, 1 AS model, target AS y FROM examples WHERE {IN_SAMPLE})"

LINEAR_ALPHA_MODEL = f"""
    WITH examples AS (
        SELECT *, r - avg(r) OVER (PARTITION BY date) AS target FROM (
            SELECT *, lag(r) OVER own AS last_day,
                avg(r) OVER (own ROWS BETWEEN 21 PRECEDING AND 2 PRECEDING) AS last_month,
                avg(r) OVER (own ROWS BETWEEN 251 PRECEDING AND 22 PRECEDING) AS last_year
            FROM (
                SELECT date, barrid, least(greatest("return" / 100, -0.2), 0.2) AS r
                FROM {TRADABLE} WHERE "return" IS NOT NULL)
            WINDOW own AS (PARTITION BY barrid ORDER BY date)
            QUALIFY row_number() OVER own >= 252)),
    fit AS (
        SELECT list(coefficient ORDER BY i) AS b
        FROM {least_squares(_TRAINING_SET, "model", ["last_day", "last_month", "last_year"])}
        WHERE is_unique)
    SELECT date, barrid, target,
        b[1] + b[2] * last_day + b[3] * last_month + b[4] * last_year AS forecast
    FROM (SELECT *, (SELECT b FROM fit) AS b FROM examples) WHERE NOT {IN_SAMPLE}"""

_EXCESS_RETURNS = f"""(
    SELECT *, "return" / 100 - rf AS y FROM {ASSETS} JOIN {FACTORS} USING (date)
    WHERE "return" + mkt_rf + smb + hml + rmw + cma + rf IS NOT NULL)"""

_LOADINGS = ", ".join(
    f"max(coefficient) FILTER (is_unique AND term = '{term}') AS {term}"
    for term in ["intercept", *FIVE_FACTORS]
)

ASSET_FACTOR_LOADINGS = f"""
    SELECT barrid, n_obs, {_LOADINGS},
        sqrt(252 * max(residual_variance) FILTER (is_unique)) AS residual_vol,
        max(r_squared) FILTER (is_unique) AS r_squared
    FROM {least_squares(_EXCESS_RETURNS, "barrid", FIVE_FACTORS)}
    WHERE n_obs >= 60 GROUP BY barrid, n_obs"""
