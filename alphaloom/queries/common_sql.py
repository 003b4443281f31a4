"""Shared fragments for the DuckDB reference SQL. Subqueries are wrapped in parentheses.

The statements implement the definitions directly, using plain windows and joins, and share no logic
with the Spark plans that they verify.
"""


def _nullify_non_finite(*columns: str) -> str:
    return ", ".join(
        f'if(isfinite("{name}"), "{name}", NULL) AS "{name}"' for name in columns
    )


_MARKET_DATA = _nullify_non_finite("price", "return", "specific_risk", "predicted_beta")

ASSETS = (
    f"(SELECT DISTINCT date, barrid, ticker, {_MARKET_DATA}, in_universe FROM assets)"
)

DETAILS = f"""(
    SELECT DISTINCT date, barrid, {_nullify_non_finite("market_cap", "book_equity")}, volume
    FROM asset_details)"""

UPDATES = f"""(
    SELECT DISTINCT update_id, received_at, kind, date, barrid, ticker, {_MARKET_DATA}, in_universe,
        coalesce(date IS NOT NULL AND barrid IS NOT NULL AND kind IN ('upsert', 'delete'), false)
            AS is_valid
    FROM asset_updates)"""

SIGNALS = f"""(
    SELECT DISTINCT signal_name, date, barrid,
        {_nullify_non_finite("return", "specific_risk", "predicted_beta", "signal", "alpha")}
    FROM signals)"""

WEIGHTS = f"(SELECT DISTINCT signal_name, date, barrid, {_nullify_non_finite('weight')} FROM weights)"

RERUNS = f"""(
    SELECT DISTINCT signal_name, file_name, date, barrid, {_nullify_non_finite("weight")} FROM weight_reruns)"""

EXPOSURES = f"(SELECT DISTINCT date, barrid, factor, {_nullify_non_finite('exposure')} FROM exposures)"

FACTOR_COV = f"(SELECT date, factor_1, factor_2, {_nullify_non_finite('covariance')} FROM factor_cov)"

FIVE_FACTORS = ["mkt_rf", "smb", "hml", "rmw", "cma"]

FACTORS = f"(SELECT date, {_nullify_non_finite(*FIVE_FACTORS, 'rf')} FROM factors)"

INDEX_RETURNS = f"(SELECT date, {_nullify_non_finite('bmk_return')} FROM index_returns)"

IN_HISTORY = "date BETWEEN DATE '1996-01-01' AND DATE '2024-12-31'"

IN_SAMPLE = "date <= DATE '2018-01-01'"

TRADABLE = (
    f"(SELECT * EXCLUDE (in_universe) FROM {ASSETS} WHERE {IN_HISTORY} AND in_universe)"
)

ALPHAS = f"(SELECT * FROM {SIGNALS} WHERE alpha IS NOT NULL)"

LATEST_UPDATES = f"""(
    SELECT * FROM {UPDATES} WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY date, barrid ORDER BY received_at DESC, update_id DESC) = 1)"""

UPSERTS = f"""(
    SELECT date, barrid, ticker, price, "return", specific_risk, predicted_beta, in_universe,
        update_id
    FROM {LATEST_UPDATES} WHERE kind = 'upsert')"""

MERGED_ASSETS = f"""(
    SELECT *, NULL::BIGINT AS update_id
    FROM {ASSETS} ANTI JOIN {LATEST_UPDATES} USING (date, barrid)
    UNION ALL SELECT * FROM {UPSERTS})"""


def with_sample_labels(source: str) -> str:
    """Build SQL that emits each row twice, with `sample` set to 'in' or 'out' and to 'full'."""
    return f"(SELECT *, unnest([if({IN_SAMPLE}, 'in', 'out'), 'full']) AS sample FROM {source})"


def mean_over_std(value: str) -> str:
    """Build a mean / stddev aggregate that is null if the series varies only by rounding error."""
    return f"if(max({value}) - min({value}) > 1e-15, avg({value}) / stddev_samp({value}), NULL)"


def compound_return(value: str) -> str:
    return f"if(min({value}) <= -1, -1, product(1 + {value}) - 1)"


def zscore(value: str, partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    score = f"({value} - avg({value}) {window}) / stddev_samp({value}) {window}"
    return f"if(max({value}) {window} > min({value}) {window}, {score}, NULL)"


def least_squares(source: str, keys: str, features: list[str]) -> str:
    """Build SQL that regresses `y` per group by sweeping the cross-product matrix.

    The result has one row per group and term. A term that is collinear with earlier terms is
    skipped, and `is_unique` is set to false.
    """
    terms = ["intercept", *features]
    target = len(features) + 2
    matrix = f"""(
        SELECT {keys}, i, j, sum(x[i] * x[j]) AS v, v AS unswept, count(*) AS n_obs,
            var_pop(y) * n_obs AS spread, true AS is_unique, true AS is_kept
        FROM (SELECT *, [1.0::DOUBLE, {", ".join(features)}, y] AS x FROM {source}),
            range(1, {target + 1}) a(i), range(1, {target + 1}) b(j)
        GROUP BY {keys}, i, j)"""
    for k in range(1, target):
        matrix = f"""(
            SELECT {keys}, i, j, unswept, n_obs, spread, is_unique AND sound AS is_unique,
                is_kept AND (sound OR i <> {k}) AS is_kept,
                CASE WHEN NOT sound THEN v WHEN i = {k} AND j = {k} THEN -1 / p
                    WHEN {k} IN (i, j) THEN v / p ELSE v - in_row * in_column / p END AS v
            FROM (
                SELECT *, max(v) FILTER (i = {k} AND j = {k}) OVER whole AS p,
                    p > 1e-11 * max(unswept) FILTER (i = {k} AND j = {k}) OVER whole AS sound,
                    max(v) FILTER (j = {k}) OVER (PARTITION BY {keys}, i) AS in_row,
                    max(v) FILTER (i = {k}) OVER (PARTITION BY {keys}, j) AS in_column
                FROM {matrix} WINDOW whole AS (PARTITION BY {keys})))"""
    return f"""(
        SELECT {keys}, i, {terms}[i] AS term, n_obs, is_unique,
            if(is_kept, max(v) FILTER (j = {target}) OVER own, 0) AS coefficient,
            greatest(max(v) FILTER (i = {target} AND j = i) OVER whole, 0) AS unexplained,
            unexplained / nullif(n_obs - {len(terms)}, 0) AS residual_variance,
            sqrt(abs(v * residual_variance)) AS std_error,
            1 - unexplained / nullif(spread, 0) AS r_squared
        FROM {matrix} WINDOW own AS (PARTITION BY {keys}, i), whole AS (PARTITION BY {keys})
        QUALIFY i = j AND i < {target})"""


def gauss_jordan_steps(matrix: str, keys: str) -> str:
    """Build SQL for each group's matrix (i, j, v) after each diagonal Gauss-Jordan pivot step k."""
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT {keys}, 0 AS k, i, j, v::DOUBLE AS v FROM {matrix}
            UNION ALL
            SELECT {keys}, k + 1, i, j, CASE WHEN p = 0 THEN v WHEN i = k + 1 THEN v / p
                ELSE v - in_row * in_column / p END
            FROM (
                SELECT *, max(if(i = k + 1 AND j = i, v, NULL)) OVER (PARTITION BY {keys}) AS p,
                    max(if(j = k + 1, v, NULL)) OVER (PARTITION BY {keys}, i) AS in_row,
                    max(if(i = k + 1, v, NULL)) OVER (PARTITION BY {keys}, j) AS in_column
                FROM steps)
            WHERE p IS NOT NULL)
        FROM steps)"""


def regression_table(source: str, keys: str, features: list[str]) -> str:
    """Report `least_squares`, with nulls if the fit is not unique or has no degrees of freedom."""
    is_defined = f"is_unique AND n_obs > {len(features) + 1}"
    return f"""(
        SELECT {keys}, term, if({is_defined}, coefficient, NULL) AS coefficient,
            if({is_defined}, std_error, NULL) AS std_error,
            if({is_defined}, coefficient / nullif(std_error, 0), NULL) AS t_stat,
            if({is_defined}, r_squared, NULL) AS r_squared, n_obs
        FROM {least_squares(source, keys, features)})"""
