"""DuckDB SQL reference implementations of the inspection queries."""

from alphaloom.queries.common_sql import (
    ALPHAS,
    ASSETS,
    IN_SAMPLE,
    SIGNALS,
    WEIGHTS,
    with_sample_labels,
)

READ_SIGNAL = f"SELECT * FROM {SIGNALS}"

WRITE_SIGNAL = f"SELECT * FROM {ALPHAS}"

SELECT_COLUMNS = f"SELECT signal_name, date, barrid, alpha FROM {SIGNALS}"

DROP_MISSING = f"""
    SELECT signal_name, date, barrid, "return" FROM {SIGNALS} WHERE "return" IS NOT NULL"""

SAMPLE_SPLIT = (
    f"SELECT signal_name, date, barrid, alpha FROM {ALPHAS} WHERE NOT {IN_SAMPLE}"
)

PREVIEW = f"""
    SELECT *, (row_number() OVER (ORDER BY barrid, date))::INT AS row_no
    FROM {ASSETS} QUALIFY row_no <= 5"""

SIGNAL_PREVIEW = f"""
    SELECT signal_name,
        (row_number() OVER (PARTITION BY signal_name ORDER BY barrid, date))::INT AS row_no,
        barrid, date, signal, alpha, "return"
    FROM {ALPHAS} QUALIFY row_no <= 500"""

VALIDATE_SIGNALS = f"""
    SELECT signal_name, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_keys,
        count(*) FILTER (n_copies > 1) AS n_duplicate_keys,
        count(*) - count(signal) AS n_null_signal, count(*) - count(alpha) AS n_null_alpha,
        count(*) - count("return") AS n_null_return,
        count(alpha + predicted_beta) FILTER (specific_risk > 0) AS n_optimisable,
        if(count(alpha) = 0, 'empty', 'ok') AS status
    FROM {SIGNALS}
    JOIN (SELECT signal_name, date, barrid, count(*) AS n_copies FROM signals GROUP BY ALL)
        USING (signal_name, date, barrid)
    GROUP BY signal_name"""

DATE_COVERAGE = f"""
    SELECT signal_name, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS n_days
    FROM {ALPHAS} GROUP BY ALL"""

_DATASETS = f"""(
    SELECT 'signals' AS dataset, signal_name, date, barrid FROM {ALPHAS}
    UNION ALL SELECT 'weights', signal_name, date, barrid FROM {WEIGHTS})"""

SAMPLE_COVERAGE = f"""
    SELECT dataset, signal_name, sample, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS n_days, count(DISTINCT barrid) AS n_securities, count(*) AS n_rows
    FROM {with_sample_labels(_DATASETS)} GROUP BY ALL"""

_SIGNAL_VALUES = f"(SELECT signal_name, signal FROM {ALPHAS} WHERE signal IS NOT NULL)"

SIGNAL_STATS = f"""
    SELECT signal_name, count(*) AS n_obs, min(signal) + avg(above_least) AS mean_value,
        stddev_samp(above_least) AS std_value, min(signal) AS min_value,
        quantile_cont(signal, 0.25) AS q25, quantile_cont(signal, 0.5) AS q50,
        quantile_cont(signal, 0.75) AS q75, max(signal) AS max_value
    FROM (
        SELECT *, signal - min(signal) OVER (PARTITION BY signal_name) AS above_least
        FROM {_SIGNAL_VALUES})
    GROUP BY ALL"""

SIGNAL_HISTOGRAM = f"""
    WITH ranges AS (
        SELECT signal_name, if(min(signal) = max(signal), 0.5, 0) AS margin,
            min(signal) - margin AS lo, (max(signal) + margin - lo) / 50 AS width
        FROM {_SIGNAL_VALUES} GROUP BY signal_name),
    counts AS (
        SELECT signal_name, least(floor((signal - lo) / width + 1e-7) + 1, 50) AS bin, count(*) AS n
        FROM {_SIGNAL_VALUES} JOIN ranges USING (signal_name) GROUP BY ALL)
    SELECT signal_name, bin::INT AS bin, lo + (bin - 1) * width AS bin_low,
        lo + bin * width AS bin_high, coalesce(n, 0) AS n_obs
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM ranges)
    LEFT JOIN counts USING (signal_name, bin)"""

_ALPHAS_WITH_BREADTH = f"(SELECT *, count(*) OVER (PARTITION BY signal_name, date) AS breadth FROM {ALPHAS})"

_DAILY_CORRELATIONS = f"""(
    SELECT a.signal_name AS signal_a, b.signal_name AS signal_b, date, count(*) AS n_shared,
        max(greatest(a.breadth, b.breadth)) AS broader, corr(a.alpha, b.alpha) AS correlation
    FROM {_ALPHAS_WITH_BREADTH} a JOIN {_ALPHAS_WITH_BREADTH} b USING (date, barrid)
    WHERE a.signal_name < b.signal_name GROUP BY ALL
    HAVING n_shared >= 5 AND max(a.alpha) > min(a.alpha) AND max(b.alpha) > min(b.alpha))"""

SIGNAL_CORRELATIONS = f"""
    SELECT signal_a, signal_b, count(*) AS n_dates, sum(n_shared)::BIGINT AS n_shared,
        avg(correlation) AS mean_correlation
    FROM {_DAILY_CORRELATIONS} GROUP BY ALL"""

SIGNAL_FAMILIES = f"""
    WITH RECURSIVE pairs AS (
        SELECT signal_a, signal_b FROM {_DAILY_CORRELATIONS} WHERE 2 * n_shared >= broader
        GROUP BY ALL HAVING count(*) >= 20 AND abs(avg(correlation)) >= 0.5),
    links AS (SELECT * FROM pairs UNION ALL SELECT signal_b, signal_a FROM pairs),
    reach(signal_name, member) AS (
        SELECT DISTINCT signal_name, signal_name FROM signals
        UNION SELECT signal_name, signal_b FROM reach JOIN links ON member = signal_a)
    SELECT signal_name, min(member) AS family, count(*) AS family_size,
        (SELECT count(*) FROM links WHERE signal_a = signal_name) AS n_links
    FROM reach GROUP BY signal_name"""
