"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

The statements read the landed tables registered as views under their table names. Shared
steps are named common table expressions (``STEPS``), each stating one stage of the jobs
(the parsed history, the panel, the curated panel, the lag features, ...); a query's SQL is
the chain of steps it needs followed by its final ``SELECT``. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations


def _month(text: str) -> str:
    """Month of a vendor date text: ISO date in the first ten characters, a whole yyyy-MM,
    or (with ``day_first``) a dd/MM/yyyy date; NULL otherwise."""
    head = f"substr({text}, 1, 10)"
    return (
        f"CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(date_trunc('month', try_strptime({head}, '%Y-%m-%d')) AS DATE) "
        f"WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({text} || '-01', '%Y-%m-%d') AS DATE) END"
    )


def _month_any(text: str) -> str:
    head = f"substr({text}, 1, 10)"
    day_first = (
        f"CASE WHEN regexp_matches({head}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(date_trunc('month', try_strptime({head}, '%d/%m/%Y')) AS DATE) END"
    )
    return f"coalesce({_month(text)}, {day_first})"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


NL = "NULLS LAST"

# name -> (dependencies, body)
STEPS: dict[str, tuple[list[str], str]] = {
    "registry": ([], """
        SELECT listing_id, symbol AS ticker, segment_label AS segment, type_label AS fund_type, mandate
        FROM fund_registry"""),
    "valid_registry": (["registry"], """
        SELECT * FROM registry
        WHERE ticker IS NOT NULL AND regexp_matches(ticker, '\\S') AND segment IS NOT NULL AND segment <> ''"""),
    "observations": ([], f"""
        SELECT item_id, batch_id, symbol AS ticker, {_month('reference_date')} AS month,
               {_nan('dividend_yield_1m')} AS dy, {_nan('price_to_nav')} AS pvp, fetched_at
        FROM indicator_history"""),
    "rates": ([], """
        SELECT month, arg_max(rate, reading_id) AS rate FROM (
            SELECT reading_id, CAST(date_trunc('month', try_strptime(data, '%d/%m/%Y')) AS DATE) AS month,
                   round(TRY_CAST(valor AS DOUBLE) / 100, 6) AS rate
            FROM rate_readings
            WHERE regexp_matches(data, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL
              AND regexp_matches(valor, '^([0-9]+([.][0-9]*)?|[.][0-9]+)$'))
        GROUP BY month"""),
    "in_period": (["observations"], """
        SELECT * FROM observations WHERE month BETWEEN DATE '2019-01-01' AND DATE '2024-12-01'"""),
    "candidates": (["in_period", "valid_registry", "rates"], """
        SELECT o.item_id, o.ticker, o.month, o.dy, o.pvp, r.listing_id, r.segment, r.fund_type, rt.rate
        FROM in_period o LEFT JOIN valid_registry r ON o.ticker = r.ticker LEFT JOIN rates rt ON o.month = rt.month
        WHERE o.dy > 0 AND r.segment IS NOT NULL"""),
    "history_report": (["candidates"], """
        SELECT ticker, distinct_months,
               distinct_months >= (SELECT CASE WHEN max(distinct_months) >= 60 THEN 60 ELSE 48 END
                                   FROM (SELECT count(DISTINCT month) AS distinct_months FROM candidates GROUP BY ticker)) AS kept
        FROM (SELECT ticker, count(DISTINCT month) AS distinct_months FROM candidates GROUP BY ticker)"""),
    "panel": (["candidates", "history_report"], """
        SELECT month, ticker, segment, fund_type, dy, pvp, rate FROM candidates
        WHERE ticker IN (SELECT ticker FROM history_report WHERE kept)"""),
    "undenied": (["panel"], "SELECT * FROM panel WHERE ticker NOT IN (SELECT ticker FROM denied_funds)"),
    "typed": (["undenied"], "SELECT * FROM undenied WHERE fund_type IS NOT NULL AND regexp_matches(fund_type, '\\S')"),
    "overridden": (["typed"], """
        SELECT p.month, p.ticker,
               CASE WHEN o.ticker IS NOT NULL THEN o.segment ELSE p.segment END AS segment,
               CASE WHEN o.ticker IS NOT NULL THEN o.fund_type ELSE p.fund_type END AS fund_type,
               p.dy, p.pvp, p.rate
        FROM typed p LEFT JOIN label_overrides o ON p.ticker = o.ticker"""),
    "curated": (["overridden"], """
        SELECT p.month, p.ticker, coalesce(s.canonical, p.segment) AS segment, coalesce(t.canonical, p.fund_type) AS fund_type,
               p.dy, p.pvp, p.rate
        FROM overridden p
        LEFT JOIN (SELECT DISTINCT raw, canonical FROM label_synonyms WHERE field = 'segment') s ON p.segment = s.raw
        LEFT JOIN (SELECT DISTINCT raw, canonical FROM label_synonyms WHERE field = 'fund_type') t ON p.fund_type = t.raw"""),
    "scope_kept": (["curated"], """
        SELECT * FROM curated WHERE fund_type IN ('Tijolo', 'Papel')
          AND (segment IS NULL OR segment NOT IN (SELECT segment FROM segment_rules WHERE excluded))"""),
    "scoped": (["scope_kept"], """
        SELECT * FROM scope_kept WHERE segment IN (
            SELECT segment FROM scope_kept WHERE segment IS NOT NULL GROUP BY segment HAVING count(DISTINCT ticker) >= 3)"""),
    "segment_lags": (["scoped"], f"""
        SELECT variant, segment, ticker, month, fund_type, dy, pvp, rate,
               lag(dy, 1) OVER w AS dy_lag1, lag(dy, 2) OVER w AS dy_lag2, lag(dy, 3) OVER w AS dy_lag3,
               lag(pvp, 1) OVER w AS pvp_lag1, lead(dy, 1) OVER w AS dy_target
        FROM (SELECT 'full' AS variant, * FROM scoped
              UNION ALL
              SELECT 'ex_period' AS variant, * FROM scoped
              WHERE month IS NULL OR month NOT BETWEEN DATE '2020-03-01' AND DATE '2020-12-01')
        WINDOW w AS (PARTITION BY variant, segment, ticker
                     ORDER BY month ASC {NL}, dy ASC {NL}, pvp ASC {NL}, fund_type ASC {NL})"""),
    "complete_segment": (["segment_lags"], """
        SELECT * FROM segment_lags
        WHERE dy_lag1 IS NOT NULL AND dy_lag2 IS NOT NULL AND dy_lag3 IS NOT NULL AND dy_target IS NOT NULL"""),
    "samples": (["complete_segment"], """
        SELECT c.* FROM complete_segment c
        JOIN (SELECT segment AS g_segment, variant AS g_variant FROM complete_segment GROUP BY ALL HAVING count(*) >= 20) g
          ON c.segment = g.g_segment AND c.variant = g.g_variant"""),
    "fund_lags": (["scoped"], f"""
        SELECT ticker, month, segment, fund_type, dy, pvp, rate,
               lag(dy, 1) OVER w AS dy_lag1, lag(dy, 2) OVER w AS dy_lag2, lag(dy, 3) OVER w AS dy_lag3,
               lag(pvp, 1) OVER w AS pvp_lag1, lead(dy, 1) OVER w AS dy_target,
               row_number() OVER w AS ord
        FROM scoped
        WINDOW w AS (PARTITION BY ticker ORDER BY month ASC {NL}, dy ASC {NL}, pvp ASC {NL}, segment ASC {NL}, fund_type ASC {NL})"""),
    "snapshot": (["fund_lags"], """
        SELECT ticker,
               arg_max(dy, ord) FILTER (WHERE dy IS NOT NULL) AS dy,
               arg_max(dy_lag1, ord) FILTER (WHERE dy_lag1 IS NOT NULL) AS dy_lag1,
               arg_max(pvp_lag1, ord) FILTER (WHERE pvp_lag1 IS NOT NULL) AS pvp_lag1,
               arg_max(dy_lag2, ord) FILTER (WHERE dy_lag2 IS NOT NULL) AS dy_lag2,
               arg_max(dy_lag3, ord) FILTER (WHERE dy_lag3 IS NOT NULL) AS dy_lag3,
               arg_max(segment, ord) FILTER (WHERE segment IS NOT NULL) AS segment,
               arg_max(fund_type, ord) FILTER (WHERE fund_type IS NOT NULL) AS fund_type
        FROM fund_lags
        WHERE dy_lag1 IS NOT NULL AND dy_lag2 IS NOT NULL AND dy_lag3 IS NOT NULL AND dy_target IS NOT NULL
        GROUP BY ticker"""),
    "feature_spec": (["samples"], """
        SELECT segment, variant,
               list_filter(['dy_lag1', 'dy_lag2', 'dy_lag3',
                            CASE WHEN count(pvp_lag1) > 0.3 * count(*) THEN 'pvp_lag1' END,
                            CASE WHEN count(rate) > 0.3 * count(*) THEN 'rate' END], lambda x: x IS NOT NULL) AS num_cols,
               CASE WHEN count(DISTINCT fund_type) > 1 THEN ['fund_type'] ELSE CAST([] AS VARCHAR[]) END AS cat_cols
        FROM samples GROUP BY segment, variant"""),
    "cuts": (["samples"], """
        SELECT segment, variant, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', month) AS DOUBLE), 0.8) AS cut_day
        FROM samples GROUP BY segment, variant"""),
    "split": (["samples", "cuts"], """
        SELECT s.*, c.cut_day,
               CASE WHEN date_diff('day', DATE '1970-01-01', s.month) < c.cut_day THEN 'train' ELSE 'test' END AS split
        FROM samples s JOIN cuts c ON s.segment = c.segment AND s.variant = c.variant"""),
    "train_long": (["split", "feature_spec"], """
        SELECT t.segment, t.variant, v.column_name AS "column", v.value
        FROM (SELECT * FROM split WHERE split = 'train') t,
             LATERAL (VALUES ('dy_lag1', t.dy_lag1), ('dy_lag2', t.dy_lag2), ('dy_lag3', t.dy_lag3),
                             ('pvp_lag1', t.pvp_lag1), ('rate', t.rate)) v(column_name, value)"""),
    "stats": (["complete_segment"], """
        SELECT ticker, avg(dy) AS dy_mean, coalesce(NULLIF(stddev_samp(dy), 0), 1.0) AS dy_std
        FROM complete_segment
        WHERE variant = 'full' AND segment IN (SELECT segment FROM segment_rules WHERE normalized)
        GROUP BY ticker"""),
    "model_keys": (["samples"], """
        SELECT DISTINCT segment, variant,
               replace(replace(replace(lower(segment), ' ', '_'), '/', '_'), '.', '') || '_' || variant AS model_key
        FROM samples"""),
    "request_features": (["validated", "stats"], """
        SELECT v.request_id, v.ticker, v.segment, v.exclude_period, v.horizon_used,
               (v.segment IN (SELECT segment FROM segment_rules WHERE normalized) AND st.ticker IS NOT NULL) AS normalized,
               st.dy_mean, st.dy_std, v.dy_lag1 AS r1, v.dy_lag2 AS r2, v.dy_lag3 AS r3,
               v.pvp AS pvp_lag1, CAST(0.0104 AS DOUBLE) AS rate, coalesce(v.fund_type, 'Tijolo') AS fund_type
        FROM validated v LEFT JOIN stats st ON v.ticker = st.ticker
        WHERE v.reason IS NULL"""),
    "one_step_routes": (["request_features", "model_keys"], """
        SELECT a.request_id, coalesce(k1.model_key, k2.model_key, 'pooled') AS model_key,
               CASE WHEN k1.model_key IS NOT NULL THEN 'segment_variant'
                    WHEN k2.model_key IS NOT NULL THEN 'segment_full' ELSE 'pooled' END AS route
        FROM request_features a
        LEFT JOIN model_keys k1 ON k1.segment = a.segment AND k1.variant = CASE WHEN a.exclude_period THEN 'ex_period' ELSE 'full' END
        LEFT JOIN model_keys k2 ON k2.segment = a.segment AND k2.variant = 'full'"""),
    "requests": ([], f"""
        SELECT request_id, upper({_strip('ticker')}) AS ticker, {_strip('segment')} AS segment,
               round({_nan('dy_lag1')}, 6) AS dy_lag1, round({_nan('dy_lag2')}, 6) AS dy_lag2,
               round({_nan('dy_lag3')}, 6) AS dy_lag3, round({_nan('pvp')}, 6) AS pvp,
               {_strip('fund_type')} AS fund_type, reference_date, exclude_period, {_strip('algorithm')} AS algorithm, horizon
        FROM forecast_requests"""),
    "validated": (["requests"], """
        SELECT r.*, coalesce(r.horizon, 12) AS horizon_used,
               CASE WHEN r.ticker IS NULL THEN 'missing_ticker'
                    WHEN r.segment IS NULL THEN 'missing_segment'
                    WHEN r.dy_lag1 IS NULL OR r.dy_lag2 IS NULL OR r.dy_lag3 IS NULL THEN 'missing_lag'
                    WHEN coalesce(r.horizon, 12) NOT BETWEEN 1 AND 12 THEN 'bad_horizon'
                    ELSE x.reason END AS reason
        FROM requests r LEFT JOIN (SELECT segment, min(reason) AS reason FROM segment_rules WHERE excluded GROUP BY segment) x
          ON r.segment = x.segment"""),
    "actual_rows": (["observations"], """
        SELECT item_id, ticker, month, year(month) AS year, round(dy, 6) AS dy, round(NULLIF(pvp, 0), 4) AS pvp
        FROM observations WHERE month IS NOT NULL AND dy IS NOT NULL"""),
    "archive": (["actual_rows"], """
        SELECT y.year, w.ticker, coalesce(m.months, MAP()) AS months
        FROM (SELECT DISTINCT ticker FROM watchlist_entries) w
        CROSS JOIN (VALUES (2024), (2025)) y(year)
        LEFT JOIN (
            SELECT year, ticker, map_from_entries(list({'k': m, 'v': v})) AS months FROM (
                SELECT year, ticker, strftime(month, '%Y-%m') AS m, arg_max({'dy': dy, 'pvp': pvp}, item_id) AS v
                FROM actual_rows WHERE year IN (2024, 2025) AND ticker IN (SELECT ticker FROM watchlist_entries)
                GROUP BY ALL)
            GROUP BY year, ticker) m ON m.year = y.year AND m.ticker = w.ticker"""),
    "quotes": ([], """
        SELECT payload_id, requested_symbol, fetched_at,
               coalesce(fiis[1].symbol, '') AS ticker, coalesce(fiis[1].name, '') AS name,
               coalesce(fiis[1].segment_label, '') AS segment, coalesce(fiis[1].type_label, '') AS fund_type,
               fiis[1].dividend_yield_12m AS dy_12m, fiis[1].dividend_yield_1m AS dy_1m, fiis[1].price_to_nav AS pvp,
               fiis[1].price AS price, fiis[1].equity AS equity, fiis[1].total_investors AS investors
        FROM quote_payloads WHERE len(fiis) > 0"""),
}

PANEL_COLS = "month, ticker, segment, fund_type, dy, pvp, rate"
LAG_COLS = "variant, segment, ticker, month, fund_type, dy, pvp, rate, dy_lag1, dy_lag2, dy_lag3, pvp_lag1, dy_target"

# query -> (steps, final select)
STEPS["figures"] = (["observations"], """
        SELECT ticker, month, arg_max(item_id, (fetched_at, item_id)) AS item_id, arg_max(struct_pack(v := dy), (fetched_at, item_id)).v AS dy,
               arg_max(struct_pack(v := pvp), (fetched_at, item_id)).v AS pvp, max(fetched_at) AS fetched_at,
               arg_min(dy, (fetched_at, item_id)) AS first_dy, count(*) AS versions
        FROM observations WHERE month IS NOT NULL AND dy IS NOT NULL GROUP BY ticker, month""")

FINAL: dict[str, tuple[list[str], str]] = {
    "refresh_fund_history": (["figures"], "SELECT * FROM figures"),
    "segment_yield_trend": (["figures", "snapshot", "rates"], """
        SELECT segment, month, funds, paying_funds, median_dy, rate, median_dy - rate AS spread FROM (
            SELECT s.segment, f.month, count(*) AS funds, count(*) FILTER (WHERE f.dy > 0) AS paying_funds, median(f.dy) AS median_dy
            FROM figures f JOIN snapshot s ON f.ticker = s.ticker WHERE s.segment IS NOT NULL GROUP BY s.segment, f.month)
        LEFT JOIN rates USING (month)"""),
    "quarantine_history": (["observations"], """
        SELECT * FROM (
            SELECT item_id, batch_id, ticker, month, dy, typical_dy,
                   CASE WHEN month IS NULL THEN 'no_month' WHEN dy IS NULL THEN 'no_yield' WHEN dy > 10 * typical_dy THEN 'implausible' END AS reason
            FROM observations LEFT JOIN (SELECT ticker, median(dy) AS typical_dy FROM observations WHERE dy > 0 GROUP BY ticker) USING (ticker))
        WHERE reason IS NOT NULL"""),
    "trace_fund_coverage": (["observations", "history_report", "panel", "curated", "scoped", "snapshot"], """
        SELECT ticker, CASE WHEN ticker IN (SELECT ticker FROM snapshot) THEN 'snapshot' WHEN ticker IN (SELECT ticker FROM scoped) THEN 'scoped'
                            WHEN ticker IN (SELECT ticker FROM curated) THEN 'curated' WHEN ticker IN (SELECT ticker FROM panel) THEN 'panel'
                            WHEN ticker IN (SELECT ticker FROM history_report) THEN 'usable' ELSE 'history' END AS stage,
               count(*) AS history_rows, coalesce((SELECT max(distinct_months) FROM history_report h WHERE h.ticker = o.ticker), 0) AS usable_months,
               ticker IN (SELECT ticker FROM denied_funds) AS denied
        FROM observations o GROUP BY ticker"""),
    "read_fund_registry": (["registry"], "SELECT * FROM registry"),
    "drop_invalid_funds": (["valid_registry"], "SELECT * FROM valid_registry"),
    "read_indicator_history": (["observations"], "SELECT * FROM observations"),
    "stream_history_ingest": (["observations"], "SELECT * FROM observations"),
    "read_rate_series": (["rates"], "SELECT * FROM rates"),
    "to_month": ([], f"""
        SELECT 'history' AS source, item_id AS id, reference_date AS text, {_month_any('reference_date')} AS month FROM indicator_history
        UNION ALL
        SELECT 'rate', reading_id, data, {_month_any('data')} FROM rate_readings"""),
    "yield_units": (["observations"], """
        SELECT item_id, round(dy, 6) AS dy_fraction, round(dy * 100, 4) AS pct_month, round(dy * 12 * 100, 2) AS pct_year
        FROM observations WHERE dy IS NOT NULL"""),
    "attach_registry": (["in_period", "valid_registry"], """
        SELECT o.item_id, o.ticker, o.month, o.dy, o.pvp, r.listing_id, r.segment, r.fund_type
        FROM in_period o LEFT JOIN valid_registry r ON o.ticker = r.ticker"""),
    "attach_rate": (["in_period", "rates"], """
        SELECT o.item_id, o.ticker, o.month, o.dy, o.pvp, r.rate FROM in_period o LEFT JOIN rates r ON o.month = r.month"""),
    "build_fund_panel": (["panel"], f"SELECT {PANEL_COLS} FROM panel"),
    "write_panel": (["panel"], f"SELECT {PANEL_COLS} FROM panel"),
    "read_panel_csv": (["panel"], f"""
        SELECT CASE WHEN dy > 0.5 THEN NULL ELSE month END AS month, NULLIF(ticker, '') AS ticker,
               NULLIF(segment, '') AS segment, NULLIF(fund_type, '') AS fund_type, dy, pvp, rate FROM panel"""),
    "filter_min_history": (["history_report"], "SELECT * FROM history_report"),
    "panel_summary": (["panel"], """
        SELECT count(*) AS rows, count(DISTINCT ticker) AS funds, count(DISTINCT segment) AS segments,
               min(month) AS first_month, max(month) AS last_month, avg(dy) AS mean_dy, avg(pvp) AS mean_pvp FROM panel"""),
    "funds_by_segment": (["panel"], """
        SELECT segment, count(DISTINCT ticker) AS funds FROM panel WHERE segment IS NOT NULL GROUP BY segment"""),
    "funds_by_type": (["panel"], """
        SELECT fund_type, count(DISTINCT ticker) AS funds FROM panel WHERE fund_type IS NOT NULL GROUP BY fund_type"""),
    "preview_panel": (["panel"], f"""
        SELECT {PANEL_COLS} FROM panel
        ORDER BY ticker ASC {NL}, month ASC {NL}, dy ASC {NL}, pvp ASC {NL}, segment ASC {NL}, fund_type ASC {NL} LIMIT 5"""),
    "curate_fund_panel": (["curated"], f"SELECT {PANEL_COLS} FROM curated"),
    "apply_overrides": (["panel"], """
        SELECT p.month, p.ticker,
               CASE WHEN o.ticker IS NOT NULL THEN o.segment ELSE p.segment END AS segment,
               CASE WHEN o.ticker IS NOT NULL THEN o.fund_type ELSE p.fund_type END AS fund_type, p.dy, p.pvp, p.rate
        FROM panel p LEFT JOIN label_overrides o ON p.ticker = o.ticker"""),
    "standardize_labels": (["panel"], """
        SELECT p.month, p.ticker, coalesce(s.canonical, p.segment) AS segment, coalesce(t.canonical, p.fund_type) AS fund_type,
               p.dy, p.pvp, p.rate
        FROM panel p
        LEFT JOIN (SELECT DISTINCT raw, canonical FROM label_synonyms WHERE field = 'segment') s ON p.segment = s.raw
        LEFT JOIN (SELECT DISTINCT raw, canonical FROM label_synonyms WHERE field = 'fund_type') t ON p.fund_type = t.raw"""),
    "cleaning_audit": (["panel", "undenied", "typed", "fund_lags"], """
        SELECT step, rb AS rows_before, ra AS rows_after, rb - ra AS rows_removed, fb AS funds_before, fa AS funds_after,
               fb - fa AS funds_removed FROM (
            SELECT 'denied' AS step, (SELECT count(*) FROM panel) AS rb, (SELECT count(*) FROM undenied) AS ra,
                   (SELECT count(DISTINCT ticker) FROM panel) AS fb, (SELECT count(DISTINCT ticker) FROM undenied) AS fa
            UNION ALL
            SELECT 'missing_type', (SELECT count(*) FROM undenied), (SELECT count(*) FROM typed),
                   (SELECT count(DISTINCT ticker) FROM undenied), (SELECT count(DISTINCT ticker) FROM typed)
            UNION ALL
            SELECT 'incomplete_samples', (SELECT count(*) FROM fund_lags),
                   (SELECT count(*) FROM fund_lags WHERE dy_lag1 IS NOT NULL AND dy_lag2 IS NOT NULL AND dy_lag3 IS NOT NULL AND dy_target IS NOT NULL),
                   (SELECT count(DISTINCT ticker) FROM fund_lags),
                   (SELECT count(DISTINCT ticker) FROM fund_lags WHERE dy_lag1 IS NOT NULL AND dy_lag2 IS NOT NULL AND dy_lag3 IS NOT NULL AND dy_target IS NOT NULL))"""),
    "override_audit": (["typed"], f"""
        SELECT f.ticker, f.segment AS old_segment, f.fund_type AS old_fund_type, o.segment AS new_segment, o.fund_type AS new_fund_type
        FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker
                  ORDER BY month ASC {NL}, dy ASC {NL}, pvp ASC {NL}, segment ASC {NL}, fund_type ASC {NL}) AS rn FROM typed)
              WHERE rn = 1) f
        JOIN label_overrides o ON f.ticker = o.ticker
        WHERE NOT (f.segment IS NOT DISTINCT FROM o.segment AND f.fund_type IS NOT DISTINCT FROM o.fund_type)"""),
    "unresolved_funds": (["curated"], "SELECT DISTINCT ticker FROM curated WHERE segment = 'Multicategoria'"),
    "funds_by_type_segment": (["curated"], """
        SELECT fund_type, segment, count(DISTINCT ticker) AS funds FROM curated
        WHERE fund_type IS NOT NULL AND segment IS NOT NULL GROUP BY fund_type, segment"""),
    "scope_training_panel": (["scoped"], f"SELECT {PANEL_COLS} FROM scoped"),
    "segment_profile": (["scoped"], """
        SELECT segment, count(DISTINCT ticker) AS funds,
               coalesce(list(DISTINCT fund_type ORDER BY fund_type) FILTER (WHERE fund_type IS NOT NULL), CAST([] AS VARCHAR[])) AS fund_types
        FROM scoped GROUP BY segment"""),
    "segment_lag_features": (["segment_lags"], f"SELECT {LAG_COLS} FROM segment_lags"),
    "training_samples": (["samples"], f"SELECT {LAG_COLS} FROM samples"),
    "filter_min_samples": (["segment_lags"], """
        SELECT segment, variant, samples, samples >= 20 AS kept FROM (
            SELECT segment, variant,
                   count(*) FILTER (WHERE dy_lag1 IS NOT NULL AND dy_lag2 IS NOT NULL AND dy_lag3 IS NOT NULL AND dy_target IS NOT NULL) AS samples
            FROM segment_lags GROUP BY segment, variant)"""),
    "fund_lag_features": (["fund_lags"], """
        SELECT ticker, month, segment, fund_type, dy, pvp, rate, dy_lag1, dy_lag2, dy_lag3, pvp_lag1, dy_target FROM fund_lags"""),
    "latest_snapshot": (["snapshot"], "SELECT * FROM snapshot"),
    "list_funds": (["snapshot"], f"""
        SELECT {_strip('ticker')} AS ticker, {_strip('segment')} AS segment, {_strip('fund_type')} AS fund_type,
               round(dy, 6) AS dy, round(dy_lag1, 6) AS dy_lag1, round(dy_lag2, 6) AS dy_lag2, round(dy_lag3, 6) AS dy_lag3,
               round(pvp_lag1, 6) AS pvp_lag1, CAST(NULL AS DOUBLE) AS rate
        FROM snapshot"""),
    "yield_stats": (["stats"], "SELECT * FROM stats"),
    "build_request_features": (["request_features"], """
        SELECT request_id, normalized,
               CASE WHEN normalized THEN (r1 - dy_mean) / dy_std ELSE r1 END AS dy_lag1,
               CASE WHEN normalized THEN (r2 - dy_mean) / dy_std ELSE r2 END AS dy_lag2,
               CASE WHEN normalized THEN (r3 - dy_mean) / dy_std ELSE r3 END AS dy_lag3,
               pvp_lag1, rate, fund_type
        FROM request_features"""),
    "route_model": (["one_step_routes"], """
        SELECT request_id, 'one_step' AS mode, model_key, route FROM one_step_routes
        UNION ALL
        SELECT request_id, 'series' AS mode, model_key, route FROM one_step_routes"""),
    "select_features": (["feature_spec"], "SELECT * FROM feature_spec"),
    "temporal_split": (["split"], """
        SELECT segment, variant, any_value(cut_day) AS cut_day, count(*) FILTER (WHERE split = 'train') AS train_rows,
               count(*) FILTER (WHERE split = 'test') AS test_rows
        FROM split GROUP BY segment, variant"""),
    "expanding_folds": (["split"], f"""
        WITH pos AS (
            SELECT segment, variant, ticker, month,
                   row_number() OVER (PARTITION BY segment, variant
                       ORDER BY ticker ASC {NL}, month ASC {NL}, dy ASC {NL}, pvp ASC {NL}, fund_type ASC {NL}) - 1 AS p,
                   count(*) OVER (PARTITION BY segment, variant) AS n
            FROM split WHERE split = 'train'),
        folds AS (
            SELECT DISTINCT segment, variant, n, n // 6 AS s, f.fold
            FROM pos, (SELECT unnest(range(0, 5)) AS fold) f WHERE n >= 50),
        bounds AS (SELECT *, n - (5 - fold) * s AS start_pos FROM folds)
        SELECT b.segment, b.variant, CAST(b.fold AS INTEGER) AS fold, b.start_pos AS train_rows, b.s AS test_rows,
               a.ticker AS first_test_ticker, a.month AS first_test_month, z.ticker AS last_test_ticker, z.month AS last_test_month
        FROM bounds b
        JOIN pos a ON a.segment = b.segment AND a.variant = b.variant AND a.p = b.start_pos
        JOIN pos z ON z.segment = b.segment AND z.variant = b.variant AND z.p = b.start_pos + b.s - 1"""),
    "model_key": (["samples"], """
        SELECT DISTINCT segment, variant,
               replace(replace(replace(lower(segment), ' ', '_'), '/', '_'), '.', '') || '_' || variant AS model_key
        FROM samples"""),
    "impute_median": (["train_long", "feature_spec"], """
        SELECT f.segment, f.variant, f.c AS "column", m.median
        FROM (SELECT segment, variant, unnest(num_cols) AS c FROM feature_spec) f
        LEFT JOIN (SELECT segment, variant, "column", median(value) AS median FROM train_long GROUP BY ALL) m
          ON m.segment = f.segment AND m.variant = f.variant AND m."column" = f.c"""),
    "one_hot_categories": (["split", "feature_spec"], """
        SELECT f.segment, f.variant, f.c AS "column",
               coalesce((SELECT list(DISTINCT s.fund_type ORDER BY s.fund_type) FROM split s
                         WHERE s.split = 'train' AND s.segment = f.segment AND s.variant = f.variant AND s.fund_type IS NOT NULL),
                        CAST([] AS VARCHAR[])) AS categories
        FROM (SELECT segment, variant, unnest(cat_cols) AS c FROM feature_spec) f"""),
    "sanitize_requests": (["requests"], "SELECT * FROM requests"),
    "validate_requests": (["validated"], """
        SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'refused' END AS status, reason,
               CAST(horizon_used AS INTEGER) AS horizon_used FROM validated"""),
    "forecast_calendar": (["validated"], """
        SELECT request_id, CAST(step AS INTEGER) AS step, CAST(DATE '2025-01-01' + to_months(CAST(step - 1 AS INTEGER)) AS DATE) AS month,
               strftime(DATE '2025-01-01' + to_months(CAST(step - 1 AS INTEGER)), '%Y-%m') AS label
        FROM (SELECT request_id, unnest(range(1, horizon_used + 1)) AS step FROM validated WHERE reason IS NULL)"""),
    "flag_untrained_requests": (["requests", "snapshot"], """
        SELECT request_id, ticker, ticker IS NULL OR ticker NOT IN (SELECT ticker FROM snapshot) AS untrained FROM requests"""),
}


def _chain(steps: list[str], known: dict[str, tuple[list[str], str]]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in known[name][0]:
            visit(dep)
        order.append(name)

    for s in steps:
        visit(s)
    return order


def compose(steps: list[str], final: str, extra: dict[str, tuple[list[str], str]] | None = None) -> str:
    """The SQL of ``final`` preceded by the chain of named steps it needs (``extra`` adds
    steps of its own)."""
    known = {**STEPS, **(extra or {})}
    chain = _chain(steps, known)
    body = final.strip()
    if not chain:
        return body
    ctes = ",\n".join(f"{n} AS ({known[n][1]}\n)" for n in chain)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_query(name: str) -> str:
    steps, final = FINAL[name]
    return compose(steps, final)


def oracle_queries() -> dict[str, str]:
    return {name: oracle_query(name) for name in FINAL}
