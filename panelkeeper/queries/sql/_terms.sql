-- Definitions shared by all statements. Now is 2026-01-30 18:00:00.
WITH RECURSIVE stamps AS (
    SELECT stamp,
           CASE WHEN regexp_matches(stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND stamp NOT LIKE '0000%'
                THEN try_cast(substr(stamp, 1, 10) AS DATE) END AS date
    FROM (
        SELECT bob AS stamp FROM bar_feed
        UNION SELECT trade_date FROM roster_feed
        UNION SELECT trade_date FROM metric_feed
        UNION SELECT trade_date FROM status_feed
        UNION SELECT created_at FROM dividend_feed
        UNION SELECT listed_date FROM instruments
        UNION SELECT delisted_date FROM instruments
    )
),
symbols AS (
    SELECT symbol,
           regexp_full_match(symbol, '(SHSE\.(60|68)|SZSE\.(00|30))[0-9]{4}') AS is_a_share,
           CASE substr(split_part(symbol, '.', 2), 1, 2)
               WHEN '60' THEN 'main' WHEN '00' THEN 'main' WHEN '68' THEN 'star'
               WHEN '30' THEN 'chinext' ELSE 'other' END AS board
    FROM (
        SELECT symbol FROM instruments
        UNION SELECT symbol FROM panel_store
        UNION SELECT symbol FROM roster_feed
        UNION SELECT symbol FROM bar_feed
    )
),
families AS (SELECT unnest(['bar', 'mv_basic', 'valuation']) AS dataset),

-- The universe.
securities AS (
    SELECT symbol, sec_name, listed.date AS listed_date, delisted.date AS delisted_date,
           is_a_share, board
    FROM instruments
    JOIN symbols USING (symbol)
    LEFT JOIN stamps listed ON listed.stamp = instruments.listed_date
    LEFT JOIN stamps delisted ON delisted.stamp = instruments.delisted_date
),
history_days AS (SELECT date FROM trading_days WHERE date BETWEEN '2016-01-01' AND '2026-01-30'),
expected AS (
    SELECT date, symbol, board, date IN (listed_date, delisted_date) AS is_boundary
    FROM history_days JOIN securities ON date BETWEEN listed_date AND delisted_date
    WHERE is_a_share
),

-- Usable deliveries and stored rows, with NaN read as null. It is compared as text because
-- Parquet statistics leave it out, which makes DuckDB assume that no number equals it.
roster AS (
    SELECT seq, date, symbol, received_at, is_suspended, is_st,
           nullif(COLUMNS('^(pre_close|.*_limit|adj_factor|turn_rate)$')::TEXT, 'nan')::DOUBLE
    FROM roster_feed JOIN stamps ON stamp = trade_date
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
bars AS (
    SELECT seq, date, symbol, received_at,
           nullif(COLUMNS('^(open|high|low|close|volume|amount|pre_close)$')::TEXT, 'nan')::DOUBLE
    FROM bar_feed JOIN stamps ON stamp = bob
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
metrics AS (
    SELECT seq, date, symbol, received_at, endpoint,
           nullif(COLUMNS('_mv$|^turnrate$|_shr$|_ttm|_mrq$')::TEXT, 'nan')::DOUBLE
    FROM metric_feed JOIN stamps ON stamp = trade_date
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
statuses AS (
    SELECT seq, date, symbol, received_at, is_suspended AS flag
    FROM status_feed JOIN stamps ON stamp = trade_date
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
dividends AS (
    SELECT seq, date, symbol, nullif(COLUMNS('_div')::TEXT, 'nan')::DOUBLE, notice, received_at
    FROM dividend_feed JOIN stamps ON stamp = created_at
    WHERE date IS NOT NULL AND symbol IS NOT NULL
),
store AS (
    SELECT dataset, date, symbol, is_suspended, is_st,
           nullif(COLUMNS(* EXCLUDE (dataset, date, symbol, is_suspended, is_st))::TEXT,
                  'nan')::DOUBLE
    FROM panel_store
),

-- The first and the last delivery of each key.
last_roster AS (SELECT DISTINCT ON (date, symbol) * FROM roster ORDER BY seq DESC),
last_status AS (SELECT DISTINCT ON (date, symbol) * FROM statuses ORDER BY seq DESC),
first_bars AS (SELECT DISTINCT ON (date, symbol) * FROM bars ORDER BY seq),
last_bars AS (SELECT DISTINCT ON (date, symbol) * FROM bars ORDER BY seq DESC),
first_metrics AS (SELECT DISTINCT ON (endpoint, date, symbol) * FROM metrics ORDER BY seq),
last_metrics AS (SELECT DISTINCT ON (endpoint, date, symbol) * FROM metrics ORDER BY seq DESC),

-- The ledgers.
live AS (
    SELECT * FROM no_data
    WHERE last_seen IS NULL
       OR last_seen >= TIMESTAMP '2026-01-30 18:00:00'
                       - to_days(if(reason IN ('anomaly', 'unknown'), 30, 365))
),
audited_days AS (
    SELECT *, greatest(50, valid_count // 100) AS threshold, anomaly_count > threshold AS flagged
    FROM (
        SELECT date, (SELECT count(*) FROM expected e WHERE e.date = d.date) AS valid_count,
               count(*) AS anomaly_count
        FROM history_days d JOIN no_data USING (date)
        WHERE reason IN ('anomaly', 'unknown')
        GROUP BY date
    )
),
saved_attempts AS (
    SELECT date, symbol, sum(attempts)::BIGINT AS attempts
    FROM retry_log WHERE run_no = 0 GROUP BY ALL
),
tallied_attempts AS (
    SELECT date, symbol, sum(attempts)::BIGINT AS attempts, last(status ORDER BY seq) AS status,
           coalesce(last(reason ORDER BY seq), 'unknown') AS reason,
           last(last_seen ORDER BY seq) FILTER (last_seen IS NOT NULL) AS last_seen
    FROM retry_log GROUP BY date, symbol
),

-- Gaps and drift.
covered_keys AS (SELECT DISTINCT * FROM coverage),
cell_states AS (
    SELECT e.*,
           CASE WHEN c.symbol IS NOT NULL THEN 'covered'
                WHEN l.symbol IS NOT NULL THEN 'explained' ELSE 'missing' END AS state
    FROM (SELECT *, unnest(['bar', 'mv_basic', 'valuation', 'stock']) AS dataset FROM expected) e
    LEFT JOIN covered_keys c USING (dataset, date, symbol)
    LEFT JOIN live l USING (date, symbol)
),
missing_stock AS (
    SELECT date, symbol, is_boundary FROM cell_states WHERE dataset = 'stock' AND state = 'missing'
),
needed AS (
    SELECT date, dataset, count(*) AS missing_cells
    FROM cell_states WHERE dataset <> 'stock' AND state = 'missing' GROUP BY ALL
),
drift AS (
    SELECT dataset, date, symbol, 'added' AS kind
    FROM panel_store ANTI JOIN coverage USING (dataset, date, symbol)
    UNION ALL
    SELECT dataset, date, symbol,
           if(EXISTS (FROM panel_store s
                      WHERE s.dataset = c.dataset AND year(s.date) = year(c.date)),
              'removed', 'stale')
    FROM covered_keys c ANTI JOIN panel_store USING (dataset, date, symbol)
),

-- What a panel sync fetches and books.
market_values AS (
    SELECT date, symbol, tot_mv, a_mv
    FROM first_metrics SEMI JOIN last_roster USING (date, symbol) WHERE endpoint = 'mktvalue'
),
counted_basics AS (
    SELECT date, symbol, turnrate, ttl_shr, circ_shr FROM first_metrics b
    WHERE endpoint = 'basic'
      AND (EXISTS (FROM market_values m WHERE m.date = b.date AND m.symbol = b.symbol)
           OR date NOT IN (SELECT date FROM market_values))
),
aligned AS (
    SELECT date, symbol, b.open, b.high, b.low, b.close, b.volume, b.amount,
           r.upper_limit, r.lower_limit, r.adj_factor, r.turn_rate, r.is_suspended, r.is_st,
           m.tot_mv, m.a_mv, s.turnrate, s.ttl_shr, s.circ_shr,
           v.pe_ttm, v.pe_ttm_cut, v.pb_mrq, v.ps_ttm, v.pcf_ttm_oper, v.dy_ttm,
           b.symbol IS NOT NULL AS has_bar,
           coalesce(m.symbol, s.symbol) IS NOT NULL AS has_mv_basic,
           v.symbol IS NOT NULL AS has_valuation
    FROM last_roster r
    LEFT JOIN first_bars b USING (date, symbol)
    LEFT JOIN market_values m USING (date, symbol)
    LEFT JOIN counted_basics s USING (date, symbol)
    LEFT JOIN (FROM first_metrics WHERE endpoint = 'valuation') v USING (date, symbol)
),
boundaries AS (
    SELECT date, symbol FROM (
        SELECT date, symbol FROM expected ANTI JOIN last_roster USING (date, symbol)
        WHERE date IN (SELECT date FROM needed) AND date IN (SELECT date FROM last_roster)
        UNION ALL
        SELECT date, symbol FROM aligned JOIN needed USING (date)
        WHERE NOT CASE dataset WHEN 'bar' THEN has_bar WHEN 'mv_basic' THEN has_mv_basic
                               ELSE has_valuation END
    ) ANTI JOIN live USING (date, symbol)
),

-- The old per-symbol cache.
cache_rows AS (FROM legacy_bars WHERE file_name LIKE '%.parquet' AND file_name NOT LIKE '%/%'),
cache_bars AS (
    SELECT date::DATE AS date, symbol,
           nullif(COLUMNS('^(open|high|low|close|volume|amount|pre_close)$')::TEXT, 'nan')::DOUBLE
    FROM cache_rows
    QUALIFY row_number() OVER (PARTITION BY cache_rows.date::DATE, symbol
                               ORDER BY file_name DESC, row_no DESC) = 1
),

-- Unambiguous handovers between symbols, walked back from the end of each chain.
spans AS (
    SELECT symbol, min(date) AS first_day, max(date) AS last_day,
           first(pre_close ORDER BY date) AS opening, last(close ORDER BY date) AS closing
    FROM first_bars SEMI JOIN trading_days USING (date) JOIN symbols USING (symbol)
    WHERE is_a_share GROUP BY symbol
),
following AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_day FROM trading_days),
links AS (
    SELECT a.symbol AS earlier, b.symbol AS later
    FROM spans a JOIN following ON date = a.last_day
    JOIN spans b ON b.first_day = next_day AND b.opening = a.closing
    QUALIFY count(*) OVER (PARTITION BY a.symbol) = 1 AND count(*) OVER (PARTITION BY b.symbol) = 1
),
chains AS (
    SELECT later AS symbol, later AS current_symbol, 0 AS hops
    FROM links WHERE later NOT IN (SELECT earlier FROM links)
    UNION ALL
    SELECT earlier, current_symbol, hops + 1 FROM chains JOIN links ON later = symbol
)
