"""Reference SQL for the batch jobs, written for DuckDB.

Each constant states what one job returns, over views named like the input
tables (``level_log``, ``markets``, ``view_requests``, ``feed_frames``). The
tests run them in DuckDB on small tables and compare with the Spark jobs.
They favour the plainest statement over speed: binned depth uses the
self-join that the Spark job replaces with a window, depth per offset tests
every offset one by one, and request ladders are ranked per request.

Sizes are summed as ``decimal(38,8)`` in both engines so that sums do not
depend on the order rows are added in; rounding uses ``round_even`` (ties to
even) to match Spark's ``bround``.
"""

# The book: each key's last record by seq, decoded, failures classified.
_BOOK_CTES = r"""
latest AS (
    SELECT key, value, seq FROM level_log
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
texts AS (
    SELECT key, value, seq, try(decode(value)) AS txt FROM latest WHERE value IS NOT NULL
),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) THEN (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END) END AS js
    FROM texts
),
fields AS (
    SELECT key, value, seq, txt, js,
        js->>'$.message_type' AS message_type,
        js->>'$.message_key' AS message_key,
        js->>'$.product_id' AS product_id,
        js->>'$.side' AS side,
        js->>'$.price' AS price_text,
        js->>'$.size' AS size_text,
        js->>'$.message_created_at_utc' AS time_text
    FROM objects
),
decoded AS (
    SELECT *,
        try_cast(price_text AS DOUBLE) AS price,
        try_cast(size_text AS DOUBLE) AS size,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS message_created_at_utc
    FROM fields
),
classified AS (
    SELECT *,
        CASE WHEN txt IS NULL THEN 'invalid_utf8'
             WHEN js IS NULL THEN 'invalid_json'
             WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
             WHEN size_text IS NOT NULL AND size IS NULL THEN 'bad_size'
             WHEN time_text IS NOT NULL AND message_created_at_utc IS NULL THEN 'bad_time'
        END AS reason
    FROM decoded
),
levels AS (
    SELECT message_type, message_key, product_id, side, price, size,
           price * size AS notional_size, message_created_at_utc
    FROM classified WHERE reason IS NULL
),
book AS (
    SELECT * FROM levels WHERE size <> 0
)"""

_QUOTE_CTES = _BOOK_CTES + r""",
ranked_sides AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, side
        ORDER BY CASE WHEN side = 'buy' THEN -price ELSE price END ASC NULLS LAST,
                 message_key ASC NULLS LAST, size, message_created_at_utc, message_type
    ) AS rn
    FROM book WHERE side IN ('buy', 'sell')
),
best AS (
    SELECT product_id, side, price, size, notional_size, message_created_at_utc FROM ranked_sides WHERE rn = 1
),
quotes AS (
    SELECT product_id,
        max(CASE WHEN side = 'buy' THEN price END) AS nbb_price,
        max(CASE WHEN side = 'buy' THEN size END) AS nbb_size,
        max(CASE WHEN side = 'buy' THEN notional_size END) AS nbb_notional_size,
        max(CASE WHEN side = 'buy' THEN message_created_at_utc END) AS nbb_last_updated_at_utc,
        max(CASE WHEN side = 'sell' THEN price END) AS nbo_price,
        max(CASE WHEN side = 'sell' THEN size END) AS nbo_size,
        max(CASE WHEN side = 'sell' THEN notional_size END) AS nbo_notional_size,
        max(CASE WHEN side = 'sell' THEN message_created_at_utc END) AS nbo_last_updated_at_utc
    FROM best GROUP BY product_id
),
quote AS (
    SELECT *, (nbb_price + nbo_price) / 2 AS nbbo_midpoint, nbo_price - nbb_price AS nbbo_spread FROM quotes
)"""

# Each level's share of an order of each amount, summed.
ORDER_COSTS_SQL = (
    "WITH " + _BOOK_CTES + r""",
usable AS (
    SELECT product_id, side, price, size, price * size AS worth, CASE side WHEN 'buy' THEN -price ELSE price END AS rank
    FROM book WHERE product_id IS NOT NULL AND side IN ('buy', 'sell') AND price > 0 AND size > 0
),
queued AS (
    SELECT *, abs(min(rank) OVER (PARTITION BY product_id, side)) AS best,
        coalesce(sum(worth) OVER (PARTITION BY product_id, side ORDER BY rank, size
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM usable
),
filled AS (
    SELECT product_id, side, amount, sum(least(worth, amount - before)) AS worth, sum(least(worth, amount - before) / price) AS size,
        sum(least(worth, amount - before) / price * abs(price - best)) AS beyond, best, abs(max(rank)) AS worst
    FROM queued, (VALUES (100), (1000), (10000)) a(amount) WHERE before < amount GROUP BY ALL
)
SELECT product_id, CASE side WHEN 'buy' THEN 'sell' ELSE 'buy' END AS order_side, amount::BIGINT AS order_amount,
    worth AS filled_amount, size AS filled_size, worth / size AS average_price, worst AS worst_price,
    10000 * (beyond / size) / best AS slippage_bps
FROM filled"""
)

# Band rows at 10 bps: best levels excluded, ask limit from the best bid.
_BAND10_CTES = _QUOTE_CTES + r""",
band AS (
    SELECT b.product_id, b.side, b.price, b.size, b.message_key
    FROM book b JOIN quote q ON b.product_id = q.product_id
    WHERE q.nbb_price IS NOT NULL AND (
        (b.side = 'buy' AND b.price >= q.nbb_price * ((10000 - 10)::DOUBLE / 10000) AND b.price < q.nbb_price)
        OR (b.side = 'sell' AND b.price > q.nbo_price AND b.price <= q.nbb_price * ((10000 + 10)::DOUBLE / 10000)))
),
curve AS (
    SELECT product_id, side, price, size,
        (sum(size::DECIMAL(38,8)) OVER w)::DOUBLE AS cumulative_size,
        CAST(row_number() OVER w AS INTEGER) AS level_rank
    FROM band
    WINDOW w AS (PARTITION BY product_id, side
                 ORDER BY CASE WHEN side = 'buy' THEN -price ELSE price END, message_key
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

LATEST_BY_KEY_SQL = "WITH " + _BOOK_CTES + "\nSELECT key, value, seq FROM latest WHERE value IS NOT NULL"

DECODE_LEVELS_SQL = "WITH " + _BOOK_CTES + "\nSELECT * FROM levels"

REJECT_BAD_MESSAGES_SQL = "WITH " + _BOOK_CTES + "\nSELECT seq, key, value, reason FROM classified WHERE reason IS NOT NULL"

ORDER_BOOK_SQL = "WITH " + _BOOK_CTES + "\nSELECT * FROM book"

BEST_LEVELS_SQL = "WITH " + _QUOTE_CTES + "\nSELECT * FROM best"

QUOTES_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """
SELECT product_id, nbb_price, nbb_size, nbb_notional_size, nbb_last_updated_at_utc,
       nbo_price, nbo_size, nbo_notional_size, nbo_last_updated_at_utc, nbbo_midpoint, nbbo_spread
FROM quote"""
)

QUOTE_LOOKUP_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """
SELECT r.request_id, r.product_id, q.nbb_price, q.nbb_size, q.nbo_price, q.nbo_size, q.nbbo_midpoint, q.nbbo_spread
FROM view_requests r LEFT JOIN quote q ON r.product_id = q.product_id"""
)

CHECK_ACCEPTED_VALUES_SQL = (
    "WITH "
    + _BOOK_CTES
    + """
SELECT message_type AS value, count(*) AS n_records FROM book
WHERE message_type IS NOT NULL AND message_type NOT IN ('snapshot', 'l2update')
GROUP BY message_type"""
)

CHECK_UNIQUE_SQL = (
    "WITH "
    + _BOOK_CTES
    + """
SELECT message_key AS value, count(*) AS n_records FROM book
WHERE message_key IS NOT NULL GROUP BY message_key HAVING count(*) > 1"""
)

STORE_FAILURES_SQL = (
    "WITH "
    + _BOOK_CTES
    + """
SELECT 'accepted_values_message_type' AS check_name, message_type AS value, count(*) AS n_records FROM book
WHERE message_type IS NOT NULL AND message_type NOT IN ('snapshot', 'l2update')
GROUP BY message_type
UNION ALL
SELECT 'unique_message_key', message_key, count(*) FROM book
WHERE message_key IS NOT NULL GROUP BY message_key HAVING count(*) > 1"""
)

DEPTH_BAND_SQL = "WITH " + _BAND10_CTES + "\nSELECT product_id, side, price, size FROM band"

DEPTH_CURVE_SQL = "WITH " + _BAND10_CTES + "\nSELECT * FROM curve"

PRICE_BINS_SQL = (
    "WITH "
    + _BOOK_CTES
    + """
SELECT product_id, side, round_even(price, 0) AS rounded_price, sum(size::DECIMAL(38,8))::DOUBLE AS size
FROM book
WHERE product_id IS NOT NULL AND price IS NOT NULL AND side IN ('buy', 'sell')
GROUP BY ALL"""
)

# The bins paired with every bin at or beyond them, as a self-join.
BINNED_DEPTH_SQL = (
    "WITH "
    + _BOOK_CTES
    + """,
bins AS (
    SELECT product_id, side, round_even(price, 0) AS rounded_price, sum(size::DECIMAL(38,8)) AS size
    FROM book
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND side IN ('buy', 'sell')
    GROUP BY ALL
)
SELECT a.product_id, a.side, a.rounded_price, sum(b.size)::DOUBLE AS cumulative_size
FROM bins a JOIN bins b ON a.product_id = b.product_id AND a.side = b.side
    AND ((a.side = 'buy' AND b.rounded_price >= a.rounded_price)
      OR (a.side = 'sell' AND b.rounded_price <= a.rounded_price))
GROUP BY a.product_id, a.side, a.rounded_price"""
)

# Every slider offset tested on its own.
DEPTH_BY_OFFSET_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """,
offsets AS (SELECT CAST(generate_series AS INTEGER) AS bps_offset FROM generate_series(10, 1000, 10)),
cells AS (
    SELECT q.product_id, s.side, o.bps_offset, q.nbb_price, q.nbo_price
    FROM quote q, (VALUES ('buy'), ('sell')) s(side), offsets o
    WHERE q.nbb_price IS NOT NULL
)
SELECT c.product_id, c.side, c.bps_offset,
    count(b.price) AS levels,
    coalesce(sum(b.size::DECIMAL(38,8)), 0)::DOUBLE AS total_size
FROM cells c LEFT JOIN book b ON b.product_id = c.product_id AND b.side = c.side AND (
    (c.side = 'buy' AND b.price >= c.nbb_price * ((10000 - c.bps_offset)::DOUBLE / 10000) AND b.price < c.nbb_price)
    OR (c.side = 'sell' AND b.price > c.nbo_price AND b.price <= c.nbb_price * ((10000 + c.bps_offset)::DOUBLE / 10000)))
GROUP BY c.product_id, c.side, c.bps_offset"""
)

MARKET_VIEW_SQL = (
    "WITH "
    + _BAND10_CTES
    + r""",
shown AS (
    SELECT *, size / max(size) OVER (PARTITION BY product_id, side) AS size_share FROM curve WHERE level_rank <= 10
)
SELECT s.product_id, s.side, s.level_rank, s.price, s.size, s.cumulative_size, s.size_share,
    '$' || format('{:,.{}f}', s.price, coalesce(m.display_digits, 2)) AS price_text,
    regexp_replace(regexp_replace(format('{:,.10f}', s.size), '0+$', ''), '\.$', '.0') AS size_text,
    q.nbb_price, q.nbo_price, q.nbbo_midpoint, q.nbbo_spread
FROM shown s JOIN quote q ON s.product_id = q.product_id
LEFT JOIN markets m ON s.product_id = m.product_id"""
)

# Each valid request's band at its own offset, ranked per request.
REQUEST_VIEWS_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """,
valid AS (
    SELECT r.* FROM view_requests r
    WHERE r.product_id IN (SELECT product_id FROM markets)
      AND r.bps_offset BETWEEN 10 AND 1000 AND r.bps_offset % 10 = 0
      AND r.ladder_rows > 0
),
request_band AS (
    SELECT v.request_id, v.ladder_rows, b.side, b.price, b.size, b.message_key
    FROM valid v JOIN quote q ON q.product_id = v.product_id
    JOIN book b ON b.product_id = v.product_id
    WHERE q.nbb_price IS NOT NULL AND (
        (b.side = 'buy' AND b.price >= q.nbb_price * ((10000 - v.bps_offset)::DOUBLE / 10000) AND b.price < q.nbb_price)
        OR (b.side = 'sell' AND b.price > q.nbo_price AND b.price <= q.nbb_price * ((10000 + v.bps_offset)::DOUBLE / 10000)))
),
ranked AS (
    SELECT request_id, ladder_rows, side, price, size,
        CAST(row_number() OVER w AS INTEGER) AS level_rank,
        (sum(size::DECIMAL(38,8)) OVER w)::DOUBLE AS cumulative_size
    FROM request_band
    WINDOW w AS (PARTITION BY request_id, side
                 ORDER BY CASE WHEN side = 'buy' THEN -price ELSE price END, message_key
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT request_id, side, level_rank, price, size, cumulative_size FROM ranked WHERE level_rank <= ladder_rows"""
)

BUILD_MODELS_SQL = QUOTES_SQL

# Frames: copies dropped, parsed once, kept frames classified.
_FRAME_CTES = r"""
frames AS (
    SELECT frame_seq, any_value(received_at) AS received_at, any_value(raw) AS raw FROM feed_frames GROUP BY frame_seq
),
objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN (CASE WHEN json_type(raw) = 'OBJECT' THEN raw END) END AS js FROM frames
),
parsed AS (
    SELECT frame_seq, received_at, js IS NOT NULL AS valid_json,
        js->>'$.type' AS type, js->>'$.product_id' AS product_id, js->>'$.time' AS time,
        from_json(js->'$.bids', '[["VARCHAR"]]') AS bids,
        from_json(js->'$.asks', '[["VARCHAR"]]') AS asks,
        from_json(js->'$.changes', '[["VARCHAR"]]') AS changes
    FROM objects
),
kept AS (
    SELECT * FROM parsed
    WHERE valid_json AND type IN ('snapshot', 'l2update') AND product_id IN (SELECT product_id FROM markets)
),
classified AS (
    SELECT *, CASE
        WHEN time IS NULL THEN 'missing_time'
        WHEN NOT regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z')
             OR try_strptime(substr(time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
        WHEN type = 'snapshot' AND (
             len(list_filter(coalesce(asks, []::VARCHAR[][]), lambda e: coalesce(len(e), -1) < 2)) > 0
             OR len(list_filter(coalesce(bids, []::VARCHAR[][]), lambda e: coalesce(len(e), -1) < 2)) > 0) THEN 'short_entry'
        WHEN type = 'l2update'
             AND len(list_filter(coalesce(changes, []::VARCHAR[][]), lambda e: coalesce(len(e), -1) < 3)) > 0 THEN 'short_entry'
    END AS reason
    FROM kept
),
entry_lists AS (
    SELECT frame_seq, type, product_id, time,
        CASE WHEN type = 'snapshot' THEN list_concat(
                list_transform(coalesce(asks, []::VARCHAR[][]), lambda e: {'side': 'sell', 'price': e[1], 'size': e[2]}),
                list_transform(coalesce(bids, []::VARCHAR[][]), lambda e: {'side': 'buy', 'price': e[1], 'size': e[2]}))
             ELSE list_transform(coalesce(changes, []::VARCHAR[][]), lambda e: {'side': e[1], 'price': e[2], 'size': e[3]})
        END AS entries
    FROM classified WHERE reason IS NULL
),
unnested AS (
    SELECT frame_seq, type, product_id, time, unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos
    FROM entry_lists
),
messages AS (
    SELECT frame_seq, CAST(pos - 1 AS INTEGER) AS position, type AS message_type,
        product_id || '-' || entry.side || '-' || entry.price AS message_key,
        product_id, entry.side AS side, entry.price AS price, entry.size AS size,
        substr(time, 1, 10) || ' ' || substr(time, 12, 8) AS message_created_at_utc
    FROM unnested
)"""

PARSE_FRAMES_SQL = "WITH " + _FRAME_CTES + "\nSELECT * FROM parsed"

ROUTE_FRAMES_SQL = (
    "WITH "
    + _FRAME_CTES
    + """
SELECT frame_seq, type, CASE
    WHEN NOT valid_json OR type IS NULL THEN 'unreadable'
    WHEN type = 'snapshot' THEN 'snapshot'
    WHEN type = 'l2update' THEN 'update'
    WHEN type = 'subscriptions' THEN 'ack'
    ELSE 'other' END AS route
FROM parsed"""
)

SELECT_PRODUCTS_SQL = "WITH " + _FRAME_CTES + "\nSELECT frame_seq, type, product_id FROM kept"

EXPLODE_SNAPSHOT_SQL = "WITH " + _FRAME_CTES + "\nSELECT * FROM messages WHERE message_type = 'snapshot'"

EXPLODE_UPDATE_SQL = "WITH " + _FRAME_CTES + "\nSELECT * FROM messages WHERE message_type = 'l2update'"

REJECT_BAD_FRAMES_SQL = (
    "WITH "
    + _FRAME_CTES
    + """
SELECT p.frame_seq, 'invalid_json' AS reason, f.raw FROM parsed p JOIN frames f USING (frame_seq) WHERE NOT p.valid_json
UNION ALL
SELECT c.frame_seq, c.reason, f.raw FROM classified c JOIN frames f USING (frame_seq) WHERE c.reason IS NOT NULL"""
)

NORMALIZE_FRAMES_SQL = (
    "WITH "
    + _FRAME_CTES
    + """
SELECT frame_seq * 16777216 + position AS seq, encode(message_key) AS key,
    message_type, message_key, product_id, side, price, size, message_created_at_utc
FROM messages"""
)

LOG_SCAN_SQL = "SELECT DISTINCT seq, key, value, partition, ingested_at FROM level_log"

LOG_SINK_SQL = "SELECT DISTINCT seq, key, value FROM level_log"

# Every snapshot against the last earlier message of each of its market's levels.
SNAPSHOT_AUDIT_SQL = (
    "WITH "
    + _FRAME_CTES
    + """,
last_words AS (
    SELECT product_id, frame_seq, message_key,
        CASE WHEN try_cast(price AS DOUBLE) IS NOT NULL AND try_cast(size AS DOUBLE) <> 0 THEN try_cast(size AS DOUBLE) END AS size
    FROM messages QUALIFY row_number() OVER (PARTITION BY frame_seq, message_key ORDER BY position DESC) = 1
),
snapshots AS (SELECT frame_seq, product_id FROM classified WHERE reason IS NULL AND type = 'snapshot'),
books AS (
    SELECT s.frame_seq, w.message_key, w.size
    FROM snapshots s JOIN last_words w ON w.product_id = s.product_id AND w.frame_seq < s.frame_seq
    QUALIFY row_number() OVER (PARTITION BY s.frame_seq, w.message_key ORDER BY w.frame_seq DESC) = 1
),
sides AS (
    SELECT frame_seq, message_key, b.size AS book_size, w.size AS snapshot_size
    FROM (SELECT * FROM books WHERE size IS NOT NULL) b
    FULL JOIN (SELECT * FROM last_words SEMI JOIN snapshots USING (frame_seq) WHERE size IS NOT NULL) w USING (frame_seq, message_key)
)
SELECT s.frame_seq, s.product_id,
    count(*) FILTER (book_size = snapshot_size) AS same_levels,
    count(*) FILTER (book_size <> snapshot_size) AS resized_levels,
    count(*) FILTER (book_size IS NOT NULL AND snapshot_size IS NULL) AS only_in_book,
    count(*) FILTER (book_size IS NULL AND snapshot_size IS NOT NULL) AS only_in_snapshot
FROM snapshots s LEFT JOIN sides USING (frame_seq) GROUP BY ALL"""
)

# Each key's last record, except deletes older than an hour before the newest record.
COMPACT_LOG_SQL = r"""
WITH latest AS (
    SELECT seq, key, value, ingested_at FROM level_log
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
),
texts AS (SELECT *, try(decode(value)) AS txt FROM latest),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) THEN (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END) END AS js FROM texts
),
newest AS (SELECT max(ingested_at) AS t FROM level_log)
SELECT seq, key, value, ingested_at FROM objects, newest
WHERE NOT coalesce(
    (value IS NULL OR coalesce(try_cast(js->>'$.size' AS DOUBLE) = 0, false)) AND ingested_at < newest.t - INTERVAL 1 HOUR,
    false)"""

# The final upsert state of the log stream: every key, deletes included.
STREAM_UPSERT_SQL = """
SELECT key, seq, value FROM level_log
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"""

# Top-of-book history by brute force: the best levels alive at every
# position where a level version of the market starts or ends.
_HISTORY_CTES = r"""
records AS (SELECT DISTINCT seq, key, value FROM level_log),
texts AS (SELECT key, seq, value, try(decode(value)) AS txt FROM records),
objects AS (
    SELECT *, CASE WHEN json_valid(txt) THEN (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END) END AS js FROM texts
),
fields AS (
    SELECT key, seq, value, txt, js,
        js->>'$.message_key' AS message_key, js->>'$.product_id' AS product_id, js->>'$.side' AS side,
        js->>'$.price' AS price_text, js->>'$.size' AS size_text, js->>'$.message_created_at_utc' AS time_text
    FROM objects
),
decoded AS (
    SELECT *, try_cast(price_text AS DOUBLE) AS price, try_cast(size_text AS DOUBLE) AS size,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS created
    FROM fields
),
classified AS (
    SELECT *, value IS NOT NULL AND txt IS NOT NULL AND js IS NOT NULL
        AND NOT (price_text IS NOT NULL AND price IS NULL)
        AND NOT (size_text IS NOT NULL AND size IS NULL)
        AND NOT (time_text IS NOT NULL AND created IS NULL)
        AND size <> 0 AS live
    FROM decoded
),
versions AS (
    SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS end_seq FROM classified
),
alive AS (SELECT * FROM versions WHERE live AND side IN ('buy', 'sell')),
events AS (
    SELECT product_id, seq FROM alive
    UNION
    SELECT product_id, end_seq FROM alive WHERE end_seq IS NOT NULL
),
candidates AS (
    SELECT e.product_id, e.seq, v.side, v.price, v.size,
        row_number() OVER (
            PARTITION BY e.product_id, e.seq, v.side
            ORDER BY CASE WHEN v.side = 'buy' THEN -v.price ELSE v.price END ASC NULLS LAST,
                     v.message_key ASC NULLS LAST, v.size
        ) AS rn
    FROM events e JOIN alive v ON v.product_id IS NOT DISTINCT FROM e.product_id
        AND v.seq <= e.seq AND (v.end_seq IS NULL OR v.end_seq > e.seq)
),
best AS (
    SELECT product_id, seq,
        max(CASE WHEN side = 'buy' THEN price END) AS nbb_price,
        max(CASE WHEN side = 'buy' THEN size END) AS nbb_size,
        max(CASE WHEN side = 'sell' THEN price END) AS nbo_price,
        max(CASE WHEN side = 'sell' THEN size END) AS nbo_size
    FROM candidates WHERE rn = 1 GROUP BY product_id, seq
),
timeline AS (
    SELECT e.product_id, e.seq, b.nbb_price, b.nbb_size, b.nbo_price, b.nbo_size
    FROM events e LEFT JOIN best b ON b.product_id IS NOT DISTINCT FROM e.product_id AND b.seq = e.seq
),
compared AS (
    SELECT *,
        lag(nbb_price) OVER w AS p1, lag(nbb_size) OVER w AS p2, lag(nbo_price) OVER w AS p3, lag(nbo_size) OVER w AS p4,
        row_number() OVER w AS n
    FROM timeline WINDOW w AS (PARTITION BY product_id ORDER BY seq)
),
changes AS (
SELECT product_id, seq, nbb_price, nbb_size, nbo_price, nbo_size,
    (nbb_price + nbo_price) / 2 AS nbbo_midpoint, nbo_price - nbb_price AS nbbo_spread
FROM compared
WHERE (n = 1 AND NOT (nbb_price IS NULL AND nbb_size IS NULL AND nbo_price IS NULL AND nbo_size IS NULL))
   OR (n > 1 AND (nbb_price IS DISTINCT FROM p1 OR nbb_size IS DISTINCT FROM p2
                  OR nbo_price IS DISTINCT FROM p3 OR nbo_size IS DISTINCT FROM p4))
)"""

QUOTE_CHANGES_SQL = "WITH " + _HISTORY_CTES + "\nSELECT * FROM changes"

# Each change against all levels alive at its position.
IMBALANCE_HISTORY_SQL = (
    "WITH " + _HISTORY_CTES + r""",
depth AS (
    SELECT c.product_id, c.seq,
        coalesce(sum(v.size) FILTER (v.side = 'buy' AND v.price < c.nbb_price AND v.price >= c.nbb_price * (9990::DOUBLE / 10000)), 0) AS bid_size,
        coalesce(sum(v.size) FILTER (v.side = 'sell' AND v.price > c.nbo_price AND v.price <= c.nbb_price * (10010::DOUBLE / 10000)), 0) AS ask_size
    FROM changes c LEFT JOIN alive v ON v.product_id = c.product_id AND v.seq <= c.seq AND coalesce(v.end_seq > c.seq, true)
    WHERE c.product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, seq, ingested_at, bid_size, ask_size,
    CASE WHEN bid_size + ask_size <> 0 THEN (bid_size - ask_size) / (bid_size + ask_size) END AS imbalance
FROM depth JOIN (SELECT DISTINCT seq, ingested_at FROM level_log) USING (seq)"""
)

TRADE_SPREADS_SQL = (
    "WITH " + _HISTORY_CTES + r""",
timed AS (SELECT c.*, l.ingested_at FROM changes c JOIN (SELECT DISTINCT seq, ingested_at FROM level_log) l USING (seq)),
usable AS (
    SELECT DISTINCT trade_id, product_id, side, try_cast(price AS DOUBLE) AS price, try_cast(size AS DOUBLE) AS size, traded_at
    FROM trades WHERE side IN ('buy', 'sell') AND try_cast(price AS DOUBLE) > 0 AND try_cast(size AS DOUBLE) > 0
)
SELECT trade_id, t.product_id, side, price, size, traded_at, nbb_price, nbo_price, nbbo_midpoint, nbbo_spread,
    CASE side WHEN 'buy' THEN 2 * (price - nbbo_midpoint) ELSE 2 * (nbbo_midpoint - price) END AS effective_spread,
    CASE WHEN nbbo_midpoint IS NOT NULL THEN price < nbb_price OR price > nbo_price END AS outside_quote
FROM usable t LEFT JOIN timed c ON c.product_id = t.product_id AND c.ingested_at <= t.traded_at
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY c.seq DESC NULLS LAST) = 1"""
)

CROSSED_BOOKS_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """
SELECT product_id, nbb_price, nbo_price, nbbo_spread,
    CASE WHEN nbb_price > nbo_price THEN 'crossed' ELSE 'locked' END AS state
FROM quote WHERE nbb_price >= nbo_price"""
)

# Imbalance from each side's band depth, every offset tested on its own.
DEPTH_IMBALANCE_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """,
offsets AS (SELECT CAST(generate_series AS INTEGER) AS bps_offset FROM generate_series(10, 1000, 10)),
cells AS (
    SELECT q.product_id, o.bps_offset, q.nbb_price, q.nbo_price FROM quote q, offsets o WHERE q.nbb_price IS NOT NULL
),
sides AS (
    SELECT c.product_id, c.bps_offset,
        count(b.price) FILTER (WHERE b.side = 'buy') AS bid_levels,
        count(b.price) FILTER (WHERE b.side = 'sell') AS ask_levels,
        coalesce(sum(b.size::DECIMAL(38,8)) FILTER (WHERE b.side = 'buy'), 0)::DOUBLE AS bid_size,
        coalesce(sum(b.size::DECIMAL(38,8)) FILTER (WHERE b.side = 'sell'), 0)::DOUBLE AS ask_size
    FROM cells c LEFT JOIN book b ON b.product_id = c.product_id AND (
        (b.side = 'buy' AND b.price >= c.nbb_price * ((10000 - c.bps_offset)::DOUBLE / 10000) AND b.price < c.nbb_price)
        OR (b.side = 'sell' AND b.price > c.nbo_price AND b.price <= c.nbb_price * ((10000 + c.bps_offset)::DOUBLE / 10000)))
    GROUP BY c.product_id, c.bps_offset
)
SELECT product_id, bps_offset, bid_levels, ask_levels, bid_size, ask_size,
    CASE WHEN bid_size + ask_size <> 0 THEN (bid_size - ask_size) / (bid_size + ask_size) END AS imbalance
FROM sides"""
)

# Levels within 100 bps of their side's best price, more than 30 minutes
# older than their market's newest live level.
STALE_LEVELS_SQL = (
    "WITH "
    + _QUOTE_CTES
    + """,
newest AS (SELECT product_id, max(message_created_at_utc) AS market_newest_at FROM book GROUP BY product_id),
aged AS (
    SELECT b.product_id, b.side, b.price, b.size, b.message_key, b.message_created_at_utc, n.market_newest_at,
        CAST(epoch(n.market_newest_at) - epoch(b.message_created_at_utc) AS BIGINT) AS age_seconds
    FROM book b JOIN quote q ON b.product_id = q.product_id JOIN newest n ON b.product_id = n.product_id
    WHERE (b.side = 'buy' AND b.price >= q.nbb_price * ((10000 - 100)::DOUBLE / 10000))
       OR (b.side = 'sell' AND b.price <= q.nbo_price * ((10000 + 100)::DOUBLE / 10000))
)
SELECT * FROM aged WHERE age_seconds > 30 * 60"""
)

DISPLAY_LADDER_SQL = (
    "WITH v AS (" + MARKET_VIEW_SQL + r""")
SELECT coalesce(b.product_id, a.product_id) AS market, coalesce(b.level_rank, a.level_rank) AS level_rank,
    b.size AS bid_size, b.price_text AS bid_price, a.price_text AS ask_price, a.size AS ask_size
FROM (SELECT * FROM v WHERE side = 'buy') b FULL JOIN (SELECT * FROM v WHERE side = 'sell') a
    ON a.product_id = b.product_id AND a.level_rank = b.level_rank"""
)

SPREAD_HISTORY_SQL = (
    "WITH c AS (" + QUOTE_CHANGES_SQL + r"""),
t AS (
    SELECT c.*, date_trunc('second', l.ingested_at) AS s
    FROM c JOIN (SELECT DISTINCT seq, ingested_at FROM level_log) l ON l.seq = c.seq
)
SELECT e.product_id, e.s AS quote_second, t.nbbo_midpoint, t.nbbo_spread, t.nbb_size, t.nbo_size
FROM (SELECT DISTINCT product_id, s FROM t) e JOIN t ON t.product_id IS NOT DISTINCT FROM e.product_id AND t.s <= e.s
QUALIFY row_number() OVER (PARTITION BY e.product_id, e.s ORDER BY t.seq DESC) = 1"""
)
