"""Reference SQL (DuckDB) for the retail jobs.  Each constant is a full
query over the raw ``retail_lines`` and ``category_keywords`` tables; the
shared cleaning steps are the CTEs below."""

CLEAN_PRODUCT = "regexp_replace(replace(lower({c}), 'ё', 'е'), '[(),]', '', 'g')"

_PARSED = f"""parsed AS (
  SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d%H') AS ts, customer_id, order_id,
         {CLEAN_PRODUCT.format(c='product')} AS product, quantity, price
  FROM retail_lines)"""

_RULES = f"""rules AS (
  SELECT priority, category, {CLEAN_PRODUCT.format(c='keyword')} AS keyword FROM category_keywords),
deflt AS (SELECT category AS c FROM rules ORDER BY priority DESC, category LIMIT 1)"""

_LATEST = """latest AS (
  SELECT p.* FROM parsed p
  JOIN (SELECT customer_id, order_id, max(ts) AS ts FROM parsed GROUP BY 1, 2) m
    USING (customer_id, order_id, ts))"""

_TRIMMED = """bounds AS (SELECT round_even(avg(quantity) + 3 * stddev_samp(quantity), 0) AS ub FROM latest),
trimmed AS (SELECT l.* FROM latest l, bounds b WHERE l.quantity < b.ub)"""

_CLEAN = """heavy AS (SELECT customer_id FROM trimmed GROUP BY 1 HAVING count(DISTINCT order_id) > 3),
kept AS (SELECT * FROM trimmed WHERE customer_id NOT IN (SELECT customer_id FROM heavy)),
cats AS (
  SELECT p.product,
         coalesce((SELECT r.category FROM rules r WHERE contains(p.product, r.keyword)
                   ORDER BY r.priority, r.category LIMIT 1), (SELECT c FROM deflt)) AS category
  FROM (SELECT DISTINCT product FROM kept WHERE product IS NOT NULL) p),
clean AS (
  SELECT k.ts, k.customer_id, k.order_id, k.product, k.quantity, k.price,
         k.quantity * k.price AS revenue, CAST(k.ts AS DATE) AS dt, CAST(year(k.ts) AS INTEGER) AS year,
         CAST(month(k.ts) AS INTEGER) AS month, CAST(weekofyear(k.ts) AS INTEGER) AS week,
         CAST(isodow(k.ts) AS INTEGER) AS weekday, CAST(hour(k.ts) AS INTEGER) AS hour,
         CASE WHEN isodow(k.ts) > 5 THEN 1 ELSE 0 END AS weekend,
         CASE WHEN month(k.ts) BETWEEN 3 AND 5 THEN 'весна' WHEN month(k.ts) BETWEEN 6 AND 8 THEN 'лето'
              WHEN month(k.ts) BETWEEN 9 AND 11 THEN 'осень' ELSE 'зима' END AS season,
         c.category
  FROM kept k LEFT JOIN cats c ON k.product = c.product)"""

WITH_LATEST = f"WITH {_PARSED},\n{_LATEST}\n"
WITH_TRIMMED = f"WITH {_PARSED},\n{_LATEST},\n{_TRIMMED}\n"
WITH_CLEAN = f"WITH {_PARSED},\n{_RULES},\n{_LATEST},\n{_TRIMMED},\n{_CLEAN}\n"

CLEAN_RETAIL_LINES_SQL = WITH_CLEAN + "SELECT * FROM clean"

CATEGORIZE_PRODUCTS_SQL = f"""WITH {_PARSED},
{_RULES}
SELECT p.product,
       coalesce((SELECT r.category FROM rules r WHERE contains(p.product, r.keyword)
                 ORDER BY r.priority, r.category LIMIT 1), (SELECT c FROM deflt)) AS category
FROM (SELECT DISTINCT product FROM parsed WHERE product IS NOT NULL) p"""

HEAVY_CUSTOMERS_SQL = WITH_TRIMMED + """SELECT customer_id, count(DISTINCT order_id) AS orders,
       count(*) AS lines, sum(quantity * price) AS revenue
FROM trimmed GROUP BY 1 HAVING count(DISTINCT order_id) > 3"""

ORDER_COUNT_PERCENTILES_SQL = WITH_TRIMMED + """, per AS (
  SELECT customer_id, count(DISTINCT order_id) AS n FROM trimmed GROUP BY 1)
SELECT count(*) AS customers, quantile_cont(n, 0.95) AS p95, quantile_cont(n, 0.99) AS p99 FROM per"""

RETAIL_COMPLETE_ROWS_SQL = """WITH c AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE date IS NOT NULL AND customer_id IS NOT NULL AND order_id IS NOT NULL
                          AND product IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL)
           AS complete_rows
  FROM retail_lines)
SELECT total_rows, complete_rows,
       CASE WHEN total_rows > 0 THEN
         CAST(floor((complete_rows * 20000 + total_rows) / (2 * total_rows)) / 100 AS DECIMAL(5, 2)) END
         AS complete_pct
FROM c"""

RETAIL_DUPLICATE_REPORT_SQL = f"""WITH {_PARSED},
full_g AS (SELECT count(*) AS n FROM parsed GROUP BY ts, customer_id, order_id, product, quantity, price),
part_g AS (SELECT count(*) AS n FROM parsed GROUP BY product, customer_id, order_id),
tot AS (SELECT count(*) AS t FROM parsed)
SELECT 'full' AS check_name, CAST(sum(n - 1) AS BIGINT) AS extra_rows, sum(n - 1) / (SELECT t FROM tot) AS share
FROM full_g
UNION ALL
SELECT 'partial', CAST(sum(n - 1) AS BIGINT), sum(n - 1) / (SELECT t FROM tot) FROM part_g"""

RETAIL_SIGMA_OUTLIERS_SQL = WITH_LATEST + """, s AS (
  SELECT avg(quantity) AS mean, stddev_samp(quantity) AS std, count(*) AS rows FROM latest),
b AS (SELECT mean, std, CAST(round_even(mean - 3 * std, 0) AS BIGINT) AS lower_bound,
             CAST(round_even(mean + 3 * std, 0) AS BIGINT) AS upper_bound, rows FROM s)
SELECT b.mean, b.std, b.lower_bound, b.upper_bound,
       (SELECT count(*) FROM latest l WHERE l.quantity < b.lower_bound OR l.quantity > b.upper_bound)
         AS outliers,
       (SELECT count(*) FROM latest l WHERE l.quantity < b.lower_bound OR l.quantity > b.upper_bound)
         / b.rows AS outlier_share
FROM b"""

RETAIL_DESCRIBE_SQL = WITH_CLEAN + " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min_value,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max_value
FROM clean""" for c in ["quantity", "price", "revenue"])

RETAIL_TIME_SPAN_SQL = WITH_CLEAN + """SELECT min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds FROM clean"""

ORDER_TIME_HISTOGRAM_SQL = WITH_CLEAN + """, s AS (
  SELECT min(ts) AS lo, max(ts) AS hi, epoch_us(max(ts)) - epoch_us(min(ts)) AS w FROM clean),
b AS (
  SELECT CASE WHEN s.w = 0 THEN 1
              ELSE least(CAST(floor(25 * (epoch_us(c.ts) - epoch_us(s.lo)) / s.w) AS BIGINT) + 1, 25) END
           AS bin
  FROM clean c, s),
g AS (SELECT bin, count(*) AS rows FROM b GROUP BY 1),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 26))
SELECT grid.bin, make_timestamp(epoch_us(s.lo) + CAST(floor((grid.bin - 1) * s.w / 25) AS BIGINT)) AS bin_start,
       coalesce(g.rows, 0) AS rows
FROM grid CROSS JOIN s LEFT JOIN g ON grid.bin = g.bin"""

_GRAINS_AU = """SELECT 'day' AS grain, strftime(dt, '%Y-%m-%d') AS period, customer_id FROM clean
  UNION ALL SELECT 'week', CAST(year(dt) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(dt) AS VARCHAR), 2, '0'),
                   customer_id FROM clean
  UNION ALL SELECT 'month', strftime(dt, '%Y-%m'), customer_id FROM clean"""

ACTIVE_USERS_SQL = WITH_CLEAN + f""", g AS ({_GRAINS_AU})
SELECT grain, period, count(DISTINCT customer_id) AS customers FROM g GROUP BY 1, 2"""

STICKINESS_SQL = WITH_CLEAN + f""", g AS ({_GRAINS_AU}),
au AS (SELECT grain, period, count(DISTINCT customer_id) AS customers FROM g GROUP BY 1, 2),
m AS (SELECT avg(customers) FILTER (WHERE grain = 'day') AS dau,
             avg(customers) FILTER (WHERE grain = 'week') AS wau,
             avg(customers) FILTER (WHERE grain = 'month') AS mau FROM au)
SELECT dau, wau, mau, 100 * dau / wau AS sticky_wau, 100 * dau / mau AS sticky_mau FROM m"""

SALES_TOTALS_SQL = WITH_CLEAN + """SELECT count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(revenue) AS revenue,
       avg(revenue) AS mean_line_revenue FROM clean"""

_GRAINS_P = """SELECT 'hour' AS grain, CAST(hour AS VARCHAR) AS period, order_id, revenue FROM clean
  UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR), order_id, revenue FROM clean
  UNION ALL SELECT 'month', CAST(month AS VARCHAR), order_id, revenue FROM clean
  UNION ALL SELECT 'year_month', strftime(ts, '%Y-%m'), order_id, revenue FROM clean"""

ORDERS_BY_PERIOD_SQL = WITH_CLEAN + f""", g AS ({_GRAINS_P})
SELECT grain, period, count(DISTINCT order_id) AS orders FROM g GROUP BY 1, 2"""

REVENUE_BY_PERIOD_SQL = WITH_CLEAN + f""", g AS ({_GRAINS_P})
SELECT grain, period, sum(revenue) AS revenue, avg(revenue) AS mean_line_revenue FROM g GROUP BY 1, 2"""

AVERAGE_CHECK_SQL = WITH_CLEAN + """SELECT year, month, sum(revenue) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(revenue) / count(DISTINCT customer_id) AS revenue_per_customer,
       sum(revenue) / count(DISTINCT order_id) AS revenue_per_order
FROM clean GROUP BY 1, 2"""

_PRODUCT_SUMMARY = """ps AS (
  SELECT product, min(category) AS category, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity,
         sum(revenue) AS revenue
  FROM clean WHERE product IS NOT NULL GROUP BY product)"""

PRODUCT_SUMMARY_SQL = WITH_CLEAN + f", {_PRODUCT_SUMMARY}\nSELECT * FROM ps"

_CATEGORY_SUMMARY = """cs AS (
  SELECT category, sum(revenue) AS revenue, max(dt) AS last_date, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity,
         sum(revenue) / count(DISTINCT customer_id) AS revenue_per_customer,
         sum(revenue) / count(DISTINCT order_id) AS revenue_per_order
  FROM clean WHERE category IS NOT NULL GROUP BY category)"""

CATEGORY_SUMMARY_SQL = WITH_CLEAN + f", {_CATEGORY_SUMMARY}\nSELECT * FROM cs"

CATEGORY_SHARES_SQL = WITH_CLEAN + f""", {_CATEGORY_SUMMARY}
SELECT category, 100.0 * revenue / sum(revenue) OVER () AS revenue_pct,
       100.0 * customers / sum(customers) OVER () AS customers_pct,
       100.0 * orders / sum(orders) OVER () AS orders_pct FROM cs"""

CATEGORY_MIX_SQL = WITH_CLEAN + """, base AS (SELECT count(*) AS b FROM retail_lines),
c AS (SELECT category, count(*) AS lines FROM clean WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT category, lines, CAST(floor((lines * 2000 + b) / (2 * b)) / 10 AS DECIMAL(5, 1)) AS ratio_pct
      FROM c, base)
SELECT category, lines, ratio_pct, CAST(ratio_pct AS VARCHAR) || '%' AS ratio_text FROM r"""

SEASONAL_REVENUE_SQL = WITH_CLEAN + """SELECT category, season, sum(revenue) AS revenue, count(*) AS lines
FROM clean WHERE category IS NOT NULL GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY_SQL = WITH_CLEAN + f""", {_PRODUCT_SUMMARY},
m AS (SELECT 'orders' AS metric, category, product, CAST(orders AS DOUBLE) AS value FROM ps
      WHERE category IS NOT NULL
      UNION ALL SELECT 'revenue', category, product, revenue FROM ps WHERE category IS NOT NULL),
r AS (SELECT metric, category, CAST(row_number() OVER (PARTITION BY metric, category
                                                      ORDER BY value DESC, product) AS INTEGER) AS rank,
             product, value FROM m)
SELECT * FROM r WHERE rank <= 5"""

TOP_SELLERS_SQL = WITH_CLEAN + """, g AS (
  SELECT order_id, product, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM clean WHERE product IS NOT NULL GROUP BY 1, 2),
r AS (SELECT 'revenue' AS metric, CAST(row_number() OVER (ORDER BY revenue DESC, order_id, product) AS INTEGER)
             AS rank, order_id, product, revenue, quantity FROM g
      UNION ALL
      SELECT 'quantity', CAST(row_number() OVER (ORDER BY quantity DESC, order_id, product) AS INTEGER),
             order_id, product, revenue, quantity FROM g)
SELECT * FROM r WHERE rank <= 5"""

MONTHLY_REVENUE_GROWTH_SQL = WITH_CLEAN + """, m AS (
  SELECT year, month, year * 12 + month - 1 AS idx, sum(revenue) AS revenue FROM clean GROUP BY 1, 2)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE 100 * a.revenue / b.revenue END
         AS growth_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1"""

REVENUE_BOX_STATS_SQL = WITH_CLEAN + """, v AS (
  SELECT 'season' AS grain, season AS grp, revenue FROM clean
  UNION ALL SELECT 'month', CAST(month AS VARCHAR), revenue FROM clean),
q AS (SELECT grain, grp, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
             quantile_cont(revenue, 0.75) AS q3 FROM v WHERE revenue IS NOT NULL GROUP BY 1, 2)
SELECT v.grain, v.grp, count(*) AS lines, q.q1, q.median, q.q3,
       min(v.revenue) FILTER (WHERE v.revenue >= q.q1 - 1.5 * (q.q3 - q.q1)
                              AND v.revenue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.revenue) FILTER (WHERE v.revenue >= q.q1 - 1.5 * (q.q3 - q.q1)
                              AND v.revenue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.revenue < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR v.revenue > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q USING (grain, grp) WHERE v.revenue IS NOT NULL GROUP BY v.grain, v.grp, q.q1, q.median, q.q3"""

CORRELATION_COLUMNS = ["order_id", "quantity", "price", "revenue", "year", "month", "week",
                       "weekday", "hour", "weekend"]

CORRELATION_MATRIX_SQL = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM clean"""
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])

TERM_FREQUENCIES_SQL = f"""WITH {_PARSED},
p AS (SELECT DISTINCT product FROM parsed WHERE product IS NOT NULL),
t AS (SELECT product, unnest(regexp_extract_all(product, '\\p{{L}}+')) AS term FROM p)
SELECT term, count(*) AS occurrences, count(DISTINCT product) AS products FROM t GROUP BY term"""

_PRODUCT_FEATURES = """pf AS (
  SELECT product, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
         avg(price) AS mean_price, CAST(sum(weekend) AS BIGINT) AS weekend_lines
  FROM clean WHERE product IS NOT NULL GROUP BY product)"""

PRODUCT_FEATURES_SQL = WITH_CLEAN + f", {_PRODUCT_FEATURES}\nSELECT * FROM pf"

STANDARDIZE_PRODUCT_FEATURES_SQL = WITH_CLEAN + f""", {_PRODUCT_FEATURES},
s AS (SELECT avg(orders) AS mo, stddev_pop(orders) AS so, avg(quantity) AS mq, stddev_pop(quantity) AS sq,
             avg(mean_price) AS mp, stddev_pop(mean_price) AS sp, avg(weekend_lines) AS mw,
             stddev_pop(weekend_lines) AS sw FROM pf)
SELECT product,
       CASE WHEN so > 0 THEN (orders - mo) / so ELSE 0 END AS orders_z,
       CASE WHEN sq > 0 THEN (quantity - mq) / sq ELSE 0 END AS quantity_z,
       CASE WHEN sp > 0 THEN (mean_price - mp) / sp ELSE 0 END AS mean_price_z,
       CASE WHEN sw > 0 THEN (weekend_lines - mw) / sw ELSE 0 END AS weekend_lines_z
FROM pf, s"""

COHORT_RETENTION_SQL = WITH_CLEAN + """, m AS (
  SELECT customer_id, date_trunc('month', dt) AS month, sum(revenue) AS revenue FROM clean GROUP BY 1, 2),
p AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
c AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM p GROUP BY 1),
g AS (SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS k FROM c)
SELECT CAST(g.cohort AS DATE), CAST(k AS INTEGER), customers, count(p.customer_id), 100.0 * count(p.customer_id) / customers,
       coalesce(sum(p.revenue), 0)
FROM g LEFT JOIN p ON p.cohort = g.cohort AND date_diff('month', p.cohort, p.month) = k
GROUP BY 1, 2, 3"""

BOUGHT_TOGETHER_SQL = WITH_CLEAN + """, h AS (SELECT DISTINCT order_id, product FROM clean WHERE product IS NOT NULL),
n AS (SELECT product, count(*) AS orders FROM h GROUP BY 1),
b AS (
  SELECT a.product AS product1, b.product AS product2, count(*) AS orders_together
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2)
SELECT product1, product2, orders_together, x.orders, y.orders,
       orders_together * (SELECT count(DISTINCT order_id) FROM h) / (x.orders * y.orders)
FROM b JOIN n x ON x.product = product1 JOIN n y ON y.product = product2"""
