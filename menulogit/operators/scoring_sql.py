"""Reference SQL (DuckDB dialect) for the scoring operators, used as test oracles.

These statements restate the definitions directly, without the compact term table
or the sparse feature table the Spark operators use: every clean term is joined
to every scenario and given its multiplier. They read the input tables as views
named after them (menu_items, respondents, coefficients, traffic_overrides,
price_scenarios, scenario_availability).
"""

# Market constants used by the default scoring run.
CALIB_GC = "2300514.0"
BASE_GC = "0.622384178"

_PREP = r"""
items AS (SELECT * FROM menu_items WHERE item_id <> 0),
grid0 AS (
  SELECT item_id, level, price FROM (
    SELECT item_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS level,
           unnest([p_1, p_2, p_3, p_4, p_5, p_6, p_7]) AS price
    FROM items)
  WHERE price IS NOT NULL AND price <> 999 AND NOT isnan(price)),
grid AS (
  SELECT item_id, level, price,
         lag(price) OVER (PARTITION BY item_id ORDER BY level) AS prev_price,
         lead(price) OVER (PARTITION BY item_id ORDER BY level) AS next_price,
         count(*) OVER (PARTITION BY item_id) AS n_levels
  FROM grid0),
stats AS (SELECT item_id, min(price) AS mn, max(price) AS mx, avg(price) AS mean FROM grid0 GROUP BY item_id),
lvl AS (
  SELECT m.item_id, coalesce(s.n, 0) AS n, s.p_n
  FROM menu_items m LEFT JOIN (SELECT item_id, count(*) AS n, max(price) AS p_n FROM grid0 GROUP BY item_id) s
  USING (item_id)),
variants AS (
  SELECT item_id, item_id_old AS product_id,
         row_number() OVER (PARTITION BY item_id_old ORDER BY item_id) AS mul
  FROM items WHERE item_id_old IS NOT NULL),
resp AS (
  SELECT resp_id, any_value(basket_size) AS basket_size, any_value(segment) AS segment,
         any_value(cluster) AS cluster
  FROM respondents GROUP BY resp_id),
sum_wt AS (SELECT sum(coalesce(basket_size, 0.0)) AS w FROM resp),
calib AS (
  SELECT item_id, CASE WHEN item_calib_factor IS NOT NULL
                       THEN item_calib_factor * {calib_gc} / (SELECT w FROM sum_wt) ELSE 1.0 END AS calib
  FROM items),
comps AS (
  SELECT item_id, component_id FROM (
    SELECT item_id, unnest(TRY_CAST(combo_map AS BIGINT[])) AS component_id
    FROM items WHERE is_combo = 1)
  WHERE component_id IN (SELECT item_id FROM items)
  UNION ALL
  SELECT item_id, item_id FROM items WHERE is_combo IS NULL OR is_combo <> 1),
labelled AS (
  SELECT resp_id, item_id, model_category, estimate_value, cross_effect_item_id,
         coalesce(pw_item_id, item_id) AS pw_item_id, coalesce(wt, 1.0) AS wt, model_calib_factor,
         CASE WHEN item_id <> -99 THEN regexp_replace(l1, ' iv$', '') ELSE l1 END AS label
  FROM (
    SELECT resp_id, CASE WHEN item_id = 0 THEN -99 ELSE item_id END AS item_id, model_category,
           estimate_value, cross_effect_item_id, pw_item_id, wt, model_calib_factor,
           CASE WHEN lower(estimate_type) = 'partworth-2 av' THEN 'av' ELSE lower(estimate_type) END AS l1
    FROM coefficients WHERE resp_id IS NOT NULL)),
typed AS (
  SELECT resp_id, item_id, model_category,
         CASE WHEN label = 'asc' THEN 'asc'
              WHEN regexp_full_match(label, 'partworth-([2-9]|10)') THEN 'partworth'
              WHEN label = 'log-linear' THEN 'log-linear'
              WHEN label = 'av' THEN 'av' WHEN label = 'pos' THEN 'pos' END AS term_kind,
         CASE WHEN regexp_full_match(label, 'partworth-([2-9]|10)')
              THEN CAST(regexp_extract(label, 'partworth-(\d+)', 1) AS INTEGER) END AS level,
         estimate_value, cross_effect_item_id, pw_item_id, wt, model_calib_factor
  FROM labelled),
clean AS (
  SELECT DISTINCT * FROM typed WHERE term_kind IS NOT NULL AND item_id <> -99 AND estimate_value <> 0
  UNION ALL
  SELECT * FROM typed WHERE term_kind IS NOT NULL AND item_id = -99),
terms AS (
  SELECT * FROM clean
  UNION ALL
  SELECT r.resp_id, -99, c.model_category, 'asc', NULL, 0.0, NULL, -99, 1.0, 1.0
  FROM (SELECT DISTINCT resp_id FROM coefficients WHERE resp_id IS NOT NULL) r,
       (SELECT DISTINCT model_category FROM coefficients) c),
scen AS (SELECT DISTINCT scenario_id FROM price_scenarios),
pp AS (SELECT scenario_id, product_id, min(price) AS price FROM price_scenarios GROUP BY ALL),
sip AS (
  SELECT s.scenario_id, v.item_id, v.product_id, coalesce(pp.price, 0.0) AS price, pp.price IS NULL AS missing
  FROM scen s CROSS JOIN variants v
  LEFT JOIN pp ON pp.scenario_id = s.scenario_id AND pp.product_id = v.product_id),
unavail AS (
  SELECT a.scenario_id, a.item_id,
         CASE WHEN l.item_id IS NOT NULL AND l.n < 7 THEN l.n + 1 END AS forced_level,
         l.p_n AS cross_price
  FROM (SELECT scenario_id, item_id FROM scenario_availability
        WHERE scenario_id IN (SELECT scenario_id FROM scen)
        GROUP BY ALL HAVING bool_or(availability = false)) a
  LEFT JOIN lvl l USING (item_id)),
pw AS (
  SELECT s.scenario_id, g.item_id, g.level,
         CASE WHEN g.prev_price <= s.price AND s.price <= g.price
                THEN (s.price - g.prev_price) / (g.price - g.prev_price)
              WHEN g.price < s.price AND s.price <= g.next_price
                THEN (g.next_price - s.price) / (g.next_price - g.price)
              ELSE 0.0 END AS weight
  FROM sip s JOIN grid g USING (item_id) WHERE g.level >= 2),
xf AS (
  SELECT s.scenario_id, s.item_id,
         CASE WHEN u.item_id IS NOT NULL THEN u.cross_price ELSE s.price END AS x
  FROM sip s LEFT JOIN unavail u USING (scenario_id, item_id)),
feat AS (
  SELECT xf.scenario_id, xf.item_id,
         CASE WHEN x IS NULL THEN NULL WHEN st.mx - st.mn = 0 THEN 0.0
              ELSE (x - st.mean) / (st.mx - st.mn) END AS feature
  FROM xf LEFT JOIN stats st USING (item_id)),
ovr AS (
  SELECT DISTINCT model_category, CASE WHEN item_id = 0 THEN -99 ELSE item_id END AS item_id,
         cross_effect_item_id, estimate_type, multiplier
  FROM traffic_overrides WHERE estimate_type <> 'partworth-2 AV'),
ovr_ok AS (
  SELECT model_category, item_id, cross_effect_item_id, min(multiplier) AS m
  FROM ovr GROUP BY ALL HAVING count(DISTINCT multiplier) = 1),
ref_key AS (
  SELECT o.model_category, o.item_id, o.cross_effect_item_id,
         CASE WHEN st.mx - st.mn = 0 THEN 0.0
              ELSE (trunc((st.mx - st.mn) * o.m + st.mean) - st.mean) / (st.mx - st.mn) END AS ref_x
  FROM ovr_ok o LEFT JOIN stats st ON st.item_id = o.cross_effect_item_id),
prodbase AS (
  SELECT item_id_old AS product_id, arg_min(price_base, item_id) AS pb
  FROM items WHERE item_id_old IS NOT NULL GROUP BY 1),
ref_base AS (
  SELECT i.item_id AS cross_effect_item_id,
         CASE WHEN st.mx - st.mn = 0 THEN 0.0 ELSE (p.pb - st.mean) / (st.mx - st.mn) END AS ref_x
  FROM items i LEFT JOIN prodbase p ON p.product_id = i.item_id_old
  LEFT JOIN stats st ON st.item_id = i.item_id),
tm AS (
  SELECT sc.scenario_id, t.resp_id, t.model_category, t.item_id, t.estimate_value, t.model_calib_factor,
         CASE t.term_kind
           WHEN 'asc' THEN 1.0
           WHEN 'partworth' THEN CASE WHEN u.item_id IS NOT NULL
                                      THEN CASE WHEN t.level = u.forced_level THEN 1.0 ELSE 0.0 END
                                      ELSE coalesce(pw.weight, 0.0) END
           WHEN 'log-linear' THEN f.feature
           ELSE 0.0 END AS mult,
         CASE WHEN t.term_kind = 'log-linear'
              THEN CASE WHEN rk.item_id IS NOT NULL THEN rk.ref_x ELSE rb.ref_x END END AS mult_ref,
         t.term_kind
  FROM terms t CROSS JOIN scen sc
  LEFT JOIN unavail u ON u.scenario_id = sc.scenario_id AND u.item_id = t.pw_item_id
  LEFT JOIN pw ON pw.scenario_id = sc.scenario_id AND pw.item_id = t.pw_item_id AND pw.level = t.level
  LEFT JOIN feat f ON f.scenario_id = sc.scenario_id AND f.item_id = t.cross_effect_item_id
  LEFT JOIN ref_key rk ON rk.model_category = t.model_category AND rk.item_id = t.item_id
                      AND rk.cross_effect_item_id = t.cross_effect_item_id
  LEFT JOIN ref_base rb ON rb.cross_effect_item_id = t.cross_effect_item_id),
util AS (
  SELECT scenario_id, resp_id, model_category, item_id,
         sum(estimate_value * coalesce(mult, 0.0)) AS utility,
         sum(estimate_value * coalesce(CASE WHEN term_kind = 'log-linear' THEN mult_ref ELSE mult END, 0.0))
           AS utility_trf,
         avg(model_calib_factor) AS mcf
  FROM tm GROUP BY ALL),
mx AS (
  SELECT *, max(utility) OVER w AS m1, max(utility_trf) OVER w AS m2
  FROM util WINDOW w AS (PARTITION BY scenario_id, resp_id, model_category)),
prob AS (
  SELECT scenario_id, resp_id, model_category, item_id, utility, utility_trf, mcf,
         exp(utility - m1) / sum(exp(utility - m1)) OVER w AS prob,
         exp(utility_trf - m2) / sum(exp(utility_trf - m2)) OVER w AS share_trf
  FROM mx WINDOW w AS (PARTITION BY scenario_id, resp_id, model_category)),
nobuy AS (
  SELECT scenario_id, resp_id, model_category, share_trf AS nobuy_prob FROM prob WHERE item_id = -99),
visits AS (
  SELECT n.scenario_id, n.resp_id,
         coalesce(min(n.nobuy_prob) FILTER (WHERE n.model_category NOT IN (9)) < 0.5, false) AS visit
  FROM nobuy n GROUP BY ALL),
traffic AS (
  SELECT v.scenario_id, count(*) FILTER (WHERE v.visit) AS visitors,
         sum(CASE WHEN v.visit THEN coalesce(r.basket_size, 0.0) ELSE 0.0 END)
           / (SELECT w FROM sum_wt) / {base_gc} AS traffic_index
  FROM visits v LEFT JOIN resp r USING (resp_id) GROUP BY ALL),
redist AS (
  SELECT p.scenario_id, p.resp_id, p.model_category, c.component_id AS item_id, sum(p.prob) AS prob
  FROM prob p JOIN comps c ON c.item_id = p.item_id
  WHERE p.item_id <> -99 GROUP BY ALL),
units AS (
  SELECT d.scenario_id, d.item_id,
         ca.calib * v.mul * t.traffic_index * sum(d.prob * coalesce(r.basket_size, 0.0)) AS units
  FROM redist d JOIN variants v USING (item_id) JOIN calib ca USING (item_id)
  JOIN traffic t USING (scenario_id) LEFT JOIN resp r USING (resp_id)
  GROUP BY d.scenario_id, d.item_id, ca.calib, v.mul, t.traffic_index),
cost AS (SELECT item_id_old AS product_id, max(fp_cost) AS cost FROM items WHERE item_id_old IS NOT NULL GROUP BY 1),
rollup AS (
  SELECT u.scenario_id, v.product_id, coalesce(pp.price, 0.0) AS price, sum(u.units) AS units,
         sum(u.units) * coalesce(pp.price, 0.0) AS revenue,
         sum(u.units) * coalesce(pp.price, 0.0) - sum(u.units) * c.cost AS margin
  FROM units u JOIN variants v USING (item_id)
  LEFT JOIN pp ON pp.scenario_id = u.scenario_id AND pp.product_id = v.product_id
  LEFT JOIN cost c ON c.product_id = v.product_id
  GROUP BY u.scenario_id, v.product_id, pp.price, c.cost),
first_variant AS (
  SELECT item_id_old AS product_id, arg_min(item_name, item_id) AS item_name, arg_min(category, item_id) AS category
  FROM items WHERE item_id_old IS NOT NULL GROUP BY 1),
summary AS (
  SELECT r.scenario_id, r.product_id, f.item_name, f.category, r.price,
         r.revenue / 1000 AS revenue_k, r.margin / 1000 AS margin_k, r.units,
         t.traffic_index * {calib_gc} AS traffic
  FROM rollup r JOIN traffic t USING (scenario_id) LEFT JOIN first_variant f USING (product_id))
""".format(calib_gc=CALIB_GC, base_gc=BASE_GC)


def _with(select: str) -> str:
    return "WITH " + _PREP + select


ITEM_UTILITIES_SQL = _with("SELECT scenario_id, resp_id, model_category, item_id, utility FROM util")
CALIBRATED_UTILITIES_SQL = _with(
    "SELECT scenario_id, resp_id, model_category, item_id, utility * mcf AS utility FROM util")
CHOICE_PROBABILITIES_SQL = _with("SELECT scenario_id, resp_id, model_category, item_id, prob FROM prob")
NO_BUY_PROBABILITIES_SQL = _with("SELECT scenario_id, resp_id, model_category, nobuy_prob FROM nobuy")
BUNDLE_REDISTRIBUTION_SQL = _with("SELECT scenario_id, resp_id, model_category, item_id, prob FROM redist")
TRAFFIC_THRESHOLD_SQL = _with("SELECT scenario_id, visitors, traffic_index FROM traffic")
ITEM_UNITS_SQL = _with("SELECT scenario_id, item_id, units FROM units")
PRODUCT_ROLLUP_SQL = _with("SELECT scenario_id, product_id, price, units, revenue, margin FROM rollup")
GROSS_MARGIN_SQL = _with("SELECT scenario_id, product_id, margin FROM rollup")
REVENUE_SQL = _with(
    "SELECT u.scenario_id, u.item_id, u.units * s.price AS revenue "
    "FROM units u JOIN sip s USING (scenario_id, item_id)")
SCENARIO_SUMMARY_SQL = _with(
    "SELECT scenario_id, product_id, item_name, category, price, revenue_k, margin_k, units, traffic FROM summary")
SCENARIO_TOTALS_SQL = _with(
    "SELECT scenario_id, sum(revenue_k) AS revenue_k, sum(margin_k) AS margin_k, sum(units) AS units, "
    "any_value(traffic) AS traffic FROM summary GROUP BY scenario_id")
SCENARIO_ITEM_PRICES_SQL = _with("SELECT scenario_id, item_id, product_id, price, missing FROM sip")
PARTWORTH_WEIGHTS_SQL = _with(
    "SELECT pw.scenario_id, pw.item_id, pw.level, pw.weight, "
    "(st.mn <= s.price AND s.price <= st.mx) AS in_range "
    "FROM pw JOIN sip s USING (scenario_id, item_id) JOIN stats st USING (item_id)")
SCALED_CROSS_EFFECTS_SQL = _with("SELECT scenario_id, item_id, feature FROM feat")
ITEM_AVAILABILITY_SQL = _with(
    "SELECT scenario_id, item_id, forced_level, cross_price, "
    "(forced_level IS NULL) AS no_unused_level FROM unavail")
DEMAND_BY_GRAIN_SQL = _with("""
SELECT d.scenario_id, d.item_id, r.cluster, d.model_category,
       ca.calib * v.mul * t.traffic_index * sum(d.prob * coalesce(r.basket_size, 0.0)) AS units,
       ca.calib * v.mul * t.traffic_index * sum(d.prob * coalesce(r.basket_size, 0.0)) * s.price AS revenue
FROM redist d JOIN variants v USING (item_id) JOIN calib ca USING (item_id)
JOIN traffic t USING (scenario_id) LEFT JOIN resp r USING (resp_id)
JOIN sip s ON s.scenario_id = d.scenario_id AND s.item_id = d.item_id
GROUP BY d.scenario_id, d.item_id, r.cluster, d.model_category, ca.calib, v.mul, t.traffic_index, s.price""")
