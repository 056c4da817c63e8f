"""DuckDB SQL stating what the queries over the input tables return.

Each constant is one query over views named like the input tables
(play_lines, download_lines, log_manifest). They are written independently
of the Spark operators: the wide tables use the full and left outer joins
of the window tables rather than one aggregation, and quantiles use
DuckDB's own linear interpolation. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from listenchurn.config import Calendar, DEFAULT_CALENDAR, LogLayout, PLAY_LAYOUT, DOWNLOAD_LAYOUT, table_features
from listenchurn.functions.text import STRIP_CHARS

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in STRIP_CHARS) + ")"


def _strip(e: str) -> str:
    return f"trim({e}, {_WS})"


def _int(e: str) -> str:
    s = _strip(e)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _file_date(url: str) -> str:
    head = f"left(regexp_extract({url}, '[^/]*$'), 8)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({head}, '%Y%m%d') AS DATE) END)")


def classified_lines_sql(table: str, layout: LogLayout, date_expr: str | None = None) -> str:
    """Every line of `table` with its parsed fields and first failing reason (NULL = accepted)."""
    date_expr = date_expr or _file_date("file_url")
    h, t = len(layout.head), len(layout.tail)
    cols = []
    for i, (name, is_int) in enumerate(layout.head):
        cols.append(f"{_int(f'f[{i + 1}]') if is_int else _strip(f'f[{i + 1}]')} AS {name}")
    cols.append(f"{_strip(f'array_to_string(f[{h + 1}:len(f) - {t}], chr(32))')} AS {layout.middle}")
    for j, (name, is_int) in enumerate(layout.tail):
        idx = -(t - j)
        cols.append(f"{_int(f'f[{idx}]') if is_int else _strip(f'f[{idx}]')} AS {name}")
    ints = " OR ".join(f"{c} IS NULL" for c in layout.integer_columns)
    rng = "WHEN song_length <= 0 OR play_time < 0 THEN 'out_of_range' " if layout.range_checked else ""
    return f"""(
  SELECT *, CASE WHEN text IS NULL THEN 'invalid_utf8'
                 WHEN event_date IS NULL THEN 'bad_date'
                 WHEN n < {layout.min_fields} THEN 'too_few_fields'
                 WHEN {ints} THEN 'bad_integer'
                 {rng}END AS reason
  FROM (
    SELECT *, len(f) AS n, {', '.join(cols)}
    FROM (SELECT *, string_split(text, chr(9)) AS f
          FROM (SELECT *, try(decode(line)) AS text, {date_expr} AS event_date FROM {table}) a) b
  ) c
)"""


PLAY_EVENT_COLS = ("file_url, line_no, event_date, uid, device, song_id, song_type, song_name, singer, "
                   "play_time, song_length, paid_flag")
DOWNLOAD_EVENT_COLS = "file_url, line_no, event_date, uid, device, song_id, song_name, singer, some_flag"

PARSE_PLAY_LOG_SQL = (f"SELECT {PLAY_EVENT_COLS} FROM {classified_lines_sql('play_lines', PLAY_LAYOUT)} x "
                      "WHERE reason IS NULL OR reason = 'out_of_range'")
VALID_PLAYS_SQL = (f"SELECT {PLAY_EVENT_COLS} FROM {classified_lines_sql('play_lines', PLAY_LAYOUT)} x "
                   "WHERE reason IS NULL")
PARSE_DOWNLOAD_LOG_SQL = (f"SELECT {DOWNLOAD_EVENT_COLS} FROM "
                          f"{classified_lines_sql('download_lines', DOWNLOAD_LAYOUT)} x WHERE reason IS NULL")
UTF8_FILTER_SQL = """
SELECT 'play' AS kind, file_url, line_no, decode(line) AS line FROM play_lines WHERE try(decode(line)) IS NOT NULL
UNION ALL
SELECT 'down', file_url, line_no, decode(line) FROM download_lines WHERE try(decode(line)) IS NOT NULL
"""

REJECT_COUNTS_BY_FILE_SQL = f"""
SELECT kind, file_url, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'invalid_utf8') AS bad_utf8,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_integer') AS bad_integer,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
       min(ingested_at) AS first_ingested_at
FROM (SELECT 'play' AS kind, file_url, ingested_at, reason FROM {classified_lines_sql('play_lines', PLAY_LAYOUT)} p
      UNION ALL
      SELECT 'down', file_url, ingested_at, reason FROM {classified_lines_sql('download_lines', DOWNLOAD_LAYOUT)} d) u
GROUP BY kind, file_url
"""

LANDED_REJECTS_SQL = f"""
SELECT 'landed' AS source, kind, reason, count(*) AS rows
FROM (SELECT 'play' AS kind, reason FROM {classified_lines_sql('play_lines', PLAY_LAYOUT)} p
      UNION ALL
      SELECT 'down', reason FROM {classified_lines_sql('download_lines', DOWNLOAD_LAYOUT)} d) u
WHERE reason IS NOT NULL GROUP BY kind, reason
"""


def _window_case(col: str, cal: Calendar) -> str:
    arms = " ".join(f"WHEN {col} BETWEEN DATE '{w.start}' AND DATE '{w.end}' THEN {w.index}" for w in cal.windows)
    return f"(CASE {arms} END)"


def events_sql(cal: Calendar = DEFAULT_CALENDAR) -> str:
    """CTEs `plays`, `downs` (windowed valid events), `pwf`, `dwf` (window features)."""
    return f"""
plays AS (SELECT *, {_window_case('event_date', cal)} AS win
          FROM {classified_lines_sql('play_lines', PLAY_LAYOUT)} p WHERE reason IS NULL),
downs AS (SELECT *, {_window_case('event_date', cal)} AS win
          FROM {classified_lines_sql('download_lines', DOWNLOAD_LAYOUT)} d WHERE reason IS NULL),
pwf AS (SELECT uid, win, count(*) AS play_freq, avg(least(play_time / song_length, 1.0)) AS play_perc,
               count(DISTINCT song_id) AS play_songs, count(DISTINCT singer) AS play_singers,
               CAST(sum(play_time) AS BIGINT) AS play_sum, max(event_date) AS last_play
        FROM plays WHERE win IS NOT NULL GROUP BY uid, win),
dwf AS (SELECT uid, win, count(*) AS down_freq, count(DISTINCT singer) AS down_singers,
               max(event_date) AS last_down
        FROM downs WHERE win IS NOT NULL GROUP BY uid, win)"""


def _wide_sql(cal: Calendar, src: str, measures: list[str], last: str, label_col: str, days_col: str) -> str:
    w = [x.index for x in cal.observation]
    s = [x.suffix for x in cal.observation]
    uid = "COALESCE(" + ", ".join(f"w{i}.uid" for i in w) + ")"
    joins = f"(SELECT * FROM {src} WHERE win = {w[0]}) w{w[0]}"
    for k, i in enumerate(w[1:], 1):
        prev = "COALESCE(" + ", ".join(f"w{j}.uid" for j in w[:k]) + ")" if k > 1 else f"w{w[0]}.uid"
        joins += f" FULL JOIN (SELECT * FROM {src} WHERE win = {i}) w{i} ON w{i}.uid = {prev}"
    joins += f" LEFT JOIN (SELECT * FROM {src} WHERE win = {cal.label.index}) wl ON wl.uid = {uid}"
    cols = [f"{uid} AS uid"]
    for i, suf in zip(w, s):
        for m in measures:
            cols.append(f"COALESCE(w{i}.{m}, 0) AS {m}_{suf}")
    recent = "COALESCE(" + ", ".join(f"w{i}.{last}" for i in reversed(w)) + ")"
    cols.append(f"CAST(date_diff('day', {recent}, DATE '{cal.cutoff}') AS BIGINT) AS {days_col}")
    cols.append(f"wl.uid IS NULL AS {label_col}")
    return f"SELECT {', '.join(cols)} FROM {joins}"


def play_wide_sql(cal: Calendar = DEFAULT_CALENDAR) -> str:
    return _wide_sql(cal, "pwf", ["play_freq", "play_perc", "play_songs", "play_singers", "play_sum"],
                     "last_play", "play_label", "days_from_lastplay")


def download_wide_sql(cal: Calendar = DEFAULT_CALENDAR) -> str:
    return _wide_sql(cal, "dwf", ["down_freq", "down_singers"], "last_down", "down_label", "days_from_lastdown")


def joined_sql(cal: Calendar = DEFAULT_CALENDAR, round_perc: bool = False) -> str:
    """CTE `joined`: play_df LEFT JOIN down_df, with download defaults."""
    s = [x.suffix for x in cal.observation]
    pcols = []
    for suf in s:
        for m in ["play_freq", "play_perc", "play_songs", "play_singers", "play_sum"]:
            e = f"A.{m}_{suf}"
            if m == "play_perc" and round_perc:
                e = f"round({e}, 6)"
            pcols.append(f"{e} AS {m}_{suf}")
    dcols = [f"COALESCE(B.{m}_{suf}, 0) AS {m}_{suf}" for suf in s for m in ["down_freq", "down_singers"]]
    return f"""
play_df AS ({play_wide_sql(cal)}),
down_df AS ({download_wide_sql(cal)}),
joined AS (
  SELECT A.uid, {', '.join(pcols)}, A.days_from_lastplay, {', '.join(dcols)},
         COALESCE(B.days_from_lastdown, {cal.no_download_recency}) AS days_from_lastdown,
         A.play_label, B.down_label, A.play_label AND COALESCE(B.down_label, TRUE) AS label
  FROM play_df A LEFT JOIN down_df B ON A.uid = B.uid)"""


def churn_table_sql(cal: Calendar = DEFAULT_CALENDAR) -> str:
    cols = ", ".join(["uid"] + table_features(cal) + ["label"])
    return f"WITH {events_sql(cal)}, {joined_sql(cal, round_perc=True)} SELECT {cols} FROM joined"


def trimmed_sql(cal: Calendar = DEFAULT_CALENDAR, inclusive: bool = False) -> str:
    feats = table_features(cal)
    op = "<=" if inclusive else "<"
    q = ", ".join(f"quantile_cont({f}, 0.99) AS q_{f}" for f in feats)
    cond = " AND ".join(f"t.{f} {op} q.q_{f}" for f in feats)
    cols = ", ".join(f"t.{c}" for c in ["uid"] + feats + ["label"])
    return (f"WITH {events_sql(cal)}, {joined_sql(cal, round_perc=True)}, "
            f"t AS (SELECT * FROM joined), q AS (SELECT {q} FROM t) "
            f"SELECT {cols} FROM t, q WHERE {cond}")


WITH_EVENTS = f"WITH {events_sql()}"
ASSIGN_WINDOWS_SQL = f"""{WITH_EVENTS}
SELECT 'play' AS kind, uid, event_date, win AS "window", song_id, singer, play_time, song_length FROM plays WHERE win IS NOT NULL
UNION ALL
SELECT 'down', uid, event_date, win, song_id, singer, NULL, NULL FROM downs WHERE win IS NOT NULL"""
PLAY_WINDOW_FEATURES_SQL = f"{WITH_EVENTS} SELECT * RENAME (win AS \"window\") FROM pwf"
DOWNLOAD_WINDOW_FEATURES_SQL = f"{WITH_EVENTS} SELECT * RENAME (win AS \"window\") FROM dwf"
_KIND_EVENTS = """ev AS (SELECT 'play' AS kind, uid, event_date, win FROM plays WHERE win IS NOT NULL
                 UNION ALL SELECT 'down', uid, event_date, win FROM downs WHERE win IS NOT NULL)"""
OBSERVED_USERS_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS}
SELECT kind, uid, bool_or(win = 1) AS in_1st, bool_or(win = 2) AS in_2nd, bool_or(win = 3) AS in_3rd
FROM ev WHERE win IN (1, 2, 3) GROUP BY kind, uid"""
LABEL_WINDOW_JOIN_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS},
obs AS (SELECT DISTINCT kind, uid FROM ev WHERE win IN (1, 2, 3)),
lab AS (SELECT DISTINCT kind, uid FROM ev WHERE win = 4)
SELECT o.kind, o.uid, l.uid IS NOT NULL AS active_4th FROM obs o LEFT JOIN lab l ON o.kind = l.kind AND o.uid = l.uid"""
RECENCY_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS}
SELECT kind, uid, CAST(date_diff('day', max(event_date), DATE '2017-05-01') AS BIGINT) AS days_from_last
FROM ev WHERE win IN (1, 2, 3) GROUP BY kind, uid"""
PLAY_WIDE_SQL = f"{WITH_EVENTS} {play_wide_sql()}"
DOWNLOAD_WIDE_SQL = f"{WITH_EVENTS} {download_wide_sql()}"
JOIN_ACTIVITY_TABLES_SQL = (f"WITH {events_sql()}, {joined_sql()} SELECT uid, "
                            + ", ".join(table_features()) + ", play_label, down_label FROM joined")
INACTIVITY_FLAGS_SQL = f"WITH {events_sql()}, {joined_sql()} SELECT uid, play_label, down_label FROM joined"
CHURN_LABEL_SQL = f"WITH {events_sql()}, {joined_sql()} SELECT uid, label FROM joined"
CHURN_LABEL_ANY_ACTIVITY_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS}
SELECT uid, NOT bool_or(win = 4) AS label FROM ev GROUP BY uid HAVING bool_or(kind = 'play' AND win IN (1, 2, 3))"""
CHURN_TABLE_SQL = churn_table_sql()
OUTLIER_TRIM_SQL = trimmed_sql()
OUTLIER_TRIM_INCLUSIVE_SQL = trimmed_sql(inclusive=True)

DAILY_ACTIVITY_SQL = f"""{WITH_EVENTS}
SELECT 'play' AS kind, event_date, count(*) AS events, count(DISTINCT uid) AS users FROM plays GROUP BY event_date
UNION ALL
SELECT 'down', event_date, count(*), count(DISTINCT uid) FROM downs GROUP BY event_date"""
WINDOW_ACTIVITY_TOTALS_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS}
SELECT kind, win AS "window", count(*) AS events, count(DISTINCT uid) AS users FROM ev GROUP BY kind, win"""
COHORT_RETENTION_SQL = f"""{WITH_EVENTS},
pw AS (SELECT DISTINCT uid, win FROM plays WHERE win IS NOT NULL),
coh AS (SELECT uid, min(win) AS cohort FROM pw GROUP BY uid),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM coh GROUP BY cohort),
grid AS (SELECT s.cohort, w.win, s.cohort_users FROM sizes s, (SELECT unnest([1, 2, 3, 4]) AS win) w
         WHERE w.win >= s.cohort)
SELECT g.cohort, g.win AS "window", g.cohort_users, count(pw.uid) AS active_users, count(pw.uid) / g.cohort_users AS share
FROM grid g LEFT JOIN coh c ON c.cohort = g.cohort LEFT JOIN pw ON pw.uid = c.uid AND pw.win = g.win
GROUP BY g.cohort, g.win, g.cohort_users"""
ACTIVITY_PATTERN_COUNTS_SQL = f"""{WITH_EVENTS}, {_KIND_EVENTS},
u AS (SELECT uid,
        concat_ws('', {', '.join(f"CASE WHEN bool_or(kind = 'play' AND win = {i}) THEN '1' ELSE '0' END" for i in (1, 2, 3, 4))}) AS play_pattern,
        concat_ws('', {', '.join(f"CASE WHEN bool_or(kind = 'down' AND win = {i}) THEN '1' ELSE '0' END" for i in (1, 2, 3, 4))}) AS down_pattern
      FROM ev GROUP BY uid)
SELECT play_pattern, down_pattern, count(*) AS users FROM u GROUP BY play_pattern, down_pattern"""


def _unpivot(src: str, cal: Calendar = DEFAULT_CALENDAR, keep: str = "label") -> str:
    return " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, {keep} FROM {src}"
                              for f in table_features(cal))


_CT = f"WITH {events_sql()}, {joined_sql(round_perc=True)}, ct AS (SELECT * FROM joined)"
FEATURE_MEANS_BY_LABEL_SQL = f"""{_CT}, l AS ({_unpivot('ct')})
SELECT feature, label, count(*) AS users, avg(value) AS mean FROM l GROUP BY feature, label"""
FEATURE_LABEL_CORRELATION_SQL = f"""{_CT}, l AS ({_unpivot('ct')})
SELECT feature, CASE WHEN stddev_pop(value) = 0 OR stddev_pop(CAST(label AS DOUBLE)) = 0 THEN NULL
                     ELSE corr(value, CAST(label AS DOUBLE)) END AS correlation FROM l GROUP BY feature"""
FEATURE_SUMMARY_SQL = f"""{_CT}, l AS ({_unpivot('ct')})
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       max(value) AS max, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.025) AS p2_5,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.975) AS p97_5, quantile_cont(value, 0.99) AS p99
FROM l GROUP BY feature"""

_SCORED = f"""{_CT}, s AS (SELECT uid, label AS actual, days_from_lastplay / 33.0 AS score,
                               days_from_lastplay / 33.0 > 0.5 AS prediction FROM ct),
c AS (SELECT count(*) FILTER (WHERE actual AND prediction) AS tp, count(*) FILTER (WHERE NOT actual AND prediction) AS fp,
             count(*) FILTER (WHERE NOT actual AND NOT prediction) AS tn, count(*) FILTER (WHERE actual AND NOT prediction) AS fn
      FROM s)"""
CLASSIFICATION_METRICS_SQL = f"""{_SCORED},
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m"""
AUC_FROM_LABELS_SQL = f"""{_SCORED}
SELECT CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc_labels FROM c"""
AUC_FROM_SCORES_SQL = f"""{_SCORED},
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w,
                 count(*) AS np FROM s p, s n WHERE p.actual AND NOT n.actual)
SELECT CASE WHEN np = 0 THEN NULL ELSE w / np END AS auc FROM pairs"""
CONFUSION_MATRIX_SQL = f"""{_SCORED}
SELECT a.actual, b.prediction, count(s.uid) AS rows
FROM (SELECT unnest([false, true]) AS actual) a, (SELECT unnest([false, true]) AS prediction) b
LEFT JOIN s ON s.actual = a.actual AND s.prediction = b.prediction GROUP BY a.actual, b.prediction"""
ROC_CURVE_SQL = f"""{_SCORED},
t AS (SELECT DISTINCT score AS threshold FROM s),
tot AS (SELECT count(*) FILTER (WHERE actual) AS p, count(*) FILTER (WHERE NOT actual) AS n FROM s)
SELECT t.threshold,
       CASE WHEN tot.n = 0 THEN NULL ELSE (SELECT count(*) FROM s WHERE NOT actual AND score >= t.threshold) / tot.n END AS fpr,
       CASE WHEN tot.p = 0 THEN NULL ELSE (SELECT count(*) FROM s WHERE actual AND score >= t.threshold) / tot.p END AS tpr
FROM t, tot"""

MANIFEST_SCAN_SQL = f"SELECT {_strip('entry')} AS url FROM log_manifest WHERE {_strip('entry')} <> ''"
MANIFEST_BY_KIND_SQL = f"""WITH m AS ({MANIFEST_SCAN_SQL})
SELECT url, 'play' AS kind FROM m WHERE contains(url, '_play')
UNION ALL SELECT url, 'down' FROM m WHERE contains(url, '_down')"""
MANIFEST_BY_DATE_SQL = f"""WITH k AS ({MANIFEST_BY_KIND_SQL}), d AS (SELECT url, kind, {_file_date('url')} AS file_date FROM k)
SELECT url, kind, file_date, {_window_case('file_date', DEFAULT_CALENDAR)} AS win FROM d
WHERE file_date BETWEEN DATE '2017-03-29' AND DATE '2017-05-12'"""


def _shifted_calendar() -> Calendar:
    return Calendar.from_ranges(
        observation=[("2017-04-03", "2017-04-12"), ("2017-04-13", "2017-04-22"), ("2017-04-23", "2017-05-02")],
        label=("2017-05-03", "2017-05-12"), cutoff="2017-05-03", no_download_recency=60)


CHURN_FEATURES_CUSTOM_WINDOWS_SQL = trimmed_sql(_shifted_calendar())

_FEATS = table_features()
_P99 = ", ".join(f"quantile_cont({f}, 0.99) AS q_{f}" for f in _FEATS)
OUTLIER_MASK_SQL = (f"{_CT}, q AS (SELECT {_P99} FROM ct) SELECT ct.uid, "
                    + ", ".join(f"CASE WHEN ct.{f} < q.q_{f} THEN ct.{f} END AS {f}" for f in _FEATS)
                    + ", ct.label FROM ct, q")

_TRIMMED = (f"WITH {events_sql()}, {joined_sql(round_perc=True)}, t AS (SELECT * FROM joined), "
            f"q AS (SELECT {', '.join(f'quantile_cont({f}, 0.99) AS q_{f}' for f in _FEATS)} FROM t), "
            f"tr AS (SELECT t.* FROM t, q WHERE {' AND '.join(f't.{f} < q.q_{f}' for f in _FEATS)})")
_CAP_COLS = ("play_sum_1st", "play_sum_2nd", "play_sum_3rd")
_LOG_COLS = ("play_freq_1st", "play_freq_2nd", "play_freq_3rd", "play_songs_3rd", "play_singers_3rd",
             "down_singers_1st", "down_singers_2nd", "down_singers_3rd")


def _capped(f: str) -> str:
    return f"CASE WHEN {f} > 475000 THEN 475000 ELSE {f} END" if f in _CAP_COLS else f


def _logged(f: str) -> str:
    if f in _LOG_COLS:
        return f"CASE WHEN {f} = 0 THEN -1.0 ELSE ln({f}) END"
    return _capped(f)


CAP_VALUES_SQL = f"{_TRIMMED} SELECT uid, " + ", ".join(f"{_capped(f)} AS {f}" for f in _FEATS) + ", label FROM tr"
LOG_TRANSFORM_SQL = (f"{_TRIMMED} SELECT uid, " + ", ".join(f"{_logged(f)} AS {f}" for f in _FEATS)
                     + ", label FROM tr")
STANDARDIZE_SQL = (f"{_TRIMMED}, lg AS (SELECT uid, " + ", ".join(f"CAST({_logged(f)} AS DOUBLE) AS {f}" for f in _FEATS)
                   + ", label FROM tr), st AS (SELECT "
                   + ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in _FEATS)
                   + " FROM lg) SELECT uid, "
                   + ", ".join(f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in _FEATS)
                   + ", label FROM lg, st")
NAIVE_BAYES_SQL = (f"{_TRIMMED}, lg AS (SELECT uid, " + ", ".join(f"CAST({_logged(f)} AS DOUBLE) AS {f}" for f in _FEATS)
                   + ", label FROM tr), mm AS (SELECT "
                   + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in _FEATS)
                   + " FROM lg), sc AS (SELECT label, "
                   + ", ".join(f"CASE WHEN hi_{f} = lo_{f} THEN 0.0 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS {f}"
                               for f in _FEATS)
                   + " FROM lg, mm), sums AS (SELECT label, count(*) AS rows, "
                   + ", ".join(f"sum({f}) AS s_{f}" for f in _FEATS)
                   + " FROM sc GROUP BY label), tot AS (SELECT sum(rows) AS n FROM sums), long AS ("
                   + " UNION ALL ".join(f"SELECT label, '{f}' AS feature, s_{f} AS s, rows FROM sums" for f in _FEATS)
                   + "), ctot AS (SELECT label, sum(s) AS sc FROM long GROUP BY label) "
                   "SELECT l.label, l.feature, ln((l.s + 0.5) / (c.sc + 23 * 0.5)) AS log_prob, "
                   "ln(l.rows / tot.n) AS log_prior FROM long l JOIN ctot c ON l.label = c.label, tot")
CLASSIFICATION_REPORT_SQL = f"""{_SCORED},
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
                CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
                tp + fn AS s1, tn + fp AS s0 FROM r)
SELECT 'false' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT 'true', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f1_0 * s0 + f1_1 * s1) / (s0 + s1), s0 + s1 FROM f"""

CHURN_BY_DEVICE_SQL = f"""{_CT},
per AS (SELECT uid, device, count(*) AS plays FROM plays WHERE win IN (1, 2, 3) GROUP BY uid, device),
ranked AS (SELECT uid, device, row_number() OVER (PARTITION BY uid ORDER BY plays DESC, device) AS r FROM per),
dev AS (SELECT uid, device FROM ranked WHERE r = 1)
SELECT COALESCE(dev.device, '') AS device, count(*) AS listeners, count(*) FILTER (WHERE ct.label) AS churned,
       count(*) FILTER (WHERE ct.label) / count(*) AS churn_share
FROM ct LEFT JOIN dev ON ct.uid = dev.uid GROUP BY COALESCE(dev.device, '')"""

SINGER_LOYALTY_SQL = f"""{WITH_EVENTS},
per AS (SELECT uid, win, singer, count(*) AS n FROM plays WHERE win IS NOT NULL GROUP BY uid, win, singer)
SELECT uid, win AS "window", CAST(sum(n) AS BIGINT) AS plays, count(*) AS singers, max(n) / sum(n) AS top_singer_share
FROM per GROUP BY uid, win"""

DOWNLOAD_FOLLOW_THROUGH_SQL = f"""{WITH_EVENTS},
pairs AS (SELECT uid, song_id, min(event_date) AS day, arg_min(win, event_date) AS win
          FROM downs WHERE win IS NOT NULL GROUP BY ALL),
matched AS (SELECT p.uid, p.song_id, p.win, p.day, list(q.event_date) FILTER (q.event_date IS NOT NULL) AS played
            FROM pairs p LEFT JOIN (SELECT * FROM plays WHERE win IS NOT NULL) q
            ON p.uid = q.uid AND p.song_id = q.song_id GROUP BY ALL)
SELECT win AS "window", count(*) AS pairs, count(*) FILTER (list_min(played) < day) AS played_before,
       count(*) FILTER (list_contains(played, day)) AS played_same_day,
       count(*) FILTER (list_max(played) > day) AS played_after, count(*) FILTER (played IS NULL) AS never_played
FROM matched GROUP BY win"""

BOTH_LOGS_SQL = """(SELECT 'play' AS kind, file_url, line_no, ingested_at, line FROM play_lines
UNION ALL SELECT 'down', file_url, line_no, ingested_at, line FROM download_lines)"""
REPAIR_DOUBLE_LOADS_SQL = f"SELECT DISTINCT * FROM {BOTH_LOGS_SQL} lines"

MISSING_LOG_FILES_SQL = f"""
WITH files AS (SELECT DISTINCT kind, file_url, {_file_date('file_url')} AS day,
                      substr(regexp_extract(file_url, '[^/]*$'), 9) AS source FROM {BOTH_LOGS_SQL} lines),
sources AS (SELECT kind, source, count(*) FILTER (day IS NULL) AS misdated FROM files GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '{DEFAULT_CALENDAR.first_day}', DATE '{DEFAULT_CALENDAR.last_day}',
                                            INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.kind, s.source, d.day, {_window_case('d.day', DEFAULT_CALENDAR)} AS win, s.misdated FROM sources s, days d
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.kind = s.kind AND f.source = s.source AND f.day = d.day)"""
