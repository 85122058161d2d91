"""DuckDB SQL stating what several named queries return, used to test them.

Each statement runs over the landed tables registered as DuckDB views under their own names
(``play_feed``, ``teams``, ``raw_objects``, ``fetch_attempts``). Rounding is done on integers,
``sign(n) * ((2*|n|*10^s + d) // (2*d)) / 10^s``, so it is exactly half away from zero like the
Spark side, and means of stored rounded values are taken over their scaled integers.
"""

from __future__ import annotations

from downfield.schema import PLAYS_COLUMNS, SOURCE_COLUMNS


def _round_ratio(n: str, d: str, s: int) -> str:
    p = 10**s
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * abs(CAST({n} AS HUGEINT)) * {p} + ({d})) // (2 * ({d}))) AS DOUBLE) / {p}.0 END)"
    )


def _mean_rounded(col: str, stored: int, out: int) -> str:
    unit = 10**stored
    n = f"sum(CAST(round({col} * {unit}) AS HUGEINT))"
    d = f"(count({col}) * {unit})"
    return _round_ratio(n, d, out)


def _exact_mean(col: str, out: int) -> str:
    n = f"sum(CAST(round({col} * 1000000000) AS HUGEINT))"
    d = f"(count({col}) * 1000000000)"
    return _round_ratio(n, d, out)


ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# wallclock text to an instant: ISO shape required, no zone means UTC.
_PARSED_WALLCLOCK = f"""CASE WHEN regexp_full_match(wallclock, '{ISO_DATETIME}') THEN
  TRY_CAST(CASE WHEN regexp_matches(wallclock, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN wallclock ELSE wallclock || 'Z' END
  AS TIMESTAMPTZ) END"""

# Clean plays: keyed rows only; of a play's copies the latest-landed, then the one with the greatest slice key,
# then the one with the greatest values, the text compared last.
_VALUE_ORDER = ", ".join(
    "clock IS NOT NULL DESC, clock.minutes DESC NULLS LAST, clock.seconds DESC NULLS LAST"
    if c == "clock" else f"{c} DESC NULLS LAST"
    for c in [*(c for c in SOURCE_COLUMNS if c != "playText"), "year", "week", "playText"]
)
CLEAN_PLAYS_CTE = f"""
ranked_copies AS (
  SELECT f.*, row_number() OVER (
    PARTITION BY gameId, id ORDER BY landed_at DESC NULLS LAST, team_key DESC NULLS LAST, {_VALUE_ORDER}) AS copy_rank
  FROM play_feed f WHERE gameId IS NOT NULL AND id IS NOT NULL
),
kept_copies AS (SELECT * EXCLUDE (copy_rank) FROM ranked_copies WHERE copy_rank = 1),
clean_plays AS (SELECT * EXCLUDE (year, team_key, landed_at), year AS season FROM kept_copies)
"""


def _tagged_cte(source: str) -> str:
    return f"""
tagged AS (
  SELECT gameId, id, season, week, offense AS team, defense AS opponent, (home = offense) AS is_home,
    yardsGained, ppa, scoring, down, distance,
    CASE WHEN down = 1 AND 2 * yardsGained >= distance THEN true
         WHEN down = 2 AND 10 * yardsGained >= 7 * distance THEN true
         WHEN down IN (3, 4) AND yardsGained >= distance THEN true
         ELSE false END AS is_success,
    (down = 3) AS is_third_down,
    (down = 3 AND yardsGained >= distance) AS is_third_down_conversion,
    (yardsGained >= 20) AS is_big_play
  FROM {source} WHERE down IS NOT NULL AND distance IS NOT NULL
)"""


def _stats_cte(source: str) -> str:
    return _tagged_cte(source) + f""",
totals AS (
  SELECT gameId, season, week, team, opponent, is_home,
    CAST(count(*) AS BIGINT) AS plays,
    CAST(sum(yardsGained) AS BIGINT) AS total_yards,
    CAST(sum(CAST(is_success AS INT)) AS BIGINT) AS successful_plays,
    CAST(sum(CAST(is_third_down AS INT)) AS BIGINT) AS third_down_attempts,
    CAST(sum(CAST(is_third_down_conversion AS INT)) AS BIGINT) AS third_down_conv,
    CAST(sum(CAST(is_big_play AS INT)) AS BIGINT) AS big_plays,
    CAST(sum(CAST(scoring AS INT)) AS BIGINT) AS scoring_plays,
    {_exact_mean("ppa", 4)} AS avg_ppa
  FROM tagged GROUP BY ALL
),
stats AS (
  SELECT gameId, season, week, team, opponent, is_home, plays, total_yards,
    {_round_ratio("total_yards", "plays", 3)} AS yards_per_play,
    {_round_ratio("successful_plays", "plays", 3)} AS success_rate,
    third_down_attempts, third_down_conv,
    {_round_ratio("third_down_conv", "third_down_attempts", 3)} AS third_down_pct,
    big_plays,
    {_round_ratio("big_plays", "plays", 3)} AS big_play_pct,
    scoring_plays, avg_ppa
  FROM totals
)"""


STATS_PREFIX = "WITH " + CLEAN_PLAYS_CTE + "," + _stats_cte("clean_plays")

FOUR_TEAM_MEANS = f"""
  {_mean_rounded("yards_per_play", 3, 2)} AS avg_ypp,
  {_mean_rounded("success_rate", 3, 3)} AS avg_success_rate,
  {_mean_rounded("third_down_pct", 3, 3)} AS avg_3rd_pct,
  {_mean_rounded("avg_ppa", 4, 4)} AS avg_ppa"""

FOUR_LEAGUE_MEANS = f"""
  {_mean_rounded("yards_per_play", 3, 2)} AS league_avg_ypp,
  {_mean_rounded("success_rate", 3, 3)} AS league_success_rate,
  {_mean_rounded("third_down_pct", 3, 3)} AS league_3rd_pct,
  {_mean_rounded("avg_ppa", 4, 4)} AS league_avg_ppa"""

TEAM_GAME_STATS_SQL = STATS_PREFIX + "\nSELECT * FROM stats"

TEAM_GAME_STATS_RAW_COPIES_SQL = (
    "WITH raw_plays AS (SELECT * EXCLUDE (year), year AS season FROM play_feed),"
    + _stats_cte("raw_plays")
    + "\nSELECT * FROM stats"
)

TAGGED_SCRIMMAGE_PLAYS_SQL = "WITH " + CLEAN_PLAYS_CTE + "," + _tagged_cte("clean_plays") + "\nSELECT * FROM tagged"

TEAM_SEASON_OFFENSE_SQL = STATS_PREFIX + f"""
SELECT team, season, {FOUR_TEAM_MEANS}, CAST(count(*) AS BIGINT) AS games
FROM stats GROUP BY team, season"""

SEASON_TRENDS_SQL = STATS_PREFIX + f"""
SELECT season, {FOUR_LEAGUE_MEANS}, CAST(sum(plays) AS BIGINT) AS total_plays
FROM stats GROUP BY season"""

TOP_GAMES_SQL = STATS_PREFIX + """
SELECT gameId, team, opponent, season, week, yards_per_play, total_yards, plays, avg_ppa
FROM stats ORDER BY yards_per_play DESC NULLS LAST, gameId ASC NULLS FIRST, team ASC NULLS FIRST LIMIT 10"""

THIRD_DOWN_BY_TEAM_SQL = STATS_PREFIX + f"""
SELECT team, {_mean_rounded("third_down_pct", 3, 3)} AS avg_3rd_pct,
  CAST(sum(third_down_conv) AS BIGINT) AS total_conversions,
  CAST(sum(third_down_attempts) AS BIGINT) AS total_attempts, CAST(count(*) AS BIGINT) AS games
FROM stats WHERE third_down_attempts > 0 GROUP BY team"""

HOME_AWAY_SPLIT_SQL = STATS_PREFIX + f"""
SELECT is_home, {FOUR_TEAM_MEANS}, CAST(count(*) AS BIGINT) AS games
FROM stats GROUP BY is_home"""

BIG_PLAY_LEADERS_SQL = STATS_PREFIX + f"""
SELECT team, season, {_mean_rounded("big_play_pct", 3, 3)} AS avg_big_play_pct,
  CAST(sum(big_plays) AS BIGINT) AS total_big_plays, CAST(count(*) AS BIGINT) AS games
FROM stats GROUP BY team, season
ORDER BY avg_big_play_pct DESC NULLS LAST, team ASC NULLS FIRST, season ASC NULLS FIRST LIMIT 20"""

LEAGUE_AVERAGES_SQL = STATS_PREFIX + f"""
SELECT {_mean_rounded("yards_per_play", 3, 2)} AS avg_ypp,
  {_mean_rounded("success_rate", 3, 3)} AS avg_success_rate,
  {_mean_rounded("third_down_pct", 3, 3)} AS avg_3rd_pct,
  {_mean_rounded("big_play_pct", 3, 3)} AS avg_big_play_pct,
  {_mean_rounded("avg_ppa", 4, 4)} AS avg_ppa
FROM stats"""

TEAM_SEASON_REPORT_CARD_SQL = STATS_PREFIX + f"""
SELECT team, season, CAST(count(*) AS BIGINT) AS games,
  {_mean_rounded("yards_per_play", 3, 2)} AS avg_ypp,
  {_mean_rounded("success_rate", 3, 3)} AS avg_success_rate,
  {_mean_rounded("third_down_pct", 3, 3)} AS avg_3rd_pct,
  {_mean_rounded("big_play_pct", 3, 3)} AS avg_big_play_pct,
  {_mean_rounded("avg_ppa", 4, 4)} AS avg_ppa,
  CAST(sum(plays) AS BIGINT) AS total_plays, CAST(sum(total_yards) AS BIGINT) AS total_yards,
  CAST(sum(third_down_attempts) AS BIGINT) AS total_third_down_attempts,
  CAST(sum(third_down_conv) AS BIGINT) AS total_third_down_conv,
  CAST(sum(big_plays) AS BIGINT) AS total_big_plays
FROM stats GROUP BY team, season"""

CONFERENCE_OFFENSE_SUMMARY_SQL = STATS_PREFIX + f""",
team_conf AS (SELECT team, any_value(conference) AS conference FROM teams GROUP BY team)
SELECT s.season, c.conference, CAST(count(DISTINCT s.team) AS BIGINT) AS teams, CAST(count(*) AS BIGINT) AS games,
  {_mean_rounded("s.yards_per_play", 3, 2)} AS avg_ypp,
  {_mean_rounded("s.success_rate", 3, 3)} AS avg_success_rate,
  {_mean_rounded("s.third_down_pct", 3, 3)} AS avg_3rd_pct,
  {_mean_rounded("s.avg_ppa", 4, 4)} AS avg_ppa
FROM stats s LEFT JOIN team_conf c ON s.team = c.team GROUP BY s.season, c.conference"""

LISTED_TEAM_SEASON_TRENDS_SQL = STATS_PREFIX + f"""
SELECT season, {FOUR_LEAGUE_MEANS}, CAST(sum(plays) AS BIGINT) AS total_plays
FROM stats WHERE team IN (SELECT team FROM teams WHERE is_listed) GROUP BY season"""

SAMPLE_GAME_STATS_SQL = STATS_PREFIX + """
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM stats) AS total FROM stats
ORDER BY season NULLS FIRST, week NULLS FIRST, team NULLS FIRST, gameId NULLS FIRST,
  opponent NULLS FIRST, is_home NULLS FIRST LIMIT 10"""

PARTITION_COUNTS_SQL = "WITH " + CLEAN_PLAYS_CTE + """
SELECT season, week, CAST(count(*) AS BIGINT) AS plays FROM clean_plays GROUP BY season, week"""

SAMPLE_PLAYS_SQL = "WITH " + CLEAN_PLAYS_CTE + """
SELECT season, week, gameId, id, offense, defense, playType, yardsGained, ppa,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_plays) AS total
FROM clean_plays ORDER BY season, week, gameId, id LIMIT 5"""

DUPLICATE_PLAYS_SQL = """
SELECT gameId, id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT team_key) AS BIGINT) AS slices
FROM play_feed WHERE gameId IS NOT NULL AND id IS NOT NULL GROUP BY gameId, id HAVING count(*) > 1"""

STAGE_ROW_COUNTS_SQL = STATS_PREFIX + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM play_feed) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM play_feed WHERE gameId IS NULL OR id IS NULL) AS rejected,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_plays) AS plays,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_plays WHERE down IS NOT NULL AND distance IS NOT NULL) AS scrimmage_plays,
  (SELECT CAST(count(*) AS BIGINT) FROM stats) AS team_games"""

COVERAGE_SUMMARY_SQL = STATS_PREFIX + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM clean_plays) AS plays,
  (SELECT CAST(count(*) AS BIGINT) FROM stats) AS team_games,
  (SELECT CAST(count(DISTINCT season) AS BIGINT) FROM clean_plays) AS seasons,
  (SELECT CAST(count(*) AS BIGINT) FROM teams WHERE is_listed) AS listed_teams,
  (SELECT CAST(count(*) AS BIGINT) FROM teams WHERE is_listed AND team IN (
      SELECT offense FROM clean_plays WHERE offense IS NOT NULL
      UNION SELECT defense FROM clean_plays WHERE defense IS NOT NULL)) AS listed_teams_seen"""

SCRIMMAGE_TYPE_AUDIT_SQL = "WITH " + CLEAN_PLAYS_CTE + """
SELECT playType, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE down IS NOT NULL AND distance IS NOT NULL) AS BIGINT) AS scrimmage,
  CAST(count(*) FILTER (WHERE down IS NOT NULL AND distance IS NOT NULL AND down = 0) AS BIGINT) AS down_zero,
  CAST(count(*) FILTER (WHERE ppa IS NULL) AS BIGINT) AS ppa_nulls
FROM clean_plays GROUP BY playType"""

WALLCLOCK_PARSE_FAILURES_SQL = "WITH " + CLEAN_PLAYS_CTE + f""",
texts AS (SELECT season, week, wallclock AS t,
  coalesce(regexp_full_match(wallclock, '{ISO_DATETIME}'), false) AS readable FROM clean_plays)
SELECT season, week, CAST(count(*) AS BIGINT) AS plays,
  CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE t IS NOT NULL AND NOT readable) AS BIGINT) AS unreadable,
  CAST(count(*) FILTER (WHERE readable AND regexp_matches(t, '[+-]\\d{{2}}(:?\\d{{2}})?$')) AS BIGINT) AS with_offset
FROM texts GROUP BY season, week"""

REQUEST_GRID_SQL = """
SELECT CAST(y.range AS INTEGER) AS year, CAST(w.range AS INTEGER) AS week, t.team,
  replace(t.team, ' ', '_') AS team_key,
  printf('raw/year=%d/week=%d/%s_plays.json', y.range, w.range, replace(t.team, ' ', '_')) AS path
FROM teams t, range(2021, 2026) y, range(1, 16) w WHERE t.is_listed"""

_GRID_CTE = "WITH grid AS (" + REQUEST_GRID_SQL + ")"

PENDING_REQUESTS_SQL = _GRID_CTE + """
SELECT * FROM grid WHERE path NOT IN (SELECT path FROM raw_objects)"""

LIST_LANDED_SLICES_SQL = r"""
SELECT CAST(regexp_extract(path, '^raw/year=(\d+)/week=(\d+)/([^/]+)_plays\.json$', 1) AS INTEGER) AS year,
  CAST(regexp_extract(path, '^raw/year=(\d+)/week=(\d+)/([^/]+)_plays\.json$', 2) AS INTEGER) AS week,
  regexp_extract(path, '^raw/year=(\d+)/week=(\d+)/([^/]+)_plays\.json$', 3) AS team_key,
  bytes
FROM raw_objects WHERE regexp_full_match(path, '^raw/year=(\d+)/week=(\d+)/([^/]+)_plays\.json$')"""

_OUTCOME_CTE = _GRID_CTE + """,
last AS (
  SELECT year, week, team, http_status, n_plays FROM (
    SELECT *, row_number() OVER (PARTITION BY year, week, team
      ORDER BY attempted_at DESC NULLS LAST, attempt_id DESC NULLS LAST) AS rk FROM fetch_attempts) WHERE rk = 1
),
per_slice AS (
  SELECT g.year, g.week, g.team, g.team_key, g.path,
    g.path IN (SELECT path FROM raw_objects) AS stored,
    l.http_status AS last_status, l.n_plays AS last_n_plays, l.team IS NOT NULL AS attempted
  FROM grid g LEFT JOIN last l ON g.year = l.year AND g.week = l.week AND g.team = l.team
),
outcomes AS (
  SELECT *, CASE WHEN stored THEN 'skipped' WHEN NOT attempted THEN 'not_attempted'
    WHEN last_status IS NULL OR last_status = 429 OR last_status BETWEEN 500 AND 599 THEN 'failed'
    WHEN last_status <> 200 THEN 'empty' WHEN coalesce(last_n_plays, 0) <= 0 THEN 'empty'
    ELSE 'success' END AS outcome FROM per_slice
)"""

INGEST_OUTCOMES_SQL = _OUTCOME_CTE + """
SELECT o.outcome, CAST(count(p.outcome) AS BIGINT) AS slices
FROM (VALUES ('skipped'), ('not_attempted'), ('failed'), ('empty'), ('success')) o(outcome)
LEFT JOIN outcomes p ON p.outcome = o.outcome GROUP BY o.outcome"""

RECONCILE_FETCH_WITH_LANDED_SQL = _OUTCOME_CTE + """,
landed AS (
  SELECT year, week, team_key, CAST(count(*) AS BIGINT) AS feed_rows,
    CAST(count(DISTINCT CASE WHEN gameId IS NOT NULL AND id IS NOT NULL THEN (gameId, id) END) AS BIGINT) AS distinct_plays
  FROM play_feed GROUP BY ALL
)
SELECT o.year, o.week, o.team, o.last_status, o.last_n_plays, o.stored,
  coalesce(l.feed_rows, 0) AS feed_rows, coalesce(l.distinct_plays, 0) AS distinct_plays,
  (o.stored <> (coalesce(l.feed_rows, 0) > 0)) OR coalesce(o.last_status = 200 AND o.last_n_plays IS NOT NULL
    AND o.last_n_plays <> coalesce(l.distinct_plays, 0), false) AS mismatch
FROM outcomes o LEFT JOIN landed l ON o.year = l.year AND o.week = l.week AND o.team_key = l.team_key"""


LATE_LANDED_SLICES_SQL = f"""
WITH per_slice AS (
  SELECT year, week, team_key, landed_at,
    max({_PARSED_WALLCLOCK}) AS last_play_at,
    CAST(count(*) AS BIGINT) AS rows
  FROM play_feed GROUP BY year, week, team_key, landed_at
)
SELECT year, week, team_key, landed_at, last_play_at,
  round((epoch_us(landed_at) - epoch_us(last_play_at)) / 86400000000.0, 3) AS lag_days, rows
FROM per_slice WHERE round((epoch_us(landed_at) - epoch_us(last_play_at)) / 86400000000.0, 3) >= 30"""


def _null_rates_sql() -> str:
    parts = []
    for i, c in enumerate(PLAYS_COLUMNS):
        value = "parsed_wallclock" if c == "wallclock" else f'"{c}"'
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({value}) AS BIGINT) AS nulls, "
            f"CASE WHEN count(*) > 0 THEN (count(*) - count({value})) / count(*) END AS null_fraction FROM typed"
        )
    return (
        "WITH " + CLEAN_PLAYS_CTE + f", typed AS (SELECT *, {_PARSED_WALLCLOCK} AS parsed_wallclock FROM clean_plays)\n"
        + "\nUNION ALL\n".join(parts)
    )


NULL_RATES_SQL = _null_rates_sql()


DRIVE_RESULTS_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY gameId, driveId ORDER BY playNumber NULLS LAST, id) AS place,
    count(*) OVER (PARTITION BY gameId, driveId) AS plays
  FROM clean_plays WHERE down IS NOT NULL AND distance IS NOT NULL AND driveId IS NOT NULL
)
SELECT gameId, driveId, max(season) FILTER (place = 1) AS season, max(week) FILTER (place = 1) AS week,
  max(offense) FILTER (place = 1) AS team, max(defense) FILTER (place = 1) AS opponent,
  max(period) FILTER (place = 1) AS start_period, max(yardsToGoal) FILTER (place = 1) AS start_yards_to_goal,
  count(*) AS plays, CAST(sum(yardsGained) AS BIGINT) AS yards,
  count(*) FILTER ((down = 1 AND 2 * yardsGained >= distance) OR (down = 2 AND 10 * yardsGained >= 7 * distance)
    OR (down IN (3, 4) AND yardsGained >= distance)) AS successes,
  coalesce(bool_or(scoring), false) AS scored, max(playType) FILTER (place = plays) AS last_play_type
FROM placed GROUP BY gameId, driveId
"""

# Every ratio that occurs on a down is tried on all of the down's plays.
SUCCESS_THRESHOLDS_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
usable AS (
  SELECT down, CAST(yardsGained AS DOUBLE) / distance AS ratio, ppa > 0 AS good FROM clean_plays
  WHERE down BETWEEN 1 AND 4 AND distance > 0 AND yardsGained IS NOT NULL AND ppa IS NOT NULL AND NOT isnan(ppa)
),
tried AS (
  SELECT t.down, t.ratio, count(*) FILTER ((u.ratio >= t.ratio) = u.good) AS agreeing
  FROM (SELECT DISTINCT down, ratio FROM usable) t JOIN usable u ON u.down = t.down GROUP BY t.down, t.ratio
),
best AS (SELECT *, row_number() OVER (PARTITION BY down ORDER BY agreeing DESC, ratio) AS place FROM tried),
in_use AS (
  SELECT down, count(*) AS plays, [0.5, 0.7, 1.0, 1.0][down]::DOUBLE AS used_threshold,
    count(*) FILTER ((ratio >= [0.5, 0.7, 1.0, 1.0][down]::DOUBLE) = good) AS agreeing
  FROM usable GROUP BY down
)
SELECT i.down, i.plays, i.used_threshold, i.agreeing / i.plays AS used_agreement,
  b.ratio AS best_threshold, b.agreeing / i.plays AS best_agreement
FROM in_use i JOIN best b ON b.down = i.down AND b.place = 1
"""


def oracle_statements() -> dict[str, str]:
    """Query name to DuckDB SQL for every query stated here."""
    return {
        "build_team_game_stats": TEAM_GAME_STATS_SQL,
        "team_game_stats_raw_copies": TEAM_GAME_STATS_RAW_COPIES_SQL,
        "tag_scrimmage_plays": TAGGED_SCRIMMAGE_PLAYS_SQL,
        "team_season_offense": TEAM_SEASON_OFFENSE_SQL,
        "season_trends": SEASON_TRENDS_SQL,
        "top_games": TOP_GAMES_SQL,
        "third_down_by_team": THIRD_DOWN_BY_TEAM_SQL,
        "home_away_split": HOME_AWAY_SPLIT_SQL,
        "big_play_leaders": BIG_PLAY_LEADERS_SQL,
        "league_averages": LEAGUE_AVERAGES_SQL,
        "team_season_report_card": TEAM_SEASON_REPORT_CARD_SQL,
        "conference_offense_summary": CONFERENCE_OFFENSE_SUMMARY_SQL,
        "listed_team_season_trends": LISTED_TEAM_SEASON_TRENDS_SQL,
        "request_grid": REQUEST_GRID_SQL,
        "pending_requests": PENDING_REQUESTS_SQL,
        "list_landed_slices": LIST_LANDED_SLICES_SQL,
        "ingest_outcomes": INGEST_OUTCOMES_SQL,
        "reconcile_fetch_with_landed": RECONCILE_FETCH_WITH_LANDED_SQL,
        "late_landed_slices": LATE_LANDED_SLICES_SQL,
        "drive_results": DRIVE_RESULTS_SQL,
        "calibrate_success_thresholds": SUCCESS_THRESHOLDS_SQL,
    }
