"""The same results stated as DuckDB SQL over the raw tables.

Each statement reads the raw tables under their own names (all text, as
delivered) and restates the cleaning rules and the job in plain SQL, so the
Spark jobs can be checked against an independent formulation.  The statements
assume every table passes its checks, which holds for well-formed snapshots.
"""

from __future__ import annotations

from reelcat.functions.nulls import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"


def _nt(col: str) -> str:
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def _coerce(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({col}, '{_NUM}') AND {d} = floor({d}) "
            f"AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END)")


def _strict_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


def _rating(col: str) -> str:
    r = f"round(TRY_CAST({col} AS DECIMAL(38,18)), 1)"
    return f"(CASE WHEN regexp_full_match({col}, '{_NUM}') AND abs({r}) < 100 THEN CAST({r} AS DECIMAL(3,1)) END)"


def _bool(col: str) -> str:
    w = f"lower(trim({col}))"
    return (f"(CASE WHEN {w} IN ('1','t','true','yes','on') THEN true "
            f"WHEN {w} IN ('0','f','false','no','off') THEN false END)")


def _list(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL OR regexp_full_match({col}, '{_WS}*') THEN NULL ELSE "
            f"list_transform(string_split({col}, ','), lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')) END)")


_TITLE_KEYS = f"(SELECT {_nt('tconst')} FROM title_basics WHERE {_nt('tconst')} IS NOT NULL)"
_NAME_KEYS = f"(SELECT {_nt('nconst')} FROM name_basics WHERE {_nt('nconst')} IS NOT NULL)"

CLEAN = f"""
c_title_basics AS (
  SELECT {_nt('tconst')} AS tconst, {_nt('titleType')} AS titleType,
         coalesce({_nt('primaryTitle')}, 'Unknown Title') AS primaryTitle,
         coalesce({_nt('originalTitle')}, {_nt('primaryTitle')}, 'Unknown Title') AS originalTitle,
         coalesce({_nt('isAdult')} = '1', false) AS isAdult,
         {_coerce(_nt('startYear'))} AS startYear, {_coerce(_nt('endYear'))} AS endYear,
         {_coerce(_nt('runtimeMinutes'))} AS runtimeMinutes, {_list(_nt('genres'))} AS genres
  FROM title_basics),
c_name_basics AS (
  SELECT {_nt('nconst')} AS nconst, coalesce({_nt('primaryName')}, 'Unknown') AS primaryName,
         {_strict_int(_nt('birthYear'))} AS birthYear, {_strict_int(_nt('deathYear'))} AS deathYear,
         coalesce({_list(_nt('primaryProfession'))}, []::VARCHAR[]) AS primaryProfession,
         coalesce({_list(_nt('knownForTitles'))}, []::VARCHAR[]) AS knownForTitles
  FROM name_basics),
c_title_crew AS (
  SELECT {_nt('tconst')} AS tconst, {_list(_nt('directors'))} AS directors, {_list(_nt('writers'))} AS writers
  FROM title_crew),
c_title_episode AS (
  SELECT {_nt('tconst')} AS tconst, {_nt('parentTconst')} AS parentTconst,
         {_coerce(_nt('seasonNumber'))} AS seasonNumber, {_coerce(_nt('episodeNumber'))} AS episodeNumber
  FROM title_episode),
c_title_principals AS (
  SELECT {_nt('tconst')} AS tconst, {_strict_int(_nt('ordering'))} AS ordering, {_nt('nconst')} AS nconst,
         {_nt('category')} AS category, {_nt('job')} AS job, {_nt('characters')} AS characters
  FROM title_principals
  WHERE {_nt('tconst')} IN {_TITLE_KEYS} AND {_nt('nconst')} IN {_NAME_KEYS}),
c_title_ratings AS (
  SELECT {_nt('tconst')} AS tconst, {_rating(_nt('averageRating'))} AS averageRating,
         {_coerce(_nt('numVotes'))} AS numVotes
  FROM title_ratings),
c_title_akas AS (
  SELECT {_nt('titleId')} AS titleId, {_strict_int(_nt('ordering'))} AS ordering,
         coalesce({_nt('title')}, 'Unknown Title') AS title, {_nt('region')} AS region,
         {_nt('language')} AS language, {_list(_nt('types'))} AS types, {_list(_nt('attributes'))} AS attributes,
         {_bool(_nt('isOriginalTitle'))} AS isOriginalTitle
  FROM title_akas WHERE {_nt('titleId')} IN {_TITLE_KEYS}),
popular AS (
  SELECT * FROM c_title_ratings WHERE numVotes >= (SELECT avg(numVotes) FROM c_title_ratings)),
feed AS (
  SELECT tconst, {_rating(_nt('averageRating'))} AS averageRating, {_coerce(_nt('numVotes'))} AS numVotes,
         snapshot_date, received_at FROM rating_feed),
feed_latest AS (
  SELECT tconst, k.a AS averageRating, k.v AS numVotes, k.d AS snapshot_date, k.r AS received_at FROM (
    SELECT tconst, max(struct_pack(d := snapshot_date, r := received_at, v := numVotes, a := averageRating)) AS k
    FROM feed WHERE numVotes IS NOT NULL GROUP BY tconst)),
daily AS (
  SELECT tconst, snapshot_date, numVotes,
         lag(snapshot_date) OVER (PARTITION BY tconst ORDER BY snapshot_date) AS previous_date,
         (numVotes - lag(numVotes) OVER (PARTITION BY tconst ORDER BY snapshot_date))::BIGINT AS vote_gain
  FROM (SELECT tconst, snapshot_date, arg_max(numVotes, struct_pack(r := received_at, v := numVotes)) AS numVotes
        FROM feed WHERE numVotes IS NOT NULL GROUP BY 1, 2))
"""


def _with(select: str) -> str:
    body = select.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {CLEAN.strip()},\n{body[5:]}"
    return f"WITH {CLEAN.strip()}\n{body}"


def _summary(rows: str, key: str, title: str, count_name: str) -> str:
    return (f"SELECT {key}, count(DISTINCT r.{title}) AS {count_name}, avg(p.averageRating)::DOUBLE AS avg_rating, "
            f"sum(p.numVotes)::BIGINT AS total_votes FROM {rows} r JOIN popular p ON r.{title} = p.tconst "
            f"GROUP BY {key}")


STATEMENTS: dict[str, str] = {
    "clean_title_basics": _with("SELECT * FROM c_title_basics"),
    "clean_name_basics": _with("SELECT * FROM c_name_basics"),
    "clean_title_crew": _with("SELECT * FROM c_title_crew"),
    "clean_title_episode": _with("SELECT * FROM c_title_episode"),
    "clean_title_principals": _with("SELECT * FROM c_title_principals"),
    "clean_title_ratings": _with("SELECT * FROM c_title_ratings"),
    "clean_title_akas": _with("SELECT * FROM c_title_akas"),
    "genre_ratings": _with(_summary("(SELECT tconst, unnest(genres) AS genre FROM c_title_basics)", "genre",
                                    "tconst", "num_titles") + " ORDER BY avg_rating DESC, genre"),
    "country_ratings": _with(_summary("(SELECT titleId, region AS country FROM c_title_akas WHERE region IS NOT NULL)",
                                      "country", "titleId", "num_titles") + " ORDER BY avg_rating DESC, country"),
    "original_title_ratings": _with(_summary("c_title_akas", "isOriginalTitle", "titleId", "num_titles")),
    "actor_ratings": _with(f"""
        SELECT s.nconst, n.primaryName AS actor_name, s.num_movies, s.avg_rating, s.total_votes
        FROM ({_summary("(SELECT * FROM c_title_principals WHERE category IN ('actor', 'actress'))", "nconst",
                        "tconst", "num_movies")}) s
        JOIN c_name_basics n ON s.nconst = n.nconst
        WHERE s.num_movies >= 5 ORDER BY avg_rating DESC, nconst"""),
    "director_ratings": _with(f"""
        SELECT s.nconst, n.primaryName AS director_name, s.num_movies, s.avg_rating, s.total_votes
        FROM ({_summary("(SELECT * FROM c_title_principals WHERE category = 'director')", "nconst",
                        "tconst", "num_movies")}) s
        JOIN c_name_basics n ON s.nconst = n.nconst
        WHERE s.num_movies >= 3 ORDER BY avg_rating DESC, nconst"""),
    "top_global_ratings": _with("""
        SELECT b.tconst, b.primaryTitle, b.startYear, b.genres, p.averageRating, p.numVotes
        FROM c_title_basics b JOIN popular p ON b.tconst = p.tconst WHERE b.titleType = 'movie'
        ORDER BY p.averageRating DESC, p.numVotes DESC, b.tconst LIMIT 100"""),
    "rating_histogram": _with("""
        SELECT averageRating, count(*) AS titles, sum(numVotes)::BIGINT AS votes
        FROM c_title_ratings GROUP BY averageRating"""),
    "region_language_matrix": _with("""
        SELECT region, language, count(*) AS rows, count(DISTINCT titleId) AS titles
        FROM c_title_akas GROUP BY region, language"""),
    "credits_by_category": _with("""
        SELECT p.category, b.titleType, count(*) AS credits, count(DISTINCT p.nconst) AS people,
               count(DISTINCT p.tconst) AS titles
        FROM c_title_principals p JOIN c_title_basics b ON p.tconst = b.tconst GROUP BY 1, 2"""),
    "most_credited_people": _with("""
        SELECT c.nconst, n.primaryName, c.credits, c.titles FROM (
          SELECT nconst, count(*) AS credits, count(DISTINCT tconst) AS titles FROM c_title_principals
          GROUP BY nconst ORDER BY credits DESC, nconst LIMIT 100) c
        LEFT JOIN c_name_basics n ON c.nconst = n.nconst ORDER BY c.credits DESC, c.nconst"""),
    "career_span": _with("""
        SELECT p.nconst, min(b.startYear) AS first_year, max(b.startYear) AS last_year,
               max(b.startYear) - min(b.startYear) AS span_years, count(DISTINCT p.tconst) AS titles
        FROM c_title_principals p JOIN c_title_basics b ON p.tconst = b.tconst
        WHERE b.startYear IS NOT NULL GROUP BY p.nconst"""),
    "genre_cooccurrence": _with("""
        WITH g AS (SELECT DISTINCT tconst, unnest(genres) AS genre FROM c_title_basics)
        SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
        FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY 1, 2"""),
    "adult_share_by_genre": _with("""
        WITH g AS (SELECT DISTINCT tconst, isAdult, unnest(genres) AS genre FROM c_title_basics)
        SELECT genre, count(*) AS titles, count(*) FILTER (WHERE isAdult) AS adult_titles,
               (count(*) FILTER (WHERE isAdult))::DOUBLE / count(*) AS adult_share FROM g GROUP BY genre"""),
    "genre_decade_ratings": _with("""
        WITH g AS (SELECT DISTINCT tconst, startYear, unnest(genres) AS genre FROM c_title_basics
                   WHERE startYear IS NOT NULL)
        SELECT genre, (floor(startYear / 10) * 10)::INTEGER AS decade, count(*) AS num_titles,
               avg(r.averageRating)::DOUBLE AS avg_rating, sum(r.numVotes)::BIGINT AS total_votes
        FROM g JOIN c_title_ratings r ON g.tconst = r.tconst GROUP BY 1, 2"""),
    "weighted_rating_ranking": _with("""
        WITH m AS (SELECT avg(numVotes) AS m, avg(averageRating)::DOUBLE AS c FROM c_title_ratings)
        SELECT b.tconst, b.primaryTitle, r.averageRating, r.numVotes,
               r.numVotes / (r.numVotes + m.m) * r.averageRating::DOUBLE + m.m / (r.numVotes + m.m) * m.c
                 AS weighted_rating
        FROM c_title_basics b JOIN c_title_ratings r ON b.tconst = r.tconst, m
        WHERE b.titleType = 'movie' ORDER BY weighted_rating DESC, r.numVotes DESC, b.tconst LIMIT 250"""),
    "top_titles_per_genre": _with("""
        WITH g AS (SELECT DISTINCT b.tconst, unnest(b.genres) AS genre FROM c_title_basics b),
        ranked AS (SELECT g.genre, p.tconst, p.averageRating, p.numVotes,
                     row_number() OVER (PARTITION BY g.genre ORDER BY p.averageRating DESC, p.numVotes DESC,
                                        p.tconst) AS rank
                   FROM g JOIN popular p ON g.tconst = p.tconst)
        SELECT genre, rank::INTEGER AS rank, tconst, averageRating, numVotes FROM ranked WHERE rank <= 10"""),
    "series_episode_summary": _with("""
        SELECT e.parentTconst AS series_tconst, b.primaryTitle AS series_title, count(*) AS episodes,
               count(DISTINCT e.seasonNumber) AS seasons, count(r.tconst) AS rated_episodes,
               avg(r.averageRating)::DOUBLE AS avg_episode_rating, sum(r.numVotes)::BIGINT AS episode_votes
        FROM c_title_episode e LEFT JOIN c_title_ratings r ON e.tconst = r.tconst
        LEFT JOIN c_title_basics b ON e.parentTconst = b.tconst GROUP BY e.parentTconst, b.primaryTitle"""),
    "episode_numbering_gaps": _with("""
        WITH s AS (
          SELECT parentTconst, seasonNumber, max(episodeNumber) AS max_episode,
                 count(DISTINCT episodeNumber) FILTER (WHERE episodeNumber >= 1) AS present,
                 count(*) - count(DISTINCT episodeNumber) AS repeats
          FROM c_title_episode WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL GROUP BY 1, 2)
        SELECT parentTconst AS series_tconst, seasonNumber AS season, max_episode,
               greatest(max_episode - present, 0)::BIGINT AS missing, repeats::BIGINT AS repeats
        FROM s WHERE greatest(max_episode - present, 0) > 0 OR repeats > 0"""),
    "person_filmography": _with("""
        SELECT p.nconst, n.primaryName, p.tconst, b.primaryTitle, b.titleType, b.startYear,
               list_sort(list_distinct(list(p.category))) AS categories, count(*) AS credits
        FROM c_title_principals p LEFT JOIN c_name_basics n ON p.nconst = n.nconst
        LEFT JOIN c_title_basics b ON p.tconst = b.tconst
        GROUP BY p.nconst, n.primaryName, p.tconst, b.primaryTitle, b.titleType, b.startYear"""),
    "collaboration_pairs": _with("""
        WITH a AS (SELECT DISTINCT tconst, nconst FROM c_title_principals WHERE category IN ('actor', 'actress')),
        d AS (SELECT DISTINCT tconst, nconst FROM c_title_principals WHERE category = 'director')
        SELECT a.nconst AS actor_nconst, d.nconst AS director_nconst, count(*) AS shared_titles,
               avg(r.averageRating)::DOUBLE AS avg_rating
        FROM a JOIN d ON a.tconst = d.tconst AND a.nconst <> d.nconst
        LEFT JOIN c_title_ratings r ON a.tconst = r.tconst
        GROUP BY 1, 2 HAVING count(*) >= 2"""),
    "explode_crew": _with("""
        SELECT tconst, 'director' AS role, (generate_subscripts(directors, 1))::INTEGER AS position,
               unnest(directors) AS nconst FROM c_title_crew WHERE directors IS NOT NULL
        UNION ALL
        SELECT tconst, 'writer', (generate_subscripts(writers, 1))::INTEGER, unnest(writers)
        FROM c_title_crew WHERE writers IS NOT NULL"""),
    "known_for_dangling": _with("""
        WITH k AS (SELECT nconst, (generate_subscripts(knownForTitles, 1))::INTEGER AS position,
                          unnest(knownForTitles) AS missing_tconst FROM c_name_basics)
        SELECT * FROM k WHERE missing_tconst NOT IN (SELECT tconst FROM c_title_basics)"""),
    "profession_mismatch": _with("""
        SELECT p.nconst, p.category, count(*) AS credits
        FROM c_title_principals p JOIN c_name_basics n ON p.nconst = n.nconst
        WHERE NOT list_contains(n.primaryProfession, p.category) GROUP BY 1, 2"""),
    "credits_after_death": _with("""
        SELECT p.tconst, p.ordering, p.nconst, p.category, n.deathYear AS death_year, b.startYear AS start_year
        FROM c_title_principals p JOIN c_name_basics n ON p.nconst = n.nconst
        JOIN c_title_basics b ON p.tconst = b.tconst
        WHERE b.startYear > n.deathYear AND p.category NOT IN ('archive_footage', 'archive_sound')"""),
    "crew_vs_principals_directors": _with("""
        WITH a AS (SELECT DISTINCT tconst, unnest(directors) AS nconst FROM c_title_crew),
        b AS (SELECT DISTINCT tconst, nconst FROM c_title_principals WHERE category = 'director')
        SELECT tconst, nconst, 'crew_only' AS source FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
        UNION ALL
        SELECT tconst, nconst, 'credits_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""),
    "dedupe_rating_feed": """
        SELECT tconst, averageRating, numVotes, snapshot_date, received_at, count(*) AS copies
        FROM rating_feed GROUP BY ALL""",
    "late_feed_rows": """
        WITH d AS (SELECT DISTINCT tconst, averageRating, numVotes, snapshot_date, received_at FROM rating_feed),
        l AS (SELECT *, epoch_us(received_at) - (CAST(snapshot_date AS DATE) - DATE '1970-01-01' + 1)::BIGINT
                        * 86400000000 AS late_us FROM d)
        SELECT tconst, averageRating, numVotes, snapshot_date, received_at,
               CAST(floor(late_us / 1000000.0) AS BIGINT) AS lateness_seconds
        FROM l WHERE late_us > 86400000000""",
    "stream_latest_ratings": _with("SELECT tconst, averageRating, numVotes, snapshot_date, received_at FROM feed_latest"),
    "daily_vote_growth": _with("SELECT * FROM daily"),
    "vote_velocity_top_titles": _with("""
        SELECT tconst, sum(vote_gain)::BIGINT AS total_gain, count(*) AS days FROM daily GROUP BY tconst
        HAVING count(vote_gain) > 0 ORDER BY total_gain DESC, tconst LIMIT 100"""),
    "ratings_snapshot_diff": _with("""
        SELECT coalesce(o.tconst, n.tconst) AS tconst,
               CASE WHEN o.tconst IS NULL THEN 'added' WHEN n.tconst IS NULL THEN 'not_in_feed'
                    WHEN o.averageRating IS NOT DISTINCT FROM n.averageRating
                         AND o.numVotes IS NOT DISTINCT FROM n.numVotes THEN 'unchanged' ELSE 'changed' END AS change,
               o.averageRating AS old_rating, o.numVotes AS old_votes, n.averageRating AS new_rating,
               n.numVotes AS new_votes
        FROM c_title_ratings o FULL OUTER JOIN feed_latest n ON o.tconst = n.tconst"""),
    "merge_feed_into_ratings": _with("""
        WITH f AS (SELECT * FROM feed_latest WHERE tconst IN (SELECT tconst FROM c_title_basics))
        SELECT coalesce(o.tconst, f.tconst) AS tconst,
               CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE o.averageRating END AS averageRating,
               CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE o.numVotes END AS numVotes,
               CASE WHEN f.tconst IS NOT NULL THEN 'feed' ELSE 'snapshot' END AS source
        FROM c_title_ratings o FULL OUTER JOIN f ON o.tconst = f.tconst"""),
    "hourly_feed_volume": """
        SELECT time_bucket(INTERVAL '1 hour', received_at::TIMESTAMP) AS window_start, count(*) AS rows,
               count(DISTINCT tconst) AS titles FROM rating_feed GROUP BY 1""",
}


def _token_profile(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, coalesce({c}, '<null>') AS token "
             f"FROM {table} WHERE {c} IS NULL OR {c} IN ({_TOKENS})" for c in columns]
    return " UNION ALL ".join(parts)


def _null_token_profile() -> str:
    from reelcat.schema import LOAD_ORDER
    body = " UNION ALL ".join(_token_profile(s.name, s.columns) for s in LOAD_ORDER)
    return f"SELECT table_name, column_name, token, count(*) AS rows FROM ({body}) GROUP BY ALL"


STATEMENTS["null_token_profile"] = _null_token_profile()


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _check_not_null() -> str:
    from reelcat.schema import LOAD_ORDER
    parts = [f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
             f"FROM c_{s.name}" for s in LOAD_ORDER for c in s.required]
    return _with(_union_all(parts))


def _check_primary_key() -> str:
    from reelcat.schema import LOAD_ORDER
    parts = []
    for s in LOAD_ORDER:
        key = ", ".join(s.key)
        text = " || chr(9) || ".join(f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in s.key)
        nulls = " OR ".join(f"{k} IS NULL" for k in s.key)
        parts.append(f"SELECT '{s.name}' AS table_name, {text} AS key_text, count(*) AS occurrences "
                     f"FROM c_{s.name} GROUP BY {key} HAVING count(*) > 1 OR bool_or({nulls})")
    return _with(_union_all(parts))


def _check_foreign_key() -> str:
    from reelcat.schema import LOAD_ORDER
    parts = []
    for s in LOAD_ORDER:
        for r in s.references:
            col, pcol = _nt(r.column), _nt(r.parent_column)
            parts.append(f"SELECT '{s.name}.{r.column}' AS child, {col} AS missing_key, count(*) AS child_rows "
                         f"FROM {s.name} WHERE {col} IS NOT NULL AND {col} NOT IN "
                         f"(SELECT {pcol} FROM {r.parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}")
    return _union_all(parts)


def _strict_violation(kind: str, col: str) -> str:
    v = _nt(col)
    if kind == "coerce":
        return f"({v} IS NOT NULL AND regexp_full_match({v}, '{_NUM}') AND {_coerce(v)} IS NULL)"
    if kind == "int":
        return f"({v} IS NOT NULL AND {_strict_int(v)} IS NULL)"
    if kind == "rating":
        return f"({v} IS NOT NULL AND {_rating(v)} IS NULL)"
    return f"({v} IS NOT NULL AND {_bool(v)} IS NULL)"


_STRICT = {
    "title_basics": {"startYear": "coerce", "endYear": "coerce", "runtimeMinutes": "coerce"},
    "name_basics": {"birthYear": "int", "deathYear": "int"},
    "title_akas": {"ordering": "int", "isOriginalTitle": "bool"},
    "title_principals": {"ordering": "int"},
    "title_episode": {"seasonNumber": "coerce", "episodeNumber": "coerce"},
    "title_ratings": {"averageRating": "rating", "numVotes": "coerce"},
}


def _check_strict_casts() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_nt(c)} AS raw_value, count(*) AS rows "
             f"FROM {t} WHERE {_strict_violation(kind, c)} GROUP BY 3"
             for t, cols in _STRICT.items() for c, kind in cols.items()]
    return _union_all(parts)


_DELETED = "(SELECT tconst AS id FROM c_title_basics WHERE startYear IS NULL)"


def _cascade_delete() -> str:
    d = _DELETED
    return _with(_union_all([
        f"SELECT 'title_basics' AS table_name, count(*) AS rows_left FROM c_title_basics WHERE tconst NOT IN {d}",
        f"SELECT 'name_basics', count(*) FROM c_name_basics WHERE nconst NOT IN {d}",
        f"SELECT 'title_crew', count(*) FROM c_title_crew WHERE tconst NOT IN {d}",
        f"SELECT 'title_episode', count(*) FROM c_title_episode WHERE parentTconst NOT IN {d}",
        f"SELECT 'title_principals', count(*) FROM c_title_principals WHERE tconst NOT IN {d} AND nconst NOT IN {d}",
        f"SELECT 'title_ratings', count(*) FROM c_title_ratings WHERE tconst NOT IN {d}",
        f"SELECT 'title_akas', count(*) FROM c_title_akas WHERE titleId NOT IN {d}",
    ]))


def _truncate_cascade() -> str:
    return _with(_union_all([
        "SELECT 'title_basics' AS table_name, 0::BIGINT AS rows_left",
        "SELECT 'name_basics', count(*) FROM c_name_basics",
        "SELECT 'title_crew', 0", "SELECT 'title_episode', 0", "SELECT 'title_principals', 0",
        "SELECT 'title_ratings', 0", "SELECT 'title_akas', 0",
    ]))


def _full_refresh() -> str:
    from reelcat.schema import LOAD_ORDER
    parts = []
    for s in LOAD_ORDER:
        drops = any(r.drop_orphans for r in s.references)
        dropped = f"(SELECT count(*) FROM {s.name}) - (SELECT count(*) FROM c_{s.name})" if drops else "0"
        parts.append(f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS rows_in, "
                     f"(SELECT count(*) FROM c_{s.name}) AS rows_out, ({dropped})::BIGINT AS dropped, true AS passed")
    return _with(_union_all(parts))


def _row_counts(names: list[str], label: str, count_label: str) -> str:
    parts = [f"SELECT '{n}' AS {label}, count(*) AS {count_label} FROM ({_strip_with(STATEMENTS[n])})" for n in names]
    return _with(_union_all(parts))


def _strip_with(statement: str) -> str:
    """The final SELECT of a statement built by :func:`_with`, or the statement itself."""
    head = f"WITH {CLEAN.strip()}"
    if statement.startswith(head + ",\n"):
        raise ValueError("statement has its own common table expressions")
    return statement[len(head) + 1:] if statement.startswith(head + "\n") else statement


STATEMENTS["check_not_null"] = _check_not_null()
STATEMENTS["check_primary_key"] = _check_primary_key()
STATEMENTS["check_foreign_key"] = _check_foreign_key()
STATEMENTS["check_strict_casts"] = _check_strict_casts()
STATEMENTS["cascade_delete"] = _cascade_delete()
STATEMENTS["truncate_cascade"] = _truncate_cascade()
STATEMENTS["full_refresh"] = _full_refresh()
STATEMENTS["restart_refresh_after_stop"] = _full_refresh()
STATEMENTS["refresh_views"] = _row_counts(
    ["actor_ratings", "country_ratings", "director_ratings", "original_title_ratings", "top_global_ratings",
     "genre_ratings"], "view_name", "row_count")
STATEMENTS["export_cleaned_tsv"] = _with(_union_all(
    [f"SELECT '{n}' AS table_name, count(*) AS rows_written FROM c_{n}" for n in
     ("title_basics", "name_basics", "title_crew", "title_episode", "title_principals", "title_ratings",
      "title_akas")]))
STATEMENTS["feed_quality_report"] = f"""
    WITH d AS (SELECT tconst, averageRating, numVotes, snapshot_date, received_at, count(*) AS copies,
                      epoch_us(received_at) - (CAST(snapshot_date AS DATE) - DATE '1970-01-01' + 1)::BIGINT
                        * 86400000000 > 86400000000 AS late,
                      {_coerce(_nt('numVotes'))} IS NULL AS bad
               FROM rating_feed GROUP BY ALL),
    k AS (SELECT DISTINCT {_nt('tconst')} AS tconst FROM title_basics WHERE {_nt('tconst')} IS NOT NULL)
    SELECT snapshot_date, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeats,
           (count(*) - count(DISTINCT tconst))::BIGINT AS corrections,
           count(*) FILTER (WHERE late) AS late, coalesce(sum(copies) FILTER (WHERE bad), 0)::BIGINT AS bad_votes,
           count(DISTINCT tconst) FILTER (WHERE tconst NOT IN (SELECT tconst FROM k)) AS unknown_titles
    FROM d GROUP BY snapshot_date"""
STATEMENTS["title_type_year_summary"] = _with("""
    SELECT b.titleType, b.startYear, count(*) AS titles, count(r.tconst) AS rated_titles,
           avg(r.averageRating)::DOUBLE AS avg_rating, sum(r.numVotes)::BIGINT AS total_votes
    FROM c_title_basics b LEFT JOIN c_title_ratings r ON b.tconst = r.tconst
    WHERE b.startYear IS NOT NULL GROUP BY 1, 2""")
STATEMENTS["season_rating_trend"] = _with("""
    SELECT e.parentTconst AS series_tconst, e.seasonNumber AS season, count(*) AS episodes,
           count(r.tconst) AS rated_episodes, avg(r.averageRating)::DOUBLE AS avg_rating,
           sum(r.numVotes)::BIGINT AS total_votes
    FROM c_title_episode e LEFT JOIN c_title_ratings r ON e.tconst = r.tconst
    WHERE e.seasonNumber IS NOT NULL GROUP BY 1, 2""")
