"""DuckDB statements that state, independently of the Spark plans, what each report returns.

Each constant is named for the query it restates and reads the stored tables as views of the
same names (``video_events``, ``users``, ...).  The test suite runs them with DuckDB and
compares the rows with the Spark result as multisets.  Sums and counts are cast to BIGINT and
arrays are compared as lists.
"""

# Flattened events: plain rows as stored, envelopes replaced by their children.
_FLAT = """
flat AS (
    SELECT user_id, video_id, event, "timestamp", tags, comment
    FROM video_events WHERE events IS NULL
    UNION ALL
    SELECT e.user_id, e.video_id, e.event, e."timestamp", e.tags, e.comment
    FROM (SELECT unnest(events) AS e FROM video_events WHERE events IS NOT NULL)
)"""

# Distinct flattened events.
_EV = _FLAT + """,
ev AS (SELECT DISTINCT * FROM flat)"""

# Distinct likes without the author's own likes.
_LIKES_WO = _EV + """,
likes_wo AS (
    SELECT l.user_id, l.video_id FROM ev l
    WHERE l.event = 'like' AND NOT EXISTS (
        SELECT 1 FROM ev c WHERE c.event = 'created'
          AND c.user_id = l.user_id AND c.video_id = l.video_id)
)"""

# Joined tag strings per created video.
_TAGSJ = """,
tagsj AS (
    SELECT c.video_id,
           coalesce(array_to_string(c.tags, ','), '') || ',' ||
           coalesce(array_to_string(a.tags, ','), '') AS tags
    FROM (SELECT * FROM ev WHERE event = 'created') c
    LEFT JOIN (SELECT * FROM ev WHERE event = 'add_tags' AND video_id IS NOT NULL) a
      ON c.video_id = a.video_id
)"""

# Replayed final tag sets: the last event mentioning a tag decides whether it is present.
_REPLAY = """,
tag_steps AS (
    SELECT video_id, tag, "timestamp", event, tags, event <> 'remove_tags' AS adds
    FROM (SELECT video_id, unnest(tags) AS tag, "timestamp", event, tags FROM ev
          WHERE event IN ('created', 'add_tags', 'remove_tags')
            AND video_id IS NOT NULL AND tags IS NOT NULL)
    WHERE tag IS NOT NULL
),
tag_last AS (
    SELECT video_id, tag, adds,
           row_number() OVER (PARTITION BY video_id, tag
                              ORDER BY "timestamp" DESC NULLS LAST, event DESC, tags DESC) AS rn
    FROM tag_steps
),
replay AS (
    SELECT v.video_id, coalesce(list_sort(p.tags), []::VARCHAR[]) AS tags
    FROM (SELECT DISTINCT video_id FROM ev WHERE event = 'created' AND video_id IS NOT NULL) v
    LEFT JOIN (SELECT video_id, list(tag) AS tags FROM tag_last WHERE rn = 1 AND adds
               GROUP BY video_id) p ON v.video_id = p.video_id
)"""

_PROFILES = """,
profiles AS (
    SELECT DISTINCT * FROM (
        SELECT id, fname, lname, email, country, subscription, categories FROM users
        UNION ALL
        SELECT id, fname, lname, email, country, subscription, categories FROM user_deltas)
)"""

flatten_envelopes = "WITH " + _FLAT + " SELECT * FROM flat"

event_types = "WITH " + _FLAT + " SELECT DISTINCT event FROM flat"

likes_per_bucket = "WITH " + _EV + """
SELECT floor("timestamp" / 1000)::BIGINT AS bucket, count(*)::BIGINT AS likes
FROM ev WHERE event = 'like' AND "timestamp" IS NOT NULL GROUP BY 1"""

first_likes = "WITH " + _EV + """
SELECT user_id, video_id, "timestamp" FROM ev
WHERE event = 'like' AND "timestamp" IS NOT NULL
ORDER BY "timestamp", user_id NULLS LAST, video_id NULLS LAST LIMIT 5"""

likes_without_author = "WITH " + _LIKES_WO + " SELECT user_id, video_id FROM likes_wo"

video_tags_joined = "WITH " + _EV + _TAGSJ + " SELECT video_id, tags FROM tagsj"

video_tags_replay = "WITH " + _EV + _REPLAY + " SELECT video_id, tags FROM replay"

_AFFINITY_COUNT = """
SELECT user_id,
       count(*) FILTER (WHERE m)::BIGINT AS count_same,
       count(*) FILTER (WHERE NOT m)::BIGINT AS count_diff
FROM (SELECT user_id, coalesce(categories IS NOT NULL AND {match}, false) AS m FROM joined)
GROUP BY user_id"""

_SUBSTRING = ("coalesce(list_bool_or(list_transform(string_split(categories, ';'), "
              "lambda c: contains(tags, c))), false)")
_EXACT = ("coalesce(list_bool_or(list_transform(string_split(categories, ';'), "
          "lambda c: c <> '' AND list_contains(string_split(tags, ','), c))), false)")

category_affinity = "WITH " + _LIKES_WO + _TAGSJ + _PROFILES + """,
joined AS (
    SELECT l.user_id, p.categories, t.tags FROM likes_wo l
    JOIN profiles p ON p.id = l.user_id JOIN tagsj t ON t.video_id = l.video_id
)""" + _AFFINITY_COUNT.format(match=_SUBSTRING)

category_affinity_exact = "WITH " + _LIKES_WO + _TAGSJ + _PROFILES + """,
joined AS (
    SELECT l.user_id, p.categories, t.tags FROM likes_wo l
    JOIN profiles p ON p.id = l.user_id JOIN tagsj t ON t.video_id = l.video_id
)""" + _AFFINITY_COUNT.format(match=_EXACT)

category_affinity_replay = "WITH " + _LIKES_WO + _REPLAY + _PROFILES + """,
joined AS (
    SELECT l.user_id, p.categories, array_to_string(r.tags, ',') AS tags FROM likes_wo l
    JOIN profiles p ON p.id = l.user_id JOIN replay r ON r.video_id = l.video_id
)""" + _AFFINITY_COUNT.format(match=_SUBSTRING)

top_liked_videos = "WITH " + _EV + """
SELECT (row_number() OVER (ORDER BY likers DESC, video_id))::INTEGER AS rank, video_id, likers
FROM (SELECT video_id, count(DISTINCT user_id)::BIGINT AS likers FROM ev
      WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL GROUP BY video_id)
ORDER BY likers DESC, video_id LIMIT 10"""

orphan_likes = "WITH " + _EV + """
SELECT video_id, count(*) FILTER (WHERE event = 'like')::BIGINT AS likes FROM ev
WHERE video_id IS NOT NULL GROUP BY video_id
HAVING count(*) FILTER (WHERE event = 'like') > 0
   AND count(*) FILTER (WHERE event = 'created') = 0"""

unknown_references = "WITH " + _EV + """
SELECT 'unknown_user' AS check_name, count(*)::BIGINT AS events FROM ev
WHERE user_id IS NOT NULL AND user_id NOT IN (
    SELECT id FROM users WHERE id IS NOT NULL
    UNION SELECT id FROM user_deltas WHERE id IS NOT NULL)
UNION ALL
SELECT 'unknown_video', count(*)::BIGINT FROM ev
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL)"""

event_duplicates = "WITH " + _FLAT + """
SELECT user_id, video_id, event, "timestamp", tags, comment, count(*)::BIGINT AS copies
FROM flat GROUP BY ALL HAVING count(*) >= 2"""

tag_counts = "WITH " + _EV + _REPLAY + """
SELECT tag, count(*)::BIGINT AS videos FROM (SELECT unnest(tags) AS tag FROM replay)
GROUP BY tag"""

creator_conflicts = "WITH " + _EV + """
SELECT DISTINCT v.id AS video_id, v.listed AS listed_creator, c.user_id AS event_creator
FROM (SELECT id, TRY_CAST(trim(creator_id, ' ') AS BIGINT) AS listed FROM videos
      WHERE id IS NOT NULL AND regexp_full_match(trim(creator_id, ' '), '[+-]?[0-9]+')) v
JOIN (SELECT DISTINCT video_id, user_id FROM ev
      WHERE event = 'created' AND video_id IS NOT NULL AND user_id IS NOT NULL) c
  ON c.video_id = v.id
WHERE v.listed IS NOT NULL AND v.listed <> c.user_id"""

# ---------------------------------------------------------------------------------------------
# Users.  RE2 has no look-around, so the word boundaries of the e-mail check are spelled out
# as alternatives that consume the neighbouring character.

_W = r"[\pL\pN_]"
_NW = r"[^\pL\pN_]"
EMAIL_SEARCH_RE2 = (
    r"(?:(?:^|" + _NW + r")[A-Za-z0-9]|" + _W + r"[.%+-])[A-Za-z0-9._%+-]*"
    r"@[A-Za-z0-9.-]+\.[A-Z|a-z]+(?:[A-Za-z](?:$|" + _NW + r")|\|" + _W + r")")
EMAIL_FULL_RE2 = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Z|a-z]+[A-Za-z]"
EMAIL_LOOSE_RE2 = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,6}"
URL_PATTERN_RE2 = r"(http|https)://(www.)?[a-zA-Z0-9@:%._+~#?&/=]{2,256}\.[a-z]{2,6}\b"

_USER_COLS = "id, fname, lname, email, country, subscription, categories"


def _user_flags(table: str, extra: str = "") -> str:
    return f"""
SELECT {_USER_COLS}{extra},
       coalesce(fname <> '' AND lname <> '', false) AS names_ok,
       coalesce(regexp_matches(email, '{EMAIL_SEARCH_RE2}'), false) AS email_search,
       coalesce(regexp_full_match(email, '{EMAIL_FULL_RE2}'), false) AS email_full,
       coalesce(regexp_matches(email, '{EMAIL_LOOSE_RE2}'), false) AS email_loose,
       coalesce(country IN (SELECT code FROM country_codes), false) AS country_ok,
       coalesce(subscription IN ('0', '1'), false) AS subscription_ok,
       NOT coalesce(id IS NULL OR fname IS NULL OR lname IS NULL
                    OR NOT regexp_matches(email, '{EMAIL_LOOSE_RE2}') OR country IS NULL
                    OR subscription NOT IN ('0', '1'), false) AS warehouse_ok
FROM {table}"""


def _with_profiles(flags_sql: str) -> str:
    return f"""
SELECT *, names_ok AND email_search AND country_ok AND subscription_ok AS standard_ok,
       names_ok AND email_full AND country_ok AND subscription_ok AS strict_ok
FROM ({flags_sql})"""


_UF = "uf AS (" + _with_profiles(_user_flags("users")) + ")"
_DF = "df AS (" + _with_profiles(_user_flags("user_deltas", ", delivery")) + ")"

user_rule_flags = "WITH " + _UF + f"""
SELECT {_USER_COLS}, names_ok, email_search, email_full, email_loose, country_ok,
       subscription_ok, standard_ok, strict_ok, warehouse_ok FROM uf"""


def _split(flag: str) -> str:
    return "WITH " + _UF + f"""
SELECT {_USER_COLS}, 'valid' AS outcome FROM uf WHERE {flag}
UNION ALL
SELECT DISTINCT {_USER_COLS}, 'rejected' FROM uf WHERE NOT {flag}"""


validate_users_standard = _split("standard_ok")
validate_users_strict = _split("strict_ok")

validate_users_warehouse = f"""
SELECT {_USER_COLS} FROM users
WHERE NOT coalesce(id IS NULL OR fname IS NULL OR lname IS NULL
                   OR NOT regexp_matches(email, '{EMAIL_LOOSE_RE2}') OR country IS NULL
                   OR subscription NOT IN ('1', '0'), false)"""

rejects_keep_duplicates = "WITH " + _UF + f" SELECT {_USER_COLS} FROM uf WHERE NOT strict_ok"

users_union_distinct = f"""
SELECT DISTINCT * FROM (SELECT {_USER_COLS} FROM users
                        UNION ALL SELECT {_USER_COLS} FROM user_deltas)"""

upsert_users = f"""
SELECT DISTINCT {_USER_COLS} FROM users
WHERE id IS NULL OR id NOT IN (SELECT id FROM user_deltas WHERE id IS NOT NULL)
UNION ALL
SELECT {_USER_COLS} FROM user_deltas"""

full_outer_prefer_delta = f"""
SELECT d.* FROM (SELECT {_USER_COLS} FROM user_deltas) d
JOIN (SELECT id FROM users) u ON u.id IS NOT DISTINCT FROM d.id
UNION ALL
SELECT d.* FROM (SELECT {_USER_COLS} FROM user_deltas) d
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id IS NOT DISTINCT FROM d.id)
UNION ALL
SELECT {_USER_COLS} FROM users u
WHERE NOT EXISTS (SELECT 1 FROM user_deltas d WHERE d.id IS NOT DISTINCT FROM u.id)"""

refresh_users = "WITH " + _UF + ", " + _DF + f""",
new_valid AS (SELECT {_USER_COLS} FROM df WHERE standard_ok)
SELECT DISTINCT {_USER_COLS}, 'valid' AS outcome FROM uf
WHERE standard_ok AND (id IS NULL OR id NOT IN (SELECT id FROM new_valid WHERE id IS NOT NULL))
UNION ALL
SELECT *, 'valid' FROM new_valid
UNION ALL
SELECT DISTINCT {_USER_COLS}, 'rejected' FROM uf WHERE NOT standard_ok
UNION ALL
SELECT DISTINCT {_USER_COLS}, 'rejected' FROM df WHERE NOT standard_ok"""

# Closed form of applying the deliveries one after another: an id takes the rows of the last
# delivery that names it (deduplicated unless that is the final delivery), untouched ids keep
# their deduplicated snapshot rows, and NULL ids accumulate.
apply_user_deliveries = "WITH " + _UF + ", " + _DF + f""",
base AS (SELECT {_USER_COLS} FROM uf WHERE standard_ok),
d AS (SELECT {_USER_COLS}, delivery FROM df WHERE standard_ok),
last AS (SELECT max(delivery) AS last FROM user_deltas),
lastk AS (SELECT id, max(delivery) AS k FROM d WHERE id IS NOT NULL GROUP BY id)
SELECT {_USER_COLS} FROM d, last WHERE d.id IS NOT NULL AND d.delivery = last.last
UNION ALL
SELECT DISTINCT d.id, fname, lname, email, country, subscription, categories
FROM d JOIN lastk ON d.id = lastk.id AND d.delivery = lastk.k, last WHERE lastk.k < last.last
UNION ALL
SELECT DISTINCT * FROM base WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM lastk)
UNION ALL
SELECT DISTINCT * FROM (
    SELECT * FROM base WHERE id IS NULL
    UNION ALL
    SELECT {_USER_COLS} FROM d, last WHERE d.id IS NULL AND d.delivery < last.last)
UNION ALL
SELECT {_USER_COLS} FROM d, last WHERE d.id IS NULL AND d.delivery = last.last"""

user_refresh_differences = f"""
WITH applied AS ({apply_user_deliveries}),
snapshot AS (WITH {_UF} SELECT {_USER_COLS} FROM uf WHERE standard_ok)
SELECT *, 'added' FROM (FROM applied EXCEPT FROM snapshot)
UNION ALL
SELECT *, 'removed' FROM (FROM snapshot EXCEPT FROM applied)"""

user_categories = """
SELECT id, (generate_subscripts(parts, 1))::INTEGER AS position, unnest(parts) AS category
FROM (SELECT id, string_split(categories, ';') AS parts FROM users
      WHERE categories IS NOT NULL)"""

format_user_lines = f"""
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(fname, ''),
       coalesce(lname, ''), coalesce(email, ''), coalesce(country, ''),
       coalesce(subscription, ''), coalesce(categories, '')) AS line
FROM users"""

_USER_LINES = r"""
ul AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM landing_lines
    WHERE regexp_matches(file, '(^|/)users/[^/]*$')
)"""

parse_user_lines = "WITH " + _USER_LINES + """
SELECT file, line_no, f[1] AS id, f[2] AS fname, f[3] AS lname, f[4] AS email,
       f[5] AS country, f[6] AS subscription, f[7] AS categories,
       len(f)::INTEGER AS n_fields
FROM (SELECT file, line_no, string_split(line, ',') AS f FROM ul) WHERE f[1] <> 'id'"""

refresh_users_from_lines = "WITH " + _USER_LINES + f""",
parts AS (
    SELECT file, line, string_split(line, ',') AS f FROM ul
),
marked AS (
    SELECT line, f[1] AS key, file = (SELECT max(file) FROM parts) AS is_new,
           CASE WHEN coalesce(len(f) >= 6 AND f[2] <> '' AND f[3] <> ''
                     AND regexp_full_match(f[4], '{EMAIL_FULL_RE2}')
                     AND f[5] IN (SELECT code FROM country_codes) AND f[6] IN ('0', '1'), false)
                THEN 'valid' ELSE 'rejected' END AS outcome
    FROM parts WHERE f[1] <> 'id'
),
o AS (SELECT * FROM marked WHERE NOT is_new),
n AS (SELECT * FROM marked WHERE is_new)
SELECT n.outcome, n.line FROM n JOIN o ON n.outcome = o.outcome AND n.key = o.key
UNION ALL
SELECT n.outcome, n.line FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.outcome = n.outcome AND o.key = n.key)
UNION ALL
SELECT o.outcome, o.line FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.outcome = n.outcome AND o.key = n.key)"""

# ---------------------------------------------------------------------------------------------
# History (SCD2) and the warehouse loads.

_OPEN_END = "TIMESTAMP '2100-12-25 05:30:00'"
_DELETE_COND = f"""coalesce(id IS NULL OR fname IS NULL OR lname IS NULL
          OR NOT regexp_matches(email, '{EMAIL_LOOSE_RE2}') OR country IS NULL
          OR subscription NOT IN ('1', '0'), false)"""


def _secs(ts: str) -> str:
    return f"date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {ts})"


def _ntz(secs: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({secs}))"


delete_invalid_staged_users = f"SELECT * FROM user_changes WHERE NOT {_DELETE_COND}"

_STAGED1 = f"st AS (SELECT * FROM user_changes WHERE batch = 1 AND NOT {_DELETE_COND})"

_RESTAGE = f"""
SELECT {_USER_COLS}, "timestamp", NULL::VARCHAR AS key, NULL::TIMESTAMP AS effective_end
FROM st
UNION ALL
SELECT id, fname, lname, email, country, '1', '', {_secs('effective_start')}, key, effective_end
FROM dim_users WHERE id IN (SELECT id FROM st WHERE id IS NOT NULL)"""

scd2_restage = "WITH " + _STAGED1 + _RESTAGE

user_version_ends = "WITH " + _STAGED1 + ", r AS (" + _RESTAGE + f"""),
v AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, "timestamp"
        ORDER BY key IS NULL, fname NULLS FIRST, lname NULLS FIRST, email NULLS FIRST,
                 country NULLS FIRST, key NULLS FIRST) AS rn
    FROM r WHERE "timestamp" IS NOT NULL
)
SELECT id, fname, lname, email, country, "timestamp", key,
       coalesce({_ntz('lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp")')},
                {_OPEN_END}) AS effective_end
FROM v WHERE rn = 1"""


def _apply_batch(dim: str, batch: int) -> str:
    """One batch applied to the dimension ``dim``, as a query."""
    return f"""
WITH st AS (SELECT * FROM user_changes
            WHERE batch = {batch} AND NOT {_DELETE_COND} AND "timestamp" IS NOT NULL),
touched AS (SELECT DISTINCT id FROM st),
vers AS (
    SELECT id, {_secs('effective_start')} AS start, fname, lname, email, country, key,
           is_active, 0 AS prio
    FROM {dim} WHERE id IN (SELECT id FROM touched)
    UNION ALL
    SELECT id, "timestamp", fname, lname, email, country, NULL, true, 1 FROM st
),
pick AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, start
        ORDER BY prio, fname NULLS FIRST, lname NULLS FIRST, email NULLS FIRST,
                 country NULLS FIRST) AS rn
    FROM vers
)
SELECT key, id, fname, lname, email, country, is_active, effective_start, effective_end
FROM {dim} WHERE id NOT IN (SELECT id FROM touched)
UNION ALL
SELECT coalesce(key, md5(CAST(id AS VARCHAR) || '|' || CAST(start AS VARCHAR))), id, fname,
       lname, email, country, is_active, {_ntz('start')},
       coalesce({_ntz('lead(start) OVER (PARTITION BY id ORDER BY start)')}, {_OPEN_END})
FROM pick WHERE rn = 1"""


scd2_apply = _apply_batch("dim_users", 1)

scd2_apply_batches = (
    "WITH d1 AS (" + _apply_batch("dim_users", 1) + "), d2 AS (" + _apply_batch("d1", 2)
    + "), d3 AS (" + _apply_batch("d2", 3) + "), d4 AS (" + _apply_batch("d3", 4)
    + ") SELECT * FROM d4")

# Compares the whole dimension before and after each batch.
user_dimension_changes = scd2_apply_batches.removesuffix("SELECT * FROM d4") + " UNION ALL ".join(
    f"""SELECT {batch} AS batch, key, new.id,
       CASE WHEN old.key IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       old.effective_end AS old_end, new.effective_end AS new_end
FROM {after} new LEFT JOIN {before} old USING (key)
WHERE old.effective_end IS DISTINCT FROM new.effective_end"""
    for batch, before, after in ((1, "dim_users", "d1"), (2, "d1", "d2"), (3, "d2", "d3"),
                                 (4, "d3", "d4")))

users_as_of = """
SELECT * FROM dim_users
WHERE effective_start <= TIMESTAMP '2024-04-01 00:00:00'
  AND TIMESTAMP '2024-04-01 00:00:00' < effective_end"""

history_integrity = f"""
WITH v AS (
    SELECT id, effective_start AS s, effective_end AS e,
           lead(effective_start) OVER (PARTITION BY id ORDER BY effective_start) AS nxt
    FROM dim_users
)
SELECT id, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE e = {_OPEN_END})::BIGINT AS open_versions
FROM v GROUP BY id
HAVING count(DISTINCT s) < count(*)
    OR count(*) FILTER (WHERE nxt IS NOT NULL AND e <> nxt) > 0
    OR count(*) FILTER (WHERE e <= s) > 0
    OR count(*) FILTER (WHERE e = {_OPEN_END}) <> 1"""

_INT_TEXT = "regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') " \
            "AND TRY_CAST(trim({c}, ' ') AS BIGINT) IS NOT NULL"

_VIDEO_FLAGS = f"""
SELECT id, name, url, creation_timestamp, creator_id, private,
       (id IS NOT NULL AND name IS NOT NULL AND url IS NOT NULL
        AND creation_timestamp IS NOT NULL AND creator_id IS NOT NULL
        AND private IS NOT NULL) AS no_nulls,
       coalesce(starts_with(url, 'http'), false) AS url_prefix,
       coalesce(regexp_matches(url, '{URL_PATTERN_RE2}'), false) AS url_pattern,
       coalesce(private IN (0, 1), false) AS private_ok,
       coalesce({_INT_TEXT.format(c='creation_timestamp')}, false) AS time_castable,
       coalesce({_INT_TEXT.format(c='creator_id')}, false) AS creator_castable
FROM videos"""

_VF = f"""vf AS (
    SELECT *, no_nulls AND url_prefix AND private_ok AS basic_ok,
           id IS NOT NULL AND name IS NOT NULL AND url IS NOT NULL AND time_castable
           AND creator_castable AND url_pattern AND private_ok AS warehouse_ok
    FROM ({_VIDEO_FLAGS}))"""

video_rule_flags = "WITH " + _VF + " SELECT * FROM vf"

validate_videos_basic = "WITH " + _VF + """
SELECT id, name, url, creation_timestamp, creator_id, private FROM vf WHERE basic_ok"""

validate_videos_warehouse = "WITH " + _VF + """
SELECT id, name, url, creation_timestamp, creator_id, private FROM vf WHERE warehouse_ok"""

_TYPED = "WITH " + _VF + """,
tv AS (
    SELECT id, name, url, to_timestamp(CAST(trim(creation_timestamp, ' ') AS BIGINT))
               AS creation_timestamp,
           CAST(trim(creation_timestamp, ' ') AS BIGINT) AS created,
           CAST(trim(creator_id, ' ') AS BIGINT) AS creator_id, private
    FROM vf WHERE warehouse_ok
)"""


def _video_dim(dim: str) -> str:
    return f"""
SELECT DISTINCT tv.id, tv.name, tv.url, tv.creation_timestamp, tv.creator_id,
       d.key AS creator_key, tv.private
FROM tv LEFT JOIN {dim} d ON d.id = tv.creator_id"""


load_video_dimension = _TYPED + _video_dim("dim_users")

load_video_dimension_as_of = _TYPED + f"""
SELECT DISTINCT tv.id, tv.name, tv.url, tv.creation_timestamp, tv.creator_id,
       d.key AS creator_key, tv.private
FROM tv LEFT JOIN dim_users d ON d.id = tv.creator_id
  AND {_secs('d.effective_start')} <= tv.created AND tv.created < {_secs('d.effective_end')}"""

load_warehouse = (
    "WITH d1 AS (" + _apply_batch("dim_users", 1) + "), d2 AS (" + _apply_batch("d1", 2)
    + "), d3 AS (" + _apply_batch("d2", 3) + "), d4 AS (" + _apply_batch("d3", 4) + "), "
    + _TYPED[len("WITH "):] + _video_dim("d4"))

validate_events_standard = "WITH " + _FLAT + """
SELECT * FROM flat WHERE event IN ('created', 'like', 'commented', 'add_tags', 'remove_tags')"""

# The streams end in the same state as their batch counterparts.
stream_likes_per_bucket = likes_per_bucket
stream_refresh_users = apply_user_deliveries
stream_scd2_changes = scd2_apply_batches

daily_engagement = "WITH " + _EV + """,
dated AS (
    SELECT *, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day FROM ev
    WHERE "timestamp" IS NOT NULL AND abs("timestamp") <= 9223372036854
)
SELECT day, count(*) FILTER (WHERE event = 'like')::BIGINT AS likes,
       count(*) FILTER (WHERE event = 'commented')::BIGINT AS comments,
       count(*) FILTER (WHERE event = 'created')::BIGINT AS creations,
       count(DISTINCT user_id)::BIGINT AS active_users
FROM dated GROUP BY day"""

creator_reach = "WITH " + _EV + """,
made AS (SELECT DISTINCT user_id AS creator_id, video_id FROM ev
         WHERE event = 'created' AND user_id IS NOT NULL AND video_id IS NOT NULL)
SELECT m.creator_id, count(DISTINCT m.video_id)::BIGINT AS videos,
       count(DISTINCT l.user_id) FILTER (WHERE l.user_id <> m.creator_id)::BIGINT AS likers
FROM made m LEFT JOIN (SELECT DISTINCT user_id, video_id FROM ev
                       WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL) l
  ON l.video_id = m.video_id
GROUP BY m.creator_id"""

# Delivered event lines, read with DuckDB's own JSON functions.
_EVENT_LINES = r"""
el AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM landing_lines
    WHERE regexp_matches(file, '(^|/)events/[^/]*$')
),
shaped AS (
    SELECT file, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
               AS is_object
    FROM el
)"""

event_line_shapes = "WITH " + _EVENT_LINES + """
SELECT file, line_no, is_object,
       CASE WHEN is_object THEN json_type(line, '$.events') IS NOT NULL ELSE false END
           AS has_events,
       CASE WHEN is_object AND json_type(line, '$.events') = 'ARRAY'
            THEN json_array_length(line, '$.events')::INTEGER END AS children
FROM shaped"""


def _json_int(field: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(e, '$.{field}') AS BIGINT) END")


def _json_str(field: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(e, '$.{field}') END")


validate_event_lines_strict = "WITH " + _EVENT_LINES + f""",
obj AS (SELECT file, line_no, line FROM shaped WHERE is_object),
items AS (
    SELECT file, line_no, 0 AS child_no, line AS e FROM obj
    WHERE coalesce(json_type(line, '$.events'), '') <> 'ARRAY'
    UNION ALL
    SELECT file, line_no, i + 1, json_extract(line, '$.events[' || i || ']')::VARCHAR
    FROM (SELECT file, line_no, line,
                 unnest(range(json_array_length(line, '$.events')::BIGINT)) AS i
          FROM obj WHERE json_type(line, '$.events') = 'ARRAY')
),
typed AS (
    SELECT file, line_no, child_no,
           {_json_int('user_id')} AS user_id, {_json_int('video_id')} AS video_id,
           {_json_str('event')} AS event, {_json_int('timestamp')} AS "timestamp",
           CASE WHEN json_type(e, '$.tags') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(e, '$.tags[*]'),
                         lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
                THEN json_extract_string(e, '$.tags[*]') END AS tags,
           {_json_str('comment')} AS comment
    FROM items WHERE json_type(e) = 'OBJECT'
)
SELECT file, line_no, child_no::INTEGER AS child_no, user_id, video_id, event, "timestamp",
       tags, comment
FROM typed
WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND event IN ('created', 'like', 'commented', 'add_tags', 'remove_tags')"""
