"""What the exactly-defined jobs in ``clickcast.jobs`` return, stated as DuckDB SQL.

Each constant is a DuckDB query over the tables registered as views under
their own names (``impressions``, ``bid_requests``). The tests run both sides
on the same Parquet files and compare the rows.
"""


# The interest token: first comma-separated token, trailing empty tokens
# dropped, that neither starts with 'IAB' nor equals 'null'; '' stays ''.
_TOKEN = """
CASE WHEN coalesce(interests, 'null') = '' THEN ''
     WHEN rtrim(coalesce(interests, 'null'), ',') = '' THEN 'null'
     ELSE coalesce(list_filter(string_split(rtrim(coalesce(interests, 'null'), ','), ','),
                               lambda t: NOT starts_with(t, 'IAB') AND t <> 'null')[1], 'null')
END
"""

_CLEANED_CTE = f"""
cleaned AS (
  SELECT impid, appOrSite,
         CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0.0 ELSE bidfloor END AS bidfloor,
         city, coalesce(exchange, 'null') AS exchange, {_TOKEN} AS interests, label, media,
         network, coalesce(os, 'null') AS os, coalesce(publisher, 'null') AS publisher, size,
         "timestamp", coalesce("type", 'null') AS "type", "user"
  FROM impressions
)"""

_DICTIONARIES_CTE = _CLEANED_CTE + """,
stacked AS (
  SELECT 'type' AS column_name, "type" AS value FROM cleaned
  UNION ALL SELECT 'exchange', exchange FROM cleaned
  UNION ALL SELECT 'os', os FROM cleaned
  UNION ALL SELECT 'interests', interests FROM cleaned
),
counts AS (SELECT column_name, value, count(*) AS "count" FROM stacked GROUP BY column_name, value),
dictionaries AS (
  SELECT column_name, value, "count",
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY "count" DESC, value) - 1 AS DOUBLE) AS "index"
  FROM counts
)"""

FILLED_TEXT_COLUMNS = """
SELECT impid, coalesce(exchange, 'null') AS exchange, coalesce(interests, 'null') AS interests,
       coalesce(os, 'null') AS os, coalesce(publisher, 'null') AS publisher,
       coalesce("type", 'null') AS "type"
FROM impressions
"""

FILLED_BIDFLOOR = """
SELECT impid, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN 0.0 ELSE bidfloor END AS bidfloor
FROM impressions
"""

FIRST_FREE_INTEREST = f"""
SELECT impid, interests, {_TOKEN} AS interest_token FROM impressions
"""

LABEL_AS_NUMBER = """
SELECT impid, label, CAST(label AS DOUBLE) AS labelIndex FROM impressions
"""

CLEANED_IMPRESSIONS = f"""
WITH {_CLEANED_CTE}
SELECT * FROM cleaned
"""

FEATURE_DICTIONARIES = f"""
WITH {_DICTIONARIES_CTE}
SELECT column_name, value, "count", "index" FROM dictionaries
"""

ENCODED_FEATURES = f"""
WITH {_DICTIONARIES_CTE}
SELECT c.impid, c."type", c.exchange, c.os, c.interests,
       t."index" AS typeIndex, e."index" AS exchangeIndex, o."index" AS osIndex, i."index" AS interestsIndex
FROM cleaned c
JOIN dictionaries t ON t.column_name = 'type' AND t.value = c."type"
JOIN dictionaries e ON e.column_name = 'exchange' AND e.value = c.exchange
JOIN dictionaries o ON o.column_name = 'os' AND o.value = c.os
JOIN dictionaries i ON i.column_name = 'interests' AND i.value = c.interests
"""

FEATURE_VECTORS = f"""
WITH {_DICTIONARIES_CTE}
SELECT c.impid, [t."index", e."index", o."index", i."index"] AS features
FROM cleaned c
JOIN dictionaries t ON t.column_name = 'type' AND t.value = c."type"
JOIN dictionaries e ON e.column_name = 'exchange' AND e.value = c.exchange
JOIN dictionaries o ON o.column_name = 'os' AND o.value = c.os
JOIN dictionaries i ON i.column_name = 'interests' AND i.value = c.interests
"""

REQUESTS_ENCODED_WITH_UNSEEN = f"""
WITH {_DICTIONARIES_CTE},
sizes AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS k FROM dictionaries GROUP BY column_name),
requests AS (
  SELECT impid, coalesce("type", 'null') AS "type", coalesce(exchange, 'null') AS exchange,
         coalesce(os, 'null') AS os, {_TOKEN} AS interests
  FROM bid_requests
)
SELECT r.impid, r."type", r.exchange, r.os, r.interests,
       coalesce(t."index", (SELECT k FROM sizes WHERE column_name = 'type')) AS typeIndex,
       coalesce(e."index", (SELECT k FROM sizes WHERE column_name = 'exchange')) AS exchangeIndex,
       coalesce(o."index", (SELECT k FROM sizes WHERE column_name = 'os')) AS osIndex,
       coalesce(i."index", (SELECT k FROM sizes WHERE column_name = 'interests')) AS interestsIndex
FROM requests r
LEFT JOIN dictionaries t ON t.column_name = 'type' AND t.value = r."type"
LEFT JOIN dictionaries e ON e.column_name = 'exchange' AND e.value = r.exchange
LEFT JOIN dictionaries o ON o.column_name = 'os' AND o.value = r.os
LEFT JOIN dictionaries i ON i.column_name = 'interests' AND i.value = r.interests
"""

EXACT_BIDFLOOR_MEDIAN = f"""
WITH {_CLEANED_CTE},
ranked AS (SELECT bidfloor, row_number() OVER (ORDER BY bidfloor) AS r, count(*) OVER () AS n FROM cleaned),
pick AS (SELECT n, bidfloor AS cut FROM ranked WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT CAST(p.n AS BIGINT) AS n, p.cut,
       CAST((SELECT count(*) FROM cleaned WHERE bidfloor < p.cut) AS BIGINT) AS below,
       CAST((SELECT count(*) FROM cleaned WHERE bidfloor >= p.cut) AS BIGINT) AS at_or_above
FROM pick p
"""

MISSING_LABEL_ROWS = """
SELECT impid, appOrSite, bidfloor, city, exchange, interests, label, media, network, os,
       publisher, size, "timestamp", "type", "user", 'missing label' AS reason
FROM impressions WHERE label IS NULL
"""


def _profile_row(column: str, empty: str) -> str:
    return (
        f"SELECT '{column}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f'CAST(count(*) - count("{column}") AS BIGINT) AS nulls, '
        f"CAST({empty} AS BIGINT) AS empties, "
        f'CAST(count(DISTINCT "{column}") AS BIGINT) AS distinct_values FROM impressions'
    )


_TEXT = ("impid", "appOrSite", "city", "exchange", "interests", "media", "network", "os", "publisher", "type", "user")

COLUMN_PROFILE = "\nUNION ALL\n".join(
    [_profile_row(c, f"count_if(\"{c}\" = '')") for c in _TEXT]
    + [_profile_row("bidfloor", "0"), _profile_row("label", "0"), _profile_row("timestamp", "0")]
    + [_profile_row("size", "count_if(len(size) = 0)")]
)

REPEATED_IMPIDS = """
WITH per_row AS (
  SELECT impid, count(*) AS n FROM impressions WHERE impid IS NOT NULL
  GROUP BY impid, appOrSite, bidfloor, city, exchange, interests, label, media, network, os,
           publisher, size, "timestamp", "type", "user"
)
SELECT impid, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM per_row GROUP BY impid HAVING sum(n) > 1
"""

CLICK_RATE_BY_VALUE = f"""
WITH {_CLEANED_CTE},
stacked AS (
  SELECT 'type' AS column_name, "type" AS value, label FROM cleaned
  UNION ALL SELECT 'exchange', exchange, label FROM cleaned
  UNION ALL SELECT 'os', os, label FROM cleaned
  UNION ALL SELECT 'interests', interests, label FROM cleaned
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(label) AS BIGINT) AS labelled, CAST(count_if(label) AS BIGINT) AS clicks,
       CASE WHEN count(label) > 0 THEN count_if(label) / count(label) END AS click_rate
FROM stacked GROUP BY column_name, value
"""

CLICK_RATE_BY_HOUR = f"""
WITH {_CLEANED_CTE},
timed AS (
  SELECT *, CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS second FROM cleaned
),
stacked AS (
  SELECT second - second % 3600 AS hour_start, 'type' AS column_name, "type" AS value, label FROM timed
  UNION ALL SELECT second - second % 3600, 'exchange', exchange, label FROM timed
  UNION ALL SELECT second - second % 3600, 'os', os, label FROM timed
  UNION ALL SELECT second - second % 3600, 'interests', interests, label FROM timed
)
SELECT CAST(hour_start AS BIGINT) AS hour_start, column_name, value, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(label) AS BIGINT) AS labelled, CAST(coalesce(count_if(label), 0) AS BIGINT) AS clicks,
       CASE WHEN count(label) > 0 THEN count_if(label) / count(label) END AS click_rate
FROM stacked GROUP BY hour_start, column_name, value
"""

FEATURE_CARDINALITY = f"""
WITH {_DICTIONARIES_CTE}
SELECT column_name, CAST(count(*) AS BIGINT) AS distinct_values,
       count(*) <= least(50000, (SELECT count(*) FROM impressions)) AS fits
FROM dictionaries GROUP BY column_name
"""

_EVENT_MILLIS = 'CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" ELSE "timestamp" * 1000 END'

# Per bid request: impressions of the same user before it, and those of them that were clicked.
USER_HISTORY_BEFORE_REQUESTS = f"""
WITH asked AS (SELECT row_number() OVER () AS n, *, {_EVENT_MILLIS} AS moment FROM bid_requests),
     seen AS (SELECT "user", label, {_EVENT_MILLIS} AS moment FROM impressions),
     past AS (
        SELECT n, count(*) AS shown, count(*) FILTER (WHERE seen.label) AS clicked
        FROM asked JOIN seen ON seen."user" = asked."user" AND seen.moment < asked.moment GROUP BY n)
SELECT impid, "user", "timestamp",
       CASE WHEN moment IS NOT NULL AND "user" IS NOT NULL THEN coalesce(shown, 0) END AS past_impressions,
       CASE WHEN moment IS NOT NULL AND "user" IS NOT NULL THEN coalesce(clicked, 0) END AS past_clicks
FROM asked LEFT JOIN past USING (n)
"""

# The latest row of each impression id (greatest values first among equally late ones), and all rows without an id.
LATEST_IMPRESSION_ROWS = f"""
SELECT impid, "appOrSite", bidfloor, city, exchange, interests, label, media, network, os, publisher, size, "timestamp", type, "user"
FROM impressions
QUALIFY impid IS NULL OR row_number() OVER (PARTITION BY impid ORDER BY {_EVENT_MILLIS} DESC NULLS LAST,
    "appOrSite" DESC NULLS LAST, bidfloor DESC NULLS LAST, city DESC NULLS LAST, exchange DESC NULLS LAST,
    interests DESC NULLS LAST, label DESC NULLS LAST, media DESC NULLS LAST, network DESC NULLS LAST, os DESC NULLS LAST,
    publisher DESC NULLS LAST, size DESC NULLS LAST, "timestamp" DESC NULLS LAST, type DESC NULLS LAST, "user" DESC NULLS LAST) = 1
"""

# Visits of each user, divided where the next impression comes more than 30 minutes later.
VISITS_OF_USERS = f"""
WITH seen AS (SELECT "user", label, {_EVENT_MILLIS} AS moment FROM impressions WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
     apart AS (SELECT *, moment - lag(moment) OVER (PARTITION BY "user" ORDER BY moment) > 1800000 AS starts FROM seen),
     numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY "user" ORDER BY moment) AS visit FROM apart)
SELECT "user", min(moment), max(moment), count(*), count(*) FILTER (WHERE label), min(moment) FILTER (WHERE label)
FROM numbered GROUP BY "user", visit
"""

# Each user's most impressions less than one hour apart; more than 60 make a robot.
BUSIEST_HOUR_OF_USERS = f"""
WITH seen AS (SELECT "user", label, {_EVENT_MILLIS} AS moment FROM impressions WHERE "user" IS NOT NULL),
     counted AS (SELECT *, CASE WHEN moment IS NULL THEN 0 ELSE count(*) OVER (
        PARTITION BY "user" ORDER BY moment RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) END AS near FROM seen)
SELECT "user", count(*), count(*) FILTER (WHERE label), max(near), max(near) > 60 FROM counted GROUP BY "user"
"""

# The exact numbers of users per publisher, which the stored sketches estimate.
EXACT_PUBLISHER_REACH = f"""
WITH seen AS (SELECT coalesce(publisher, 'null') AS publisher, "user", CAST(floor({_EVENT_MILLIS} / 86400000) AS INT) AS day
              FROM impressions WHERE "timestamp" IS NOT NULL),
     days AS (SELECT publisher, day, count(*) AS impressions, count(DISTINCT "user") AS day_users FROM seen GROUP BY ALL)
SELECT publisher, DATE '1970-01-01' + day, impressions, day_users,
       (SELECT count(DISTINCT "user") FROM seen WHERE seen.publisher = days.publisher AND seen.day BETWEEN days.day - 6 AND days.day)
FROM days
"""
