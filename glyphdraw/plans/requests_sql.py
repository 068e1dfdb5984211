"""Reference SQL for the request jobs (DuckDB dialect).

The request-time rule: the exact shape dd/MM/yyyy HH:mm:ss, and a real
calendar time (``try_strptime`` alone would accept unpadded fields).
"""

_VALUE_TEXT = "try(decode(value))"

REQUEST_TIME = (
    "CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({v}, '%d/%m/%Y %H:%M:%S') END"
)

DECODED_REQUESTS = """
SELECT topic, "partition", "offset",
       try(decode(key)) AS key_text,
       try(decode(value)) AS value_text
FROM name_requests
"""

VALID_REQUESTS = f"""
WITH d AS ({DECODED_REQUESTS}),
t AS (SELECT "partition", "offset", {REQUEST_TIME.format(v="value_text")} AS requested_at FROM d)
SELECT "partition", "offset", requested_at, strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS response_key
FROM t WHERE requested_at IS NOT NULL
"""

VALIDATED_REQUESTS = f"""
WITH d AS (SELECT DISTINCT * FROM ({DECODED_REQUESTS})),
t AS (SELECT *, {REQUEST_TIME.format(v="value_text")} AS requested_at FROM d)
SELECT topic, "partition", "offset", key_text, value_text, requested_at, requested_at IS NOT NULL AS valid FROM t
"""

VALID_REQUEST_WINDOW_COUNTS = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key,
                  {REQUEST_TIME.format(v=_VALUE_TEXT)} AS requested_at
           FROM name_requests),
v AS (SELECT * FROM r WHERE requested_at IS NOT NULL),
w AS (SELECT v.*, (epoch_us("timestamp") // 10000000 - k) * 10000000 AS start_us
      FROM v, range(0, 6) AS s(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT key) AS BIGINT) AS clients
FROM w GROUP BY start_us
"""

DISTINCT_REQUEST_RECORDS = """
SELECT DISTINCT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", "timestampType"
FROM name_requests
"""
