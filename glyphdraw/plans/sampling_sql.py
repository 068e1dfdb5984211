"""Reference SQL for the deterministic sampling lookups (DuckDB dialect)."""

CHARACTER_AT_REQUEST_THRESHOLD = """
WITH t AS (SELECT sum(frequency) AS total FROM char_weights),
r AS (SELECT DISTINCT "partition", "offset" FROM name_requests),
th AS (SELECT "partition", "offset", CAST((("offset" * 1000003 + "partition") % (SELECT total FROM t)) AS BIGINT) AS threshold FROM r)
SELECT "partition", "offset", threshold,
       (SELECT min(machi_jp_char) FROM char_weights
        WHERE cumsum_frequency = (SELECT min(cumsum_frequency) FROM char_weights WHERE cumsum_frequency >= th.threshold))
       AS machi_jp_char
FROM th
"""

CHARACTER_OF_LINE_DRAW = """
WITH w AS (SELECT machi_jp_char, frequency FROM char_weights WHERE length(machi_jp_char) > 0),
b AS (SELECT machi_jp_char,
             sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) - frequency AS lo,
             sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) AS hi
      FROM w),
d AS (SELECT line_id, CAST(((line_id % 1000003) * 7919) % (SELECT sum(frequency) FROM w) AS BIGINT) AS u FROM line_requests)
SELECT d.line_id, d.u, b.machi_jp_char FROM d JOIN b ON d.u >= b.lo AND d.u < b.hi
"""
