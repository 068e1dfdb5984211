"""Reference SQL for the statistics jobs, over tables registered under their own names.

Written for DuckDB, where ``string_split(s, '')`` also yields code points and
strings compare by UTF-8 bytes (code-point order), so these state the same
results as the Spark jobs without sharing their code.  Tests compare each job
with its statement.
"""

TOWN_NAME_CHARACTERS = """
SELECT machi_jp, CAST(u.pos AS INTEGER) AS pos, u.ch AS machi_jp_char
FROM address_book,
     LATERAL (SELECT unnest(string_split(machi_jp, '')) AS ch, unnest(range(1, length(machi_jp) + 1)) AS pos) u
WHERE machi_jp IS NOT NULL AND length(machi_jp) > 0
"""

TOWN_NAME_CHARACTER_ARRAYS = """
SELECT machi_jp, CASE WHEN length(machi_jp) = 0 THEN []::VARCHAR[] ELSE string_split(machi_jp, '') END AS chars
FROM address_book WHERE machi_jp IS NOT NULL
"""

TOWN_NAME_LENGTHS = """
SELECT machi_jp, CAST(length(machi_jp) AS INTEGER) AS name_length FROM address_book
"""

CHARACTER_FREQUENCY = """
SELECT ch AS machi_jp_char, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT unnest(string_split(machi_jp, '')) AS ch FROM address_book
      WHERE machi_jp IS NOT NULL AND length(machi_jp) > 0)
GROUP BY ch
"""

TOTAL_CHARACTERS = """
SELECT CAST(coalesce(sum(length(machi_jp)), 0) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE length(machi_jp) > 0) AS BIGINT) AS names
FROM address_book
"""

CHARACTER_SHARE = f"""
WITH f AS ({CHARACTER_FREQUENCY})
SELECT machi_jp_char, frequency, CAST(sum(frequency) OVER () AS BIGINT) AS total,
       CAST(frequency AS DOUBLE) / CAST(sum(frequency) OVER () AS DOUBLE) AS share
FROM f
"""

CHARACTERS_RANKED = f"""
WITH f AS ({CHARACTER_FREQUENCY})
SELECT machi_jp_char, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, machi_jp_char) AS INTEGER) AS position
FROM f
"""

TOP_100_CHARACTERS = f"""
SELECT * FROM ({CHARACTERS_RANKED}) WHERE position <= 100
"""

CHARACTER_DISTRIBUTION = f"""
WITH f AS ({CHARACTER_FREQUENCY})
SELECT machi_jp_char, frequency,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumsum_frequency
FROM f
"""

CHARACTER_MODEL = f"""
WITH d AS ({CHARACTER_DISTRIBUTION})
SELECT machi_jp_char, frequency, cumsum_frequency,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) - frequency AS BIGINT) AS lo,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi
FROM d
"""

LENGTH_MODEL = """
WITH f AS (SELECT CAST(length(machi_jp) AS INTEGER) AS name_length, CAST(count(*) AS BIGINT) AS frequency
           FROM address_book WHERE length(machi_jp) > 0 GROUP BY 1)
SELECT name_length, frequency,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, name_length ROWS UNBOUNDED PRECEDING) - frequency AS BIGINT) AS lo,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, name_length ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi
FROM f
"""

CHARACTER_FREQUENCY_BY_PREFECTURE = """
WITH f AS (
  SELECT prefecture_jp, ch AS machi_jp_char, CAST(count(*) AS BIGINT) AS frequency
  FROM (SELECT prefecture_jp, unnest(string_split(machi_jp, '')) AS ch FROM address_book
        WHERE machi_jp IS NOT NULL AND length(machi_jp) > 0)
  GROUP BY ALL)
SELECT prefecture_jp, machi_jp_char, frequency,
       CAST(sum(frequency) OVER (PARTITION BY prefecture_jp ORDER BY frequency DESC
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumsum_frequency
FROM f
"""

COLUMN_CHARACTER_FREQUENCY = """
WITH t AS (
  SELECT 'prefecture_jp' AS column_name, prefecture_jp AS v FROM address_book UNION ALL
  SELECT 'citymachi_jp', citymachi_jp FROM address_book UNION ALL
  SELECT 'machi_jp', machi_jp FROM address_book UNION ALL
  SELECT 'prefecture_en', prefecture_en FROM address_book UNION ALL
  SELECT 'citymachi_en', citymachi_en FROM address_book UNION ALL
  SELECT 'machi_en', machi_en FROM address_book)
SELECT column_name, ch, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT column_name, unnest(string_split(v, '')) AS ch FROM t WHERE v IS NOT NULL AND length(v) > 0)
GROUP BY ALL
"""

DAILY_CHARACTER_FREQUENCY = """
SELECT last_update AS date, ch AS machi_jp_char, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT last_update, unnest(string_split(machi_jp, '')) AS ch FROM address_book
      WHERE machi_jp IS NOT NULL AND length(machi_jp) > 0)
GROUP BY ALL
"""

CHARACTERS_FOR_90_PERCENT_COVERAGE = f"""
WITH f AS ({CHARACTER_FREQUENCY}),
r AS (SELECT machi_jp_char, frequency,
             row_number() OVER (ORDER BY frequency DESC, machi_jp_char) AS position,
             sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) AS running,
             sum(frequency) OVER () AS total
      FROM f)
SELECT machi_jp_char, CAST(position AS INTEGER) AS position, frequency,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS covered
FROM r WHERE running - frequency < 0.9 * total
"""

ALPHABET_SUMMARY = f"""
WITH f AS ({CHARACTER_FREQUENCY})
SELECT CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) FILTER (WHERE machi_jp IS NULL) AS BIGINT) AS null_names,
       CAST(count(*) FILTER (WHERE machi_jp = '') AS BIGINT) AS empty_names,
       CAST(count(*) FILTER (WHERE length(machi_jp) > 0) AS BIGINT) AS counted_names,
       (SELECT CAST(coalesce(sum(frequency), 0) AS BIGINT) FROM f) AS characters,
       (SELECT CAST(count(*) AS BIGINT) FROM f) AS distinct_characters,
       (SELECT CAST(coalesce(sum(frequency) FILTER (WHERE octet_length(encode(machi_jp_char)) = 4), 0) AS BIGINT) FROM f)
         AS astral_characters
FROM address_book
"""

TOWN_NAME_LINES = """
SELECT machi_jp, encode(machi_jp || chr(10)) AS line FROM address_book WHERE machi_jp IS NOT NULL
"""

MULTI_CHARACTER_ENTRIES = """
SELECT machi_jp_char, CAST(length(machi_jp_char) AS INTEGER) AS char_count, frequency
FROM char_weights WHERE length(machi_jp_char) <> 1
"""

DISTRIBUTION_CHECK = """
WITH e AS (SELECT w.*, (SELECT sum(frequency) FROM char_weights v WHERE v.frequency >= w.frequency) AS expected
           FROM char_weights w)
SELECT CAST(count(*) AS BIGINT) AS entries, CAST(sum(frequency) AS BIGINT) AS total_frequency,
       max(cumsum_frequency) AS max_cumsum, sum(frequency) = max(cumsum_frequency) AS consistent,
       CAST(count(*) FILTER (WHERE cumsum_frequency IS DISTINCT FROM expected) AS BIGINT) AS bad_rows
FROM e
"""

CHARACTERS_ABOVE_HALF = """
SELECT machi_jp_char, frequency, cumsum_frequency FROM char_weights
WHERE CAST(cumsum_frequency AS DOUBLE) >= 0.5 * (SELECT CAST(sum(frequency) AS DOUBLE) FROM char_weights)
"""

SAMPLING_BOUNDS = """
WITH w AS (SELECT machi_jp_char, frequency FROM char_weights WHERE length(machi_jp_char) > 0)
SELECT machi_jp_char, frequency,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) - frequency AS BIGINT) AS lo,
       CAST(sum(frequency) OVER (ORDER BY frequency DESC, machi_jp_char ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi,
       CAST(sum(frequency) OVER () AS BIGINT) AS total
FROM w
"""

STORED_ADDRESS_ROWS = """
SELECT zipcode, prefecture_jp, citymachi_jp, machi_jp, prefecture_en, citymachi_en, machi_en, last_update FROM address_book
"""
