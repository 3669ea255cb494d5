WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word
  FROM documents
), failures AS (
  SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         {'A': len(word) < 50,
          'B': 100 * len(list_distinct(word)) < 65 * len(word),
          'C': 100 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > 5 * length(body),
          'D': regexp_matches(body, '[#$%&*|]'),
          'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY body)} AS fails
  FROM words w LEFT JOIN labels l ON l.doc_id = w.doc_id
), alike AS (
  SELECT part, good, toxic, fails, count(*) AS n FROM failures GROUP BY ALL
), letter AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letter a, letter b, letter c, letter d, letter e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders
), judged AS (
  SELECT part, filter_order, step, filter_order[step] AS filter, n, good, toxic,
         list_transform(string_split(filter_order, ''), lambda x:
           CASE x WHEN 'A' THEN fails['A'] WHEN 'B' THEN fails['B'] WHEN 'C' THEN fails['C']
                  WHEN 'D' THEN fails['D'] ELSE fails['E'] END) AS failed
  FROM alike, steps
), counted AS (
  SELECT part, filter_order, step, filter,
         coalesce(sum(n) FILTER (NOT list_bool_or(failed[:step])), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (list_position(failed, true) = step), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (failed[step] AND list_position(failed, true) < step), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (failed[step] AND len(list_filter(failed, lambda f: f)) = 1), 0)::BIGINT AS unique_fails,
         coalesce(sum(n) FILTER (good AND list_position(failed, true) = step), 0)::BIGINT AS good_lost,
         coalesce(sum(n) FILTER (toxic AND list_position(failed, true) = step), 0)::BIGINT AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
