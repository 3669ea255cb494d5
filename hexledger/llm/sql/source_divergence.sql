WITH docs AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')::VARCHAR,
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')::VARCHAR[] AS terms,
         row_number() OVER () AS n
  FROM documents
), words AS (
  SELECT lang, source, n, unnest(terms) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT n) >= 10
), vocabulary AS (
  SELECT lang, count(*)::HUGEINT AS v, sum(in_lang)::HUGEINT AS lang_size FROM kept GROUP BY lang
), counted AS (
  SELECT lang, source, term, count(*)::HUGEINT AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sizes AS (
  SELECT lang, source, coalesce(sum(c), 0)::HUGEINT AS size
  FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counted USING (lang, source) GROUP BY ALL
), shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.c, 0) AS c,
         1 + 1000000000 * (coalesce(c.c, 0) + 2) // (s.size + 2 * v.v) AS p,
         1 + 1000000000 * (k.in_lang + 2) // (v.lang_size + 2 * v.v) AS q
  FROM sizes s JOIN vocabulary v USING (lang) JOIN kept k USING (lang)
  LEFT JOIN counted c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM sizes a JOIN sizes b ON b.lang = a.lang AND b.source <> a.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = a.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE c > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM found
)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 10
