"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes ``doc_id`` is unique."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place : place + 9], ' ') AS wording
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS places(place) WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM stretches JOIN windows USING (width, wording))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles FROM docs),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT target, origin FROM reached JOIN links ON source = doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
