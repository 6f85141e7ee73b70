"""Reference implementations of corpus jobs in DuckDB SQL, written for clarity rather than scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE
    lowered AS (SELECT doc_id, {_LOWERCASE_SQL} AS text FROM documents),
    words AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
    sets AS (
        SELECT doc_id, list_distinct(CASE WHEN len(words) < 2 THEN words
            ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END) AS shingles
        FROM words),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
        doc_id = component_id AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

TEXTS_WITHOUT_BOILERPLATE = r"""
    WITH lines AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM (SELECT doc_id, source, md5(text) AS page, unnest(lines) AS line,
                  generate_subscripts(lines, 1) AS place
              FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents))),
    hosts AS (
        SELECT source, count(DISTINCT coalesce(text, '')) AS total FROM documents GROUP BY ALL),
    boilerplate AS (
        SELECT source, key, true AS removed FROM lines JOIN hosts USING (source) WHERE key <> ''
        GROUP BY source, key, total
        HAVING count(DISTINCT page) >= 3 AND 10 * count(DISTINCT page) > total),
    cleaned AS (
        SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed_lines,
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
        FROM lines LEFT JOIN boilerplate USING (source, key) GROUP BY doc_id)
    SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
        coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
