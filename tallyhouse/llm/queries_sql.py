"""DuckDB SQL equivalents, over the same tables, of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_REPEATED_LINES = """
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    filled AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines WHERE bare != ''),
    windows AS (
        SELECT doc_id, number AS first, lead(number, 2) OVER down AS last,
               [bare, lead(bare) OVER down, lead(bare, 2) OVER down] AS content
        FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY number) QUALIFY last IS NOT NULL),
    later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone FROM later),
    marked AS (
        SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS gone_before
        FROM lines LEFT JOIN covered USING (doc_id, number))
    SELECT doc_id,
           if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''), NULL)
               AS text,
           count(line) AS n_lines, count(gone) AS n_removed, count(gone) FILTER (gone_before IS NULL) AS n_spans
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_TERMS_SQL = r"""
    unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))
"""

BEST_DOCUMENTS_PER_ITEM = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL),
    totals AS (SELECT count(DISTINCT doc_id) AS filled, sum(tf) AS terms FROM counts),
    norms AS (
        SELECT doc_id, 50 + 50 * sum(tf) * filled // terms AS m FROM counts, totals GROUP BY doc_id, filled, terms),
    weights AS (
        SELECT term, floor(1000 * ln((2 * filled + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, totals GROUP BY term, filled),
    asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)),
    scores AS (
        SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
