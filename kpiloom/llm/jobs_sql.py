"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

EXACT_COPIES = r"""
    WITH hashed AS (
        SELECT doc_id, length(coalesce(text, '')) AS characters,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size,
        row_number() OVER best_first = 1 AS kept, text_sha256
    FROM hashed
    WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""

NEAR_COPIES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
        min(other) AS component_id
    FROM reached GROUP BY doc_id
"""

INFILLING_EXAMPLES = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
            [('0x' || substr(sha256(concat('7:', doc_id)), 8 * i + 1, 8))::BIGINT
                FOR i IN range(4)] AS draws
        FROM documents),
    cut AS (
        SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
            coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS head,
            coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
            coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS tail,
            CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form,
        if(form = 'plain', NULL, length(head)) AS prefix_chars,
        if(form = 'plain', NULL, length(middle)) AS middle_chars,
        sha256(CASE form WHEN 'plain' THEN whole
            WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
            ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM cut
"""
