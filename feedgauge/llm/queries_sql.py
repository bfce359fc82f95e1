"""DuckDB equivalents of the queries in :mod:`feedgauge.llm.queries` that can be expressed in SQL."""

from feedgauge.llm.queries import SITE_POLICY, SPAM_PATTERNS

URL_VERDICTS_SQL = f"""
    WITH policy(site, start, verdict) AS (VALUES {", ".join(map(str, SITE_POLICY))}),
    parsed AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    matched AS (
        SELECT *,
            (SELECT arg_max({{'rule': site || start, 'verdict': verdict}}, length(site || start)) FROM policy
             WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)) AS longest,
            list_max([pattern FOR pattern IN {list(SPAM_PATTERNS)}
                IF trim(pattern, '^') IN regexp_split_to_array(lower(host || path), '[^a-z0-9]+')]) AS spam
        FROM parsed)
    SELECT page_id, host, path, longest.rule, coalesce(longest.verdict, if(spam IS NULL, 'allow', 'block')) AS verdict,
        if(longest.rule IS NULL, spam, NULL) AS spam_pattern
    FROM matched"""
