-- uses: mapping_lines
WITH RECURSIVE mentions AS (SELECT ord, kind, member FROM mapping_lines UNPIVOT (member FOR kind IN (email, alias))),
reached (kind, member, ord) AS (
    SELECT kind, member, ord FROM mentions
    UNION
    SELECT there.kind, there.member, reached.ord
    FROM reached JOIN mentions here USING (kind, member) JOIN mentions there ON there.ord = here.ord
    WHERE reached.ord < there.ord
)
SELECT kind, member, min(ord) AS cluster_ord,
    count(*) FILTER (kind = 'email') OVER (PARTITION BY min(ord)) AS n_emails,
    count(*) FILTER (kind = 'alias') OVER (PARTITION BY min(ord)) AS n_aliases
FROM reached
GROUP BY kind, member
