-- uses: name_match_audit
WITH typed AS (
    SELECT match_name AS sale_name, sale_rows, unnest(range(length(match_name) + 1)) AS i
    FROM name_match_audit
    WHERE status = 'unmatched'
), meant AS (
    SELECT match_name AS suggested_name, deals, unnest(range(length(match_name) + 1)) AS i FROM deals_by_name
)
SELECT DISTINCT sale_name, suggested_name, sale_rows, deals AS opportunity_count
FROM (SELECT *, sale_name[:i] AS head, unnest([sale_name[i + 1:], sale_name[i + 2:]]) AS tail FROM typed)
JOIN (SELECT *, suggested_name[:i] AS head, unnest([suggested_name[i + 1:], suggested_name[i + 2:]]) AS tail FROM meant)
    USING (head, tail)
